SELECT window_end_ms, count(*) AS auctions, count(*) FILTER (is_fill) AS fills, avg(is_fill::INT) AS fill_rate,
       avg(winner_price) FILTER (is_fill) AS avg_price
FROM (SELECT *, (floor(ts_millis / 5000)::BIGINT + unnest(range(1, 13))) * 5000 AS window_end_ms FROM ${results})
GROUP BY window_end_ms
