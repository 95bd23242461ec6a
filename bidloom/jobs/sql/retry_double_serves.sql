SELECT request_id, user_id, imp_id, count(*) AS auctions, min(ts_millis) AS first_ts_millis, max(ts_millis) AS last_ts_millis,
       count(*) FILTER (is_fill) AS fills, count(DISTINCT winner_campaign_id) FILTER (is_fill) AS campaigns,
       min(record_id) FILTER (is_fill AND place = 1) AS first_fill_record_id,
       coalesce(sum(winner_price / 1000) FILTER (is_fill AND place > 1), 0) AS extra_spend
FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, user_id, imp_id, is_fill ORDER BY ts_millis, record_id) AS place
    FROM ${results}
)
GROUP BY request_id, user_id, imp_id HAVING auctions > 1
