SELECT (row_number() OVER ranking)::INT AS user_rank, user_id, auctions, fills, auctions / sum(auctions) OVER () AS traffic_share,
       sum(auctions) OVER ranking / sum(auctions) OVER () AS cumulative_share, auctions / median(auctions) OVER () AS times_median
FROM (SELECT user_id, count(*) AS auctions, count(*) FILTER (is_fill) AS fills FROM ${results} GROUP BY user_id)
WINDOW ranking AS (ORDER BY auctions DESC, user_id)
QUALIFY user_rank <= 100
