-- Each impression with the number of its run and its position there.
WITH gaps AS (
    SELECT *, coalesce(window_end - lag(window_end) OVER pair > 86400000, true) AS restarts
    FROM ${served} WINDOW pair AS (PARTITION BY user_id, campaign_id ORDER BY ts_millis, record_id)
), numbered AS (
    SELECT *, sum(restarts::INT) OVER (PARTITION BY user_id, campaign_id ORDER BY ts_millis, record_id) AS run FROM gaps
)
SELECT *, row_number() OVER (PARTITION BY user_id, campaign_id, run ORDER BY ts_millis, record_id) AS run_position
FROM numbered
