WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, campaign_id, window_end ORDER BY arrived_ms, record_id) AS so_far,
           overdue_ms >= 2000 AND overdue_ms < 4000 AS is_late
    FROM ${arrivals}
)
SELECT user_id, campaign_id, window_end AS window_end_ms, count(*) FILTER (overdue_ms < 2000) AS on_time,
       count(*) FILTER (is_late) AS late, count(*) FILTER (overdue_ms >= 4000) AS dropped,
       on_time + sum(if(is_late, so_far, 0))::BIGINT AS refired_total
FROM numbered GROUP BY user_id, campaign_id, window_end HAVING late + dropped > 0
