SELECT user_id, campaign_id, window_end AS window_end_ms, first(category ORDER BY arrived_ms, record_id) AS category,
       count(*) AS impressions
FROM ${served} GROUP BY ALL
