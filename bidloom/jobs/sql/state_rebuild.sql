SELECT 'counter' AS kind, user_id, campaign_id, '' AS category, 'freq:' || user_id || ':' || campaign_id AS store_key,
       counter, expires_ms, NULL::BIGINT AS score_ms
FROM ${live_counters}
UNION ALL
SELECT 'history', user_id, campaign_id, category, 'winhistory:' || user_id, NULL, NULL, max(window_end)
FROM ${served} GROUP BY user_id, campaign_id, category
QUALIFY max(window_end) > max(max(window_end)) OVER (PARTITION BY user_id) - 3600000
