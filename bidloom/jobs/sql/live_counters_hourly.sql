WITH hours AS (
    SELECT *, (window_end // 3600000 + unnest(range(-1, 26))) * 3600000 AS hour_ms FROM ${served}
), born AS (
    SELECT min(window_end) + 2000 AS first_write FROM ${served} GROUP BY user_id
)
SELECT hour_ms, count(DISTINCT (user_id, campaign_id)) AS live_counters, count(DISTINCT user_id) AS live_users,
       (SELECT count(*) FROM born WHERE first_write <= hour_ms) AS history_users
FROM hours WHERE window_end + 2000 BETWEEN hour_ms - 86400000 AND hour_ms GROUP BY hour_ms
