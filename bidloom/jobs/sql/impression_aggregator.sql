WITH counted AS (
    SELECT *, window_end - lag(window_end) OVER (PARTITION BY user_id, campaign_id ORDER BY window_end) AS gap
    FROM ${arrivals} WHERE overdue_ms < 4000
), restarted AS (
    SELECT *, max(if(gap > 86400000, window_end, NULL)) OVER (PARTITION BY user_id, campaign_id) AS since FROM counted
)
SELECT user_id, campaign_id, count(*) FILTER (since IS NULL OR window_end >= since) AS counter,
       max(window_end) AS last_window_end_ms, max(window_end) + 86402000 AS expires_ms,
       max(window_end) > max(max(window_end)) OVER (PARTITION BY user_id) - 3600000 AS in_history
FROM restarted GROUP BY user_id, campaign_id
