-- The counters that are alive at the end of the impression log.
SELECT user_id, campaign_id, last(run_position ORDER BY ts_millis, record_id) AS counter,
       max(window_end) + 86402000 AS expires_ms
FROM ${runs}
GROUP BY user_id, campaign_id
HAVING expires_ms >= (SELECT max(ts_millis) FROM impressions)
