SELECT record_id, user_id, campaign_id, frequency_cap,
       min(ts_millis) OVER (PARTITION BY user_id, campaign_id, run) AS run_start_ms, ts_millis
FROM ${runs} JOIN campaigns ON id = campaign_id
QUALIFY run_position = frequency_cap
