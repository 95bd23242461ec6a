SELECT user_id, campaign_id, window_end + 2000 AS valid_from_ms,
       least(lead(window_end) OVER (PARTITION BY user_id, campaign_id ORDER BY window_end) + 2000,
             window_end + 86402001) AS valid_to_ms,
       count(*) AS added, max(run_position) AS counter
FROM ${runs} GROUP BY user_id, campaign_id, window_end
