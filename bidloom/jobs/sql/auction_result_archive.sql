SELECT event_date,
       CASE WHEN outcome NOT IN ('FILLED', 'NO_FILL_BLOCKING', 'NO_FILL_FREQ_COMPSEP', 'NO_FILL_FLOOR', 'NO_FILL_OTHER')
                THEN 'bad_outcome'
            WHEN NOT (candidates_initial >= candidates_after_blocking
                      AND candidates_after_blocking >= candidates_after_freq_compsep
                      AND candidates_after_freq_compsep >= candidates_after_floor AND candidates_after_floor >= 0)
                THEN 'bad_funnel'
            WHEN is_fill AND (winner_campaign_id IS NULL OR winner_price IS NULL OR candidates_after_floor = 0)
                THEN 'bad_winner'
            WHEN NOT is_fill AND (winner_campaign_id IS NOT NULL OR winner_price IS NOT NULL) THEN 'bad_winner'
            ELSE 'ok' END AS status,
       count(*) AS records, min(ts_millis) AS first_ts_millis, max(ts_millis) AS last_ts_millis
FROM ${results} GROUP BY ALL
