WITH runs AS ${runs}
SELECT i.record_id, i.user_id, i.campaign_id, i.ts_millis, i.run_position, count(seen.record_id) AS visible_count,
       if(visible_count < frequency_cap, 'lag', 'not_enforced') AS cause
FROM runs i JOIN campaigns ON id = i.campaign_id AND i.run_position > frequency_cap
LEFT JOIN runs seen ON seen.user_id = i.user_id AND seen.campaign_id = i.campaign_id AND seen.run = i.run
                   AND seen.window_end + 2000 <= i.ts_millis
GROUP BY i.record_id, i.user_id, i.campaign_id, i.ts_millis, i.run_position, frequency_cap
