-- Each auction result once, with its minute, hour and date.
SELECT DISTINCT *, floor(ts_millis / 60000)::BIGINT * 60000 AS minute_ms,
       floor(ts_millis / 3600000)::BIGINT * 3600000 AS hour_ms, epoch_ms(ts_millis)::DATE AS event_date,
       outcome = 'FILLED' AS is_fill
FROM auction_results
