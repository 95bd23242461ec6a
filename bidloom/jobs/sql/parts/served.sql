-- Each impression once, with its window end and date.
SELECT DISTINCT *, floor(ts_millis / 10000)::BIGINT * 10000 + 10000 AS window_end, epoch_ms(ts_millis)::DATE AS event_date
FROM impressions
