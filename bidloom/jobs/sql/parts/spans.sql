-- Each span once, with its hour.
SELECT DISTINCT *, floor(start_us / 3600000000)::BIGINT * 3600000 AS hour_ms
FROM trace_spans
