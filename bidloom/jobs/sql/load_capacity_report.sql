WITH requests AS (
    SELECT *, floor(start_us / 60000000)::BIGINT * 60000 AS minute,
           (SELECT count(*) FROM ${results} WHERE minute_ms = minute) AS auctions,
           (SELECT list(s.outcome) FROM trace_spans s WHERE s.trace_id = r.trace_id AND s.span_name = 'lookup.client') AS lookups
    FROM ${spans} r WHERE span_name = 'request'
)
SELECT if(auctions = 0, 0, pow(2, floor(log2(auctions))))::BIGINT AS load_band,
       CASE WHEN lookups IS NULL THEN 'none' WHEN list_has_any(lookups, ['timeout', 'error']) THEN 'failed' ELSE 'ok' END
           AS lookup_state,
       count(*) AS requests, count(DISTINCT minute) AS minutes,
       count(*) FILTER (outcome = 'filled') AS fills, count(*) FILTER (outcome = 'error') AS errors,
       count(*) FILTER (duration_us > 5000) AS over_5ms, count(*) FILTER (duration_us > 15000) AS over_15ms,
       count(*) FILTER (duration_us > 30000) AS over_30ms, quantile_cont(duration_us, 0.99) AS p99_us
FROM requests GROUP BY load_band, lookup_state
