SELECT make_timestamp(start_us)::DATE AS event_date, outcome, count(*) AS requests,
       quantile_cont(duration_us, 0.5) AS p50_us, quantile_cont(duration_us, 0.95) AS p95_us,
       quantile_cont(duration_us, 0.99) AS p99_us,
       100 * count(*) FILTER (duration_us <= 5000) >= 50 * count(*)
           AND 100 * count(*) FILTER (duration_us <= 15000) >= 95 * count(*)
           AND 100 * count(*) FILTER (duration_us <= 30000) >= 99 * count(*) AS meets_targets
FROM ${spans} WHERE span_name = 'request' GROUP BY event_date, outcome
