WITH steps AS (
    SELECT *, (ceil(ts_millis / 5000)::BIGINT + unnest(range(60))) * 5000 AS step_ms
    FROM metric_samples WHERE metric = 'memory_used_bytes' AND area = 'heap'
), latest AS (
    SELECT * FROM steps QUALIFY row_number() OVER (PARTITION BY instance, service, tag, le, step_ms ORDER BY ts_millis DESC) = 1
)
SELECT service, step_ms, count(*) AS series_count, sum(reading) AS heap_bytes
FROM latest WHERE NOT isnan(reading) GROUP BY ALL
