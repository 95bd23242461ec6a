WITH gauges AS (
    SELECT instance, metric, ts_millis, max(reading) AS level,
           lag(max(reading)) OVER (PARTITION BY instance, metric ORDER BY ts_millis) AS previous
    FROM metric_samples WHERE metric IN ('snapshot_size', 'snapshot_age_seconds') AND NOT isnan(reading)
    GROUP BY instance, metric, ts_millis
)
SELECT instance, max(ts_millis) AS last_seen_ms,
       last(level ORDER BY ts_millis) FILTER (metric = 'snapshot_size') AS snapshot_size,
       last(level ORDER BY ts_millis) FILTER (metric <> 'snapshot_size') AS age_seconds,
       max(level) FILTER (metric <> 'snapshot_size') AS max_age_seconds,
       count(*) FILTER (metric <> 'snapshot_size' AND level < previous) AS reloads
FROM gauges GROUP BY instance
