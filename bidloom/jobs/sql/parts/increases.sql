-- What each series gained at every reading but its first.
SELECT *, reading < previous AS is_reset, if(reading < previous, reading, reading - previous) AS increase
FROM (
    SELECT *, lag(reading) OVER (PARTITION BY instance, service, metric, tag, area, le ORDER BY ts_millis) AS previous
    FROM (SELECT DISTINCT * FROM metric_samples WHERE NOT isnan(reading))
)
WHERE previous IS NOT NULL
