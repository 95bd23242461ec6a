WITH sums AS (
    SELECT metric, tag, step_ms, try_cast(regexp_extract(le, '^(\+Inf|[-+.0-9eE]+)$') AS DOUBLE) AS bound, sum(increase) AS seen
    FROM ${increases_by_step} WHERE ends_with(metric, '_bucket') AND bound IS NOT NULL GROUP BY ALL
), buckets AS (
    SELECT *, max(if(isinf(bound), seen, NULL)) OVER (PARTITION BY metric, tag, step_ms) AS calls,
           lag(bound) OVER ascending AS lower, lag(seen, 1, 0) OVER ascending AS below
    FROM sums WINDOW ascending AS (PARTITION BY metric, tag, step_ms ORDER BY bound)
), reaching AS (
    SELECT *, if(isinf(bound), lower,
                 coalesce(lower, 0) + (bound - coalesce(lower, 0)) * (q * calls - below) / (seen - below)) AS latency
    FROM (SELECT *, unnest([0.5, 0.95, 0.99])::DOUBLE AS q FROM buckets) WHERE calls > 0 AND seen >= q * calls
)
SELECT metric, tag, step_ms, calls, first(latency ORDER BY bound) FILTER (q = 0.5) AS p50,
       first(latency ORDER BY bound) FILTER (q = 0.95) AS p95, first(latency ORDER BY bound) FILTER (q = 0.99) AS p99
FROM reaching GROUP BY ALL
