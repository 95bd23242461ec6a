SELECT hour_ms, span_name, outcome, le, count(*) FILTER (duration_us <= le::DOUBLE * 1000) AS cumulative_count
FROM (SELECT *, unnest(['1', '5', '10', '25', '50', '100', '250', '500', '+Inf']) AS le FROM ${spans})
GROUP BY ALL
