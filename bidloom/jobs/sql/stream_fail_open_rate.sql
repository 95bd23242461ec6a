SELECT floor(ts_millis / 60000)::BIGINT * 60000 AS minute_ms, sum(increase) AS lookups,
       sum(if(tag = 'timeout', increase, 0)) AS timeouts, sum(if(tag = 'error', increase, 0)) AS errors,
       (timeouts + errors) / lookups AS fail_open_rate
FROM ${increases} WHERE metric = 'lookup_duration_seconds_bucket' AND le = '+Inf'
GROUP BY minute_ms HAVING lookups > 0
