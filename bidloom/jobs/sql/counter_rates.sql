SELECT instance, service, metric, tag, area, le, ts_millis, is_reset, increase,
       sum(increase) OVER (PARTITION BY instance, service, metric, tag, area, le ORDER BY ts_millis
                           RANGE BETWEEN 59999 PRECEDING AND CURRENT ROW) / 60 AS rate_per_second
FROM ${increases}
WHERE ends_with(metric, '_bucket') OR ends_with(metric, '_sum') OR ends_with(metric, '_count')
