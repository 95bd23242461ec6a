SELECT allowance_ms, (SELECT count(DISTINCT record_id) FROM impressions) AS impressions, count(record_id) AS dropped,
       count(record_id) / (SELECT nullif(count(DISTINCT record_id), 0) FROM impressions) AS dropped_share,
       count(DISTINCT user_id) AS users_affected
FROM (SELECT unnest([0, 2000, 4000, 10000, 60000, 3600000])::BIGINT AS allowance_ms)
LEFT JOIN ${arrivals} ON overdue_ms >= allowance_ms
GROUP BY allowance_ms
