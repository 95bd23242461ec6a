WITH clock AS (
    -- Each event time that was the newest so far, with the arrival that brought it.
    SELECT newest, min(arrived_ms) AS fired_ms
    FROM (SELECT *, max(ts_millis) OVER (ORDER BY arrived_ms, record_id) AS newest FROM impressions) GROUP BY newest
), judged AS (
    SELECT *, overdue_ms >= 4000 AS lost,
           if(lost OR fired_ms IS NULL, NULL, greatest(fired_ms, arrived_ms) - ts_millis) AS delay
    FROM ${arrivals} ASOF LEFT JOIN clock ON window_end + 2000 <= newest
)
SELECT floor(ts_millis / 3600000)::BIGINT * 3600000 AS hour_ms, count(delay) AS counted, count(*) FILTER (lost) AS dropped,
       count(*) - counted - dropped AS pending, count(*) FILTER (delay <= 12000) AS within_target,
       avg(delay) AS avg_delay_ms, max(delay) AS max_delay_ms
FROM judged GROUP BY hour_ms
