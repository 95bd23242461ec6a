WITH minutes AS (
    SELECT *, count(*) OVER (PARTITION BY minute_ms) AS in_minute, 20 * in_minute >= count(*) OVER (PARTITION BY hour_ms) AS burst
    FROM ${results}
)
SELECT event_date, count(DISTINCT minute_ms) FILTER (burst) AS burst_minutes, count(*) FILTER (burst) AS burst_auctions,
       count(*) FILTER (NOT burst) AS calm_auctions, avg(is_fill::INT) FILTER (burst) AS burst_fill_rate,
       avg(is_fill::INT) FILTER (NOT burst) AS calm_fill_rate, max(in_minute) AS peak_per_minute
FROM minutes GROUP BY event_date
