WITH calls AS (
    SELECT *, row_number() OVER along AS place, lead(start_us) OVER along AS next_us
    FROM ${spans} WHERE span_name = 'lookup.client' WINDOW along AS (ORDER BY start_us, trace_id, span_id)
), failures AS (
    SELECT *, place - row_number() OVER (ORDER BY place) AS run FROM calls WHERE outcome IN ('timeout', 'error')
)
SELECT row_number() OVER (ORDER BY run) AS episode_no, min(start_us) AS first_start_us, max(start_us) AS last_start_us,
       count(*) FILTER (outcome = 'timeout') AS timeouts, count(*) FILTER (outcome = 'error') AS errors,
       last(next_us ORDER BY place) AS recovered_us
FROM failures GROUP BY run HAVING count(*) >= 5
