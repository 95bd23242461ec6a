-- Each increase once for every step whose trailing minute holds it.
SELECT *, (ceil(ts_millis / 5000)::BIGINT + unnest(range(12))) * 5000 AS step_ms
FROM ${increases}
