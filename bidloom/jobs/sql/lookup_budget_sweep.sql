WITH calls AS (
    SELECT *, (SELECT max(duration_us) FROM trace_spans s
               WHERE s.trace_id = c.trace_id AND s.parent_span_id = c.span_id AND s.span_name = 'lookup.server') AS server_us,
           unnest([1, 2, 4, 8, 16, 32]) AS budget_ms
    FROM ${spans} c WHERE span_name = 'lookup.client'
), bounded AS (
    -- The least and the most time that the call may have needed.
    SELECT *, 1000 * budget_ms AS budget_us,
           if(outcome = 'timeout', greatest(duration_us, server_us, 8001), duration_us) AS at_least,
           if(outcome = 'timeout' AND NOT coalesce(server_us > 8000, false), 'inf'::DOUBLE, at_least) AS at_most
    FROM calls
)
SELECT make_timestamp(start_us)::DATE AS event_date, budget_ms, count(*) AS lookups,
       count(*) FILTER (outcome = 'error' AND at_most <= budget_us) AS errors,
       count(*) FILTER (at_least > budget_us) AS over_budget,
       count(*) FILTER (at_least <= budget_us AND at_most > budget_us) AS unknown,
       over_budget / lookups AS over_budget_share, avg(least(at_most, budget_us)) AS avg_wait_us
FROM bounded GROUP BY event_date, budget_ms
