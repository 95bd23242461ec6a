WITH prices AS (
    SELECT record_id, max(bid) AS unchecked,
           max(bid) FILTER (user_id = '' OR (coalesce(counter, 0) < frequency_cap AND NOT recent)) AS checked
    FROM ${stored_judged} WHERE verdict = 'survives' GROUP BY record_id
)
SELECT floor(ts_millis / 3600000)::BIGINT * 3600000 AS hour_ms, count(*) AS requests, count(unchecked) AS fills_open,
       count(checked) AS fills_enforced, coalesce(sum(unchecked), 0) / 1000 AS revenue_open,
       coalesce(sum(checked), 0) / 1000 AS revenue_enforced, count(*) FILTER (unchecked IS DISTINCT FROM checked) AS changed
FROM ${slots} LEFT JOIN prices USING (record_id)
WHERE NOT enrich_ok GROUP BY hour_ms
