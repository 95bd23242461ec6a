WITH writes AS (
    SELECT 'freq:' || user_id || ':' || campaign_id AS store_key, window_end + 2000 AS written, count(*) AS added,
           window_end + 86402000 AS expires_ms
    FROM ${served} GROUP BY ALL
    UNION ALL SELECT store_key, NULL, counter, expires_ms FROM ${stored_counters}
), marked AS (
    SELECT *, if(lag(expires_ms) OVER (PARTITION BY store_key ORDER BY written NULLS FIRST) < written, written, NULL) AS restart
    FROM writes
), restarted AS (
    SELECT *, max(restart) OVER (PARTITION BY store_key) AS since FROM marked
)
SELECT store_key, (sum(added) FILTER (since IS NULL OR written >= since))::BIGINT AS counter,
       last(expires_ms ORDER BY written NULLS FIRST) AS expires_ms,
       CASE count(written) WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS action
FROM restarted GROUP BY store_key
