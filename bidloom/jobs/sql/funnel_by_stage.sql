WITH staged AS (
    SELECT minute_ms, unnest(['initial', 'blocking', 'freq+compsep', 'floor', 'selection']) AS stage, unnest(range(1, 6)) AS n,
           [candidates_initial, candidates_after_blocking, candidates_after_freq_compsep, candidates_after_floor,
            is_fill::INT] AS survivors
    FROM ${results}
)
SELECT minute_ms, stage, count(*) AS reached, count(*) FILTER (survivors[n] <= 0) AS emptied,
       avg(survivors[n]) AS avg_surviving, 1 - sum(survivors[n]) / sum(survivors[n - 1]) AS drop_ratio
FROM staged WHERE n = 1 OR list_min(survivors[:n - 1]) > 0 GROUP BY minute_ms, stage
