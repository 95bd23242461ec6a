WITH candidates AS (
    SELECT *, 0 AS counter, false AS recent FROM ${slots} JOIN ${offers} USING (width, height)
), leaders AS (
    SELECT *, count(*) OVER (PARTITION BY record_id, bid) AS tied,
           row_number() OVER (PARTITION BY record_id, bid ORDER BY md5('42|' || record_id || '|' || creative_id) DESC) AS draw
    FROM ${judged} WHERE verdict = 'survives' QUALIFY bid = max(bid) OVER (PARTITION BY record_id)
)
SELECT creative_id, campaign_id, count(*) AS top_requests, count(*) FILTER (tied = 1) AS sole_wins,
       sum(1 / tied) AS expected_wins, count(*) FILTER (draw = 1) AS wins
FROM leaders GROUP BY ALL
