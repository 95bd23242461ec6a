WITH written AS (
    SELECT store_key, counter::VARCHAR AS counter_text, expires_ms FROM ${frequency_counter_merge} WHERE action <> 'kept'
    UNION ALL BY NAME
    SELECT 'winhistory:' || user_id AS store_key, list({member: member, score: score}) AS members
    FROM ${win_history_merge} WHERE user_id IN (SELECT user_id FROM impressions) GROUP BY user_id
)
SELECT store_key, counter_text, expires_ms,
       [{member: won.member, score: won.score} FOR won IN list_sort([{score: m.score, member: m.member} FOR m IN members])]
           AS members
FROM (FROM written UNION ALL BY NAME FROM state_entries ANTI JOIN written USING (store_key))
WHERE NOT EXISTS (FROM (SELECT max(ts_millis) AS now FROM impressions) WHERE expires_ms < now)
