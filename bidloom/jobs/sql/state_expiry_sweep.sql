WITH swept AS (
    SELECT *, starts_with(store_key, 'winhistory:') AS is_history,
           list_sort([{score: won.score, member: won.member} FOR won IN members
                      IF NOT starts_with(store_key, 'winhistory:') OR won.score > 1740961800000 - 3600000]) AS kept
    FROM state_entries WHERE expires_ms IS NULL OR expires_ms >= 1740961800000
)
SELECT store_key, counter_text, expires_ms, [{member: won.member, score: won.score} FOR won IN kept] AS members
FROM swept WHERE NOT is_history OR len(kept) > 0
