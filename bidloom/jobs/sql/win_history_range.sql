SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score, member))::INT AS position, member, score
FROM ${stored_members} WHERE score >= 0
