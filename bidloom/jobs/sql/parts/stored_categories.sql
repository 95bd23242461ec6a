-- The recent categories of each user in the store.
SELECT DISTINCT user_id, member[strpos(member, ':') + 1:] AS category
FROM ${stored_members}
WHERE score >= 0 AND contains(member, ':')
