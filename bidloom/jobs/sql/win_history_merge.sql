WITH written AS (
    SELECT user_id, campaign_id || ':' || category AS member, max(window_end) AS window_end FROM ${served} GROUP BY ALL
), latest AS (
    SELECT user_id, max(window_end) AS latest FROM written GROUP BY user_id
)
SELECT user_id, member, coalesce(window_end::DOUBLE, s.score) AS score, count(*) OVER (PARTITION BY user_id) AS history_size
FROM ${stored_members} s FULL JOIN written USING (user_id, member) LEFT JOIN latest USING (user_id)
WHERE latest IS NULL OR coalesce(window_end, s.score) > latest - 3600000
