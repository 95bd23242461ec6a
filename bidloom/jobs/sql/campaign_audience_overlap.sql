WITH audiences AS (
    SELECT campaign_id, user_id, count(*) OVER (PARTITION BY campaign_id) AS users
    FROM (SELECT DISTINCT campaign_id, user_id FROM impressions)
)
SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, a.users AS users_a, b.users AS users_b,
       count(*) AS shared_users, count(*) / (a.users + b.users - count(*)) AS jaccard
FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.campaign_id < b.campaign_id
GROUP BY a.campaign_id, b.campaign_id, a.users, b.users
