WITH per_user AS (
    SELECT campaign_id, count(*) AS seen FROM ${served} GROUP BY campaign_id, user_id
)
SELECT campaign_id, frequency, count(*) FILTER (seen = frequency) AS users, count(*) FILTER (seen >= frequency) AS users_at_least,
       sum(least(seen, frequency))::BIGINT AS impressions_kept
FROM (SELECT DISTINCT campaign_id, seen AS frequency FROM per_user) JOIN per_user USING (campaign_id) GROUP BY ALL
