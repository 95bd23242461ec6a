SELECT user_id, count(*) AS impressions, count(DISTINCT campaign_id) AS campaigns, sum(price / 1000) AS spend,
       min(ts_millis) AS first_ts_millis, max(ts_millis) AS last_ts_millis,
       first(campaign_id ORDER BY seen DESC, campaign_id) AS top_campaign_id
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, campaign_id) AS seen FROM ${served}) GROUP BY user_id
