WITH dated AS (
    SELECT *, min(event_date) OVER (PARTITION BY campaign_id, user_id) AS first_date FROM ${served}
)
SELECT campaign_id, event_date, count(*) AS impressions, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (event_date = first_date) AS new_users,
       (SELECT count(DISTINCT user_id) FROM dated e WHERE e.campaign_id = d.campaign_id AND e.event_date <= d.event_date)
           AS cumulative_users
FROM dated d GROUP BY campaign_id, event_date
