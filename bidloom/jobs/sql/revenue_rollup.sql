WITH owned AS (
    SELECT i.*, advertiser_id FROM ${served} i LEFT JOIN campaigns ON id = campaign_id
), grains AS (
    SELECT 'campaign' AS grain, advertiser_id, campaign_id, NULL AS category, price FROM owned
    UNION ALL SELECT 'advertiser', advertiser_id, NULL, NULL, price FROM owned
    UNION ALL SELECT 'category', NULL, NULL, category, price FROM owned
    UNION ALL SELECT 'total', NULL, NULL, NULL, price FROM owned
)
SELECT grain, advertiser_id, campaign_id, category, count(*) AS impressions, sum(price / 1000) AS revenue, avg(price) AS avg_cpm
FROM grains GROUP BY ALL
