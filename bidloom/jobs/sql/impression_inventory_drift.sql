SELECT i.campaign_id, CASE WHEN c.id IS NULL THEN 'unknown' WHEN active THEN 'active' ELSE 'inactive' END AS status,
       advertiser_id, count(*) AS impressions, count(*) FILTER (price <> bid_price::VARCHAR::DOUBLE) AS price_differs,
       count(*) FILTER (i.category <> c.category) AS category_differs, count(*) FILTER (v.id IS NULL) AS creative_differs
FROM ${served} i
LEFT JOIN campaigns c ON c.id = i.campaign_id
LEFT JOIN creatives v ON v.id = i.creative_id AND v.campaign_id = i.campaign_id
GROUP BY ALL
