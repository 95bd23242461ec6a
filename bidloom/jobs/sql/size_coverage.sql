WITH imps AS (
    SELECT unnest(imp).banner AS banner, generate_subscripts(imp, 1) AS place FROM bid_requests
), demand AS (
    SELECT banner.w AS width, banner.h AS height, count(*) FILTER (place = 1) AS firsts, count(*) FILTER (place > 1) AS others
    FROM imps GROUP BY ALL
)
SELECT width, height, coalesce(firsts, 0) AS first_imps, coalesce(others, 0) AS ignored_imps,
       count(c.id) AS active_creatives, count(DISTINCT c.id) AS active_campaigns,
       count(DISTINCT category) AS categories, max(bid_price) AS top_bid
FROM demand FULL JOIN creatives USING (width, height) LEFT JOIN campaigns c ON c.id = campaign_id AND active
GROUP BY ALL
