WITH events AS (
    SELECT event_date, winner_campaign_id AS campaign_id, user_id, 1 AS fill, 0 AS impression, coalesce(winner_price, 0) AS price
    FROM ${results} WHERE is_fill
    UNION ALL SELECT event_date, campaign_id, user_id, 0, 1, price FROM ${served}
), per_user AS (
    SELECT event_date, campaign_id, user_id, sum(fill) AS f, sum(impression) AS i,
           sum(fill * price) AS fill_prices, sum(impression * price) AS impression_prices
    FROM events GROUP BY ALL
)
SELECT event_date, campaign_id, sum(f)::BIGINT AS fills, sum(i)::BIGINT AS impressions, sum(fill_prices) / 1000 AS fill_revenue,
       sum(impression_prices) / 1000 AS impression_revenue, sum(greatest(f - i, 0))::BIGINT AS missing_impressions,
       sum(greatest(i - f, 0))::BIGINT AS missing_results
FROM per_user GROUP BY event_date, campaign_id
