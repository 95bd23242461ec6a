-- The creatives of active campaigns.
SELECT v.id AS creative_id, campaign_id, width, height, markup, domain, category,
       bid_price::VARCHAR::DOUBLE AS bid, frequency_cap
FROM creatives v JOIN campaigns c ON c.id = campaign_id JOIN advertisers a ON a.id = advertiser_id
WHERE active
