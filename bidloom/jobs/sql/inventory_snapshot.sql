SELECT c.id AS campaign_id, advertiser_id, domain AS advertiser_domain, category, bid_price::DOUBLE AS bid_price,
       frequency_cap,
       coalesce((SELECT list({id: v.id, width: width, height: height, markup: markup} ORDER BY v.id)
                 FROM creatives v WHERE v.campaign_id = c.id), []) AS creatives
FROM campaigns c JOIN advertisers a ON a.id = advertiser_id
WHERE active
