WITH fates AS (
    SELECT DISTINCT record_id, campaign_id, fate,
           max(if(fate = 'top_bid', bid_price, NULL)) OVER (PARTITION BY record_id) - bid_price AS shortfall
    FROM ${auction_candidate_trace}
)
SELECT id AS campaign_id, count(fate) AS entered, count(*) FILTER (fate LIKE 'blocked%') AS blocked,
       count(*) FILTER (fate = 'capped') AS capped, count(*) FILTER (fate = 'separated') AS separated,
       count(*) FILTER (fate = 'below_floor') AS below_floor, count(*) FILTER (fate = 'outbid') AS outbid,
       count(*) FILTER (fate = 'top_bid') AS top_bid, avg(shortfall) FILTER (fate = 'outbid') AS avg_shortfall
FROM campaigns LEFT JOIN fates ON id = fates.campaign_id
WHERE active GROUP BY id
