SELECT record_id, creative_id, campaign_id, bid AS bid_price,
       CASE WHEN verdict <> 'survives' THEN verdict
            WHEN bid < max(bid) OVER (PARTITION BY record_id, verdict) THEN 'outbid' ELSE 'top_bid' END AS fate
FROM ${stored_judged}
