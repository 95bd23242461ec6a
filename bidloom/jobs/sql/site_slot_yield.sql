WITH bids AS (
    SELECT record_id, list(bid ORDER BY bid DESC) AS best
    FROM (SELECT DISTINCT record_id, campaign_id, bid FROM ${stored_judged} WHERE verdict = 'survives') GROUP BY record_id
)
SELECT site_id, tagid, count(*) AS requests, count(winner_price) AS fills, count(*) FILTER (nbr = 200) AS no_creative,
       count(*) FILTER (nbr = 201) AS blocked, count(*) FILTER (nbr = 202) AS capped_or_separated,
       count(*) FILTER (nbr = 203) AS below_floor, coalesce(sum(winner_price), 0) / 1000 AS revenue,
       avg(best[1] - best[2]) AS avg_margin
FROM ${slots} JOIN ${auction_batch} USING (record_id) LEFT JOIN bids USING (record_id)
GROUP BY site_id, tagid
