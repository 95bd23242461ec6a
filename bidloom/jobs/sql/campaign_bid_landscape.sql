WITH entries AS (
    SELECT DISTINCT record_id, campaign_id, bid, bidfloor, verdict FROM ${stored_judged}
    WHERE verdict IN ('below_floor', 'survives')
), rivals AS (
    SELECT *, max(if(verdict = 'survives', bid, NULL)) OVER (
        PARTITION BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS rival
    FROM entries
), trials AS (
    SELECT id AS campaign_id, bid_percent, bid_price::VARCHAR::DOUBLE * (bid_percent / 100) AS trial_bid
    FROM (SELECT *, unnest([50, 100, 125, 150, 200]) AS bid_percent FROM campaigns WHERE active)
)
SELECT t.*, count(record_id) AS eligible, count(record_id) FILTER (rival IS NULL OR rival < trial_bid) AS sole_wins,
       count(record_id) FILTER (rival = trial_bid) AS tied
FROM trials t LEFT JOIN rivals r ON r.campaign_id = t.campaign_id AND NOT (bidfloor > 0 AND trial_bid < bidfloor)
GROUP BY ALL
