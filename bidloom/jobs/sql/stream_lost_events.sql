WITH fills AS (
    SELECT record_id, user_id, winner_campaign_id AS campaign_id, ts_millis FROM ${results} WHERE is_fill
), matches AS (
    SELECT f.record_id AS fill, i.record_id AS impression
    FROM fills f JOIN impressions i USING (user_id, campaign_id) WHERE i.ts_millis - f.ts_millis BETWEEN 0 AND 1000
)
SELECT 'auction_results' AS topic, * FROM fills WHERE record_id NOT IN (SELECT fill FROM matches)
UNION
SELECT 'impressions', record_id, user_id, campaign_id, ts_millis FROM impressions
WHERE record_id NOT IN (SELECT impression FROM matches)
