-- The auction result of every slot, given the relation "candidates".
WITH counted AS (
    SELECT record_id, count(*) AS initial, count(*) FILTER (verdict NOT LIKE 'blocked%') AS unblocked,
           count(*) FILTER (verdict IN ('below_floor', 'survives')) AS uncapped,
           count(*) FILTER (verdict = 'survives') AS survivors,
           first({campaign_id: campaign_id, creative_id: creative_id, bid: bid}
                 ORDER BY bid DESC, md5('42|' || record_id || '|' || creative_id) DESC)
               FILTER (verdict = 'survives') AS winner
    FROM ${judged} GROUP BY record_id
)
SELECT record_id, request_id, user_id, imp_id, ts_millis,
       CASE WHEN survivors > 0 THEN 'FILLED' WHEN uncapped > 0 THEN 'NO_FILL_FLOOR'
            WHEN unblocked > 0 THEN 'NO_FILL_FREQ_COMPSEP' ELSE 'NO_FILL_BLOCKING' END AS outcome,
       CASE WHEN survivors > 0 THEN NULL WHEN uncapped > 0 THEN 203 WHEN unblocked > 0 THEN 202
            WHEN initial > 0 THEN 201 ELSE 200 END AS nbr,
       winner.campaign_id AS winner_campaign_id, winner.creative_id AS winner_creative_id, winner.bid AS winner_price,
       coalesce(initial, 0)::INT AS candidates_initial, coalesce(unblocked, 0)::INT AS candidates_after_blocking,
       coalesce(uncapped, 0)::INT AS candidates_after_freq_compsep, coalesce(survivors, 0)::INT AS candidates_after_floor
FROM ${slots} LEFT JOIN counted USING (record_id)
