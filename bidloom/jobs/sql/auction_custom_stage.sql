WITH secure AS (
    SELECT record_id, count(*)::INT AS survivors, max(bid) AS price,
           first(creative_id ORDER BY bid DESC, md5('42|' || record_id || '|' || creative_id) DESC) AS winner
    FROM ${stored_judged}
    WHERE verdict = 'survives' AND NOT (secure = 1 AND regexp_matches(markup, '[hH][tT][tT][pP]://'))
    GROUP BY record_id
)
SELECT record_id, if(b.nbr IS NULL AND winner IS NULL, 'NO_FILL_OTHER', outcome) AS outcome,
       if(b.nbr IS NULL AND winner IS NULL, 0, b.nbr) AS nbr, candidates_after_floor,
       coalesce(survivors, 0) AS candidates_after_custom, winner AS winner_creative_id, price AS winner_price
FROM ${auction_batch} b LEFT JOIN secure USING (record_id)
