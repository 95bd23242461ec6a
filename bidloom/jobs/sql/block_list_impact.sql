WITH listed AS (
    SELECT record_id, width, height, 'bcat' AS list_name, unnest(bcat) AS entry FROM ${slots}
    UNION SELECT record_id, width, height, 'badv', unnest(badv) FROM ${slots}
), ranked AS (
    SELECT *, bid = max(bid) OVER (PARTITION BY width, height) AS is_top FROM ${offers}
)
SELECT list_name, entry, count(DISTINCT record_id) AS requests, count(creative_id) AS candidates_hit,
       count(DISTINCT record_id) FILTER (is_top) AS top_bids_hit
FROM listed l
LEFT JOIN ranked o ON o.width = l.width AND o.height = l.height AND entry = if(list_name = 'bcat', category, domain)
WHERE entry IS NOT NULL GROUP BY ALL
