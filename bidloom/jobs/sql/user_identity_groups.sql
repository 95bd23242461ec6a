WITH RECURSIVE pairs AS (
    SELECT DISTINCT 'user:' || nullif(usr.id, '') AS a, 'buyer:' || nullif(usr.buyeruid, '') AS b FROM bid_requests
), links AS (
    SELECT a, b FROM pairs UNION SELECT b, a FROM pairs
), reached(node, origin) AS (
    SELECT a, a FROM links WHERE a IS NOT NULL
    UNION SELECT b, origin FROM reached JOIN links ON a = node WHERE origin < b
)
SELECT split_part(node, ':', 1) AS id_kind, node[strpos(node, ':') + 1:] AS id_value, min(origin) AS group_id,
       count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY node
