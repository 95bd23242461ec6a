SELECT store_key, '' AS member, 'counter' AS kind, regexp_extract(store_key, '(?s)^freq:(.*):', 1) AS user_id,
       string_split(store_key, ':')[-1] AS campaign_id, NULL::VARCHAR AS category, counter, expires_ms, NULL::DOUBLE AS score
FROM ${stored_counters} WHERE contains(store_key[6:], ':')
UNION ALL
SELECT store_key, member, 'history', user_id, split_part(member, ':', 1), member[strpos(member, ':') + 1:], NULL, NULL, score
FROM ${stored_members} WHERE contains(member, ':') AND score >= 0
