WITH counts AS (
    SELECT record_id, list_sort(list(DISTINCT {campaign_id: campaign_id, counter: counter})) AS found
    FROM ${past_candidates} WHERE counter > 0 GROUP BY record_id
)
SELECT record_id, s.user_id, coalesce(found, []) AS freq_counts, coalesce(recent_categories, []) AS recent_categories
FROM ${slots} s LEFT JOIN counts USING (record_id)
ASOF LEFT JOIN ${recent_category_timeline} t ON s.user_id = t.user_id AND ts_millis >= valid_from_ms
