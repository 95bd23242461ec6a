WITH counts AS (
    SELECT record_id, list_sort(list(DISTINCT {campaign_id: campaign_id, counter: counter})) AS found
    FROM ${stored_candidates} WHERE counter IS NOT NULL AND NOT fail_open GROUP BY record_id
), categories AS (
    SELECT user_id, list(category ORDER BY category) AS recent FROM ${stored_categories} GROUP BY user_id
)
SELECT record_id, user_id, fail_open, coalesce(found, []) AS freq_counts,
       if(fail_open, [], coalesce(recent, [])) AS recent_categories
FROM ${slots} LEFT JOIN counts USING (record_id) LEFT JOIN categories USING (user_id)
