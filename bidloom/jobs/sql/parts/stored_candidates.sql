-- Each slot's candidates with the user's stored state, whether or not the lookup worked.
SELECT s.*, o.* EXCLUDE (width, height), c.counter, r.category IS NOT NULL AS recent
FROM ${slots} s
JOIN ${offers} o USING (width, height)
LEFT JOIN ${stored_counters} c ON c.store_key = 'freq:' || s.user_id || ':' || o.campaign_id
LEFT JOIN ${stored_categories} r ON r.user_id = s.user_id AND r.category = o.category
