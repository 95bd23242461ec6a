-- Each slot's candidates with the state that the impression log implies at its time.
WITH timed AS (
    SELECT s.*, t.recent_categories
    FROM ${slots} s ASOF LEFT JOIN ${recent_category_timeline} t ON s.user_id = t.user_id AND ts_millis >= valid_from_ms
)
SELECT s.*, o.* EXCLUDE (width, height), c.counter, list_contains(recent_categories, category) AS recent
FROM timed s JOIN ${offers} o USING (width, height)
LEFT JOIN ${counter_timeline} c ON c.user_id = s.user_id AND c.campaign_id = o.campaign_id
                               AND ts_millis >= valid_from_ms AND ts_millis < valid_to_ms
