WITH visible AS (
    SELECT s.record_id, campaign_id, category, s.ts_millis - window_end AS age
    FROM ${slots} s JOIN ${served} i ON i.user_id = s.user_id AND window_end + 2000 <= s.ts_millis
), counters AS (
    SELECT record_id, campaign_id, count(*) AS counter FROM visible WHERE age < 86400000 GROUP BY ALL
), categories AS (
    SELECT DISTINCT record_id, category, true AS recent FROM visible WHERE age < 3600000
), candidates AS (
    SELECT * FROM ${slots} JOIN ${offers} USING (width, height)
    LEFT JOIN counters USING (record_id, campaign_id) LEFT JOIN categories USING (record_id, category)
)
SELECT * FROM ${decisions}
