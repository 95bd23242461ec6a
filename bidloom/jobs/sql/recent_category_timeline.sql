SELECT w.user_id, w.window_end + 2000 AS valid_from_ms,
       lead(w.window_end) OVER (PARTITION BY w.user_id ORDER BY w.window_end) + 2000 AS valid_to_ms,
       list_sort(list(DISTINCT category)) AS recent_categories, count(DISTINCT (campaign_id, category))::INT AS history_size
FROM (SELECT DISTINCT user_id, window_end FROM ${served}) w
JOIN ${served} i ON i.user_id = w.user_id AND i.window_end <= w.window_end AND i.window_end > w.window_end - 3600000
GROUP BY w.user_id, w.window_end
