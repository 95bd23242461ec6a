WITH paired AS (
    SELECT event_date, i.category, ts_millis - lag(ts_millis) OVER same < 3600000 AS is_repeat,
           ts_millis < lag(window_end) OVER same + 2000 AS is_hidden, advertiser_id <> lag(advertiser_id) OVER same AS is_rival
    FROM ${served} i LEFT JOIN campaigns ON id = campaign_id
    WINDOW same AS (PARTITION BY user_id, i.category ORDER BY ts_millis, record_id)
)
SELECT event_date, category, count(*) AS impressions, count(*) FILTER (is_repeat) AS repeats,
       count(*) FILTER (is_repeat AND is_hidden) AS hidden_repeats, count(*) FILTER (is_repeat AND is_rival) AS rival_repeats
FROM paired GROUP BY ALL
