SELECT event_date, campaign_id, creative_id, advertiser_id, count(*) AS impressions, sum(price / 1000) AS spend,
       max(ts_millis) AS last_ts_millis
FROM ${served} LEFT JOIN campaigns ON id = campaign_id GROUP BY ALL
