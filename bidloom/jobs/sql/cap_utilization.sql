SELECT id AS campaign_id, frequency_cap, count(counter) AS live_users, count(*) FILTER (counter = frequency_cap) AS at_cap,
       count(*) FILTER (counter > frequency_cap) AS over_cap, avg((counter >= frequency_cap)::INT) AS capped_share
FROM campaigns LEFT JOIN ${live_counters} c ON id = c.campaign_id GROUP BY id, frequency_cap
