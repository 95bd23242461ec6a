SELECT hour_ms, count(*) AS auctions, count(*) FILTER (is_fill) AS filled,
       count(*) FILTER (outcome = 'NO_FILL_BLOCKING') AS no_fill_blocking,
       count(*) FILTER (outcome = 'NO_FILL_FREQ_COMPSEP') AS no_fill_freq_compsep,
       count(*) FILTER (outcome = 'NO_FILL_FLOOR') AS no_fill_floor,
       auctions - filled - no_fill_blocking - no_fill_freq_compsep - no_fill_floor AS no_fill_other,
       count(*) FILTER (outcome = 'NO_FILL_BLOCKING' AND candidates_initial = 0) AS no_creative, filled / auctions AS fill_rate
FROM ${results} GROUP BY hour_ms
