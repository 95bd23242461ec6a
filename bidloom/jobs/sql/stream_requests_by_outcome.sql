SELECT floor(start_us / 60000000)::BIGINT * 60000 AS minute_ms, outcome, count(*) AS requests,
       sum(duration_us)::BIGINT AS total_us, max(duration_us) AS max_us
FROM ${spans} WHERE span_name = 'request' GROUP BY ALL
