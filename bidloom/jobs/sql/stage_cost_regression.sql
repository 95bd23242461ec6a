SELECT span_name, count(*) AS spans,
       if(count(DISTINCT candidates_in) > 1, regr_intercept(duration_us, candidates_in), NULL) AS intercept_us,
       if(count(DISTINCT candidates_in) > 1, regr_slope(duration_us, candidates_in), NULL) AS us_per_candidate,
       if(count(DISTINCT candidates_in) > 1 AND count(DISTINCT duration_us) > 1,
          pow(corr(duration_us, candidates_in), 2), NULL) AS r_squared
FROM ${spans} WHERE candidates_in IS NOT NULL AND outcome IS DISTINCT FROM 'error' GROUP BY span_name
