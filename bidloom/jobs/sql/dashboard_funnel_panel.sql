SELECT instance, tag AS stage, step_ms, sum(increase) FILTER (metric = 'candidates_surviving_count') AS observations,
       sum(increase) FILTER (metric = 'candidates_surviving_sum') / observations AS avg_candidates
FROM ${increases_by_step} GROUP BY instance, tag, step_ms HAVING observations > 0
