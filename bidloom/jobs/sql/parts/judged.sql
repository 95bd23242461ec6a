-- The rows of the relation "candidates", with the first rule that drops each.
SELECT *, CASE WHEN list_contains(bcat, category) THEN 'blocked_category'
               WHEN list_contains(badv, domain) THEN 'blocked_domain'
               WHEN if(fail_open, 0, coalesce(counter, 0)) >= frequency_cap THEN 'capped'
               WHEN recent AND NOT fail_open THEN 'separated'
               WHEN bidfloor > 0 AND bid < bidfloor THEN 'below_floor'
               ELSE 'survives' END AS verdict
FROM candidates
