WITH candidates AS (SELECT *, 0 AS counter, false AS recent FROM ${slots} JOIN ${offers} USING (width, height))
SELECT * FROM ${decisions}
