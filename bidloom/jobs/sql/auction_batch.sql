WITH candidates AS ${stored_candidates}
SELECT * FROM ${decisions}
