WITH candidates AS ${past_candidates}
SELECT * FROM ${decisions}
