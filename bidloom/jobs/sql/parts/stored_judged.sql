-- The judged candidates under the stored state.
WITH candidates AS ${stored_candidates}
SELECT * FROM ${judged}
