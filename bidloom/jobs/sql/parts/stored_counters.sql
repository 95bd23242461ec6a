-- The readable counters of the store.
SELECT store_key, try_cast(counter_text AS INT) AS counter, expires_ms
FROM state_entries
WHERE starts_with(store_key, 'freq:') AND regexp_full_match(counter_text, '\+?[0-9]+') AND counter > 0
