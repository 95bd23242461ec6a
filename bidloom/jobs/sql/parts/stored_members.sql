-- All win history members of the store.
SELECT store_key, store_key[12:] AS user_id, unnest(members, recursive := true)
FROM state_entries
WHERE starts_with(store_key, 'winhistory:')
