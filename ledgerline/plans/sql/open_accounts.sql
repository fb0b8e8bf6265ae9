-- An account at version 0 for every profile without one.
SELECT customer_id, name, balance, CAST(0 AS BIGINT) AS version
FROM customer_profiles p WHERE NOT EXISTS (SELECT 1 FROM account_snapshots a WHERE a.customer_id = p.customer_id)
