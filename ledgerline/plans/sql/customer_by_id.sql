-- Profiles whose id appears as a payload customer id anywhere in the topic.
SELECT * FROM customer_profiles p
WHERE EXISTS (SELECT 1 FROM txn_events e WHERE e.customer_id = p.customer_id)
