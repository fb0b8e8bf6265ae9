-- Payload customers of valid records without an account.
WITH valid AS (
    SELECT DISTINCT ON (source_partition, seq) *
    FROM txn_events
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL
      AND type IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'PAYMENT', 'REFUND', 'FEE', 'INTEREST', 'ADJUSTMENT')
)
SELECT v.customer_id, count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(25, 2)) AS total_amount,
    bool_or(p.customer_id IS NOT NULL) AS has_profile, min(ts) AS first_ts, max(ts) AS last_ts
FROM valid v LEFT JOIN customer_profiles p ON p.customer_id = v.customer_id
WHERE NOT EXISTS (SELECT 1 FROM account_snapshots a WHERE a.customer_id = v.customer_id)
GROUP BY v.customer_id
