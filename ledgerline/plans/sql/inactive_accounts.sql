-- Accounts whose customer id matches no valid record.
WITH valid AS (
    SELECT DISTINCT ON (source_partition, seq) *
    FROM txn_events
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL
      AND type IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'PAYMENT', 'REFUND', 'FEE', 'INTEREST', 'ADJUSTMENT')
)
SELECT customer_id, name, balance, version, last_transaction_time
FROM account_snapshots a WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.customer_id = a.customer_id)
