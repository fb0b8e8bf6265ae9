-- Large valid records, flagged high-risk and needing approval.
WITH valid AS (
    SELECT DISTINCT ON (source_partition, seq) *
    FROM txn_events
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL
      AND type IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'PAYMENT', 'REFUND', 'FEE', 'INTEREST', 'ADJUSTMENT')
)
SELECT key, source_partition, seq, record_ts, transaction_id, customer_id, type, amount, ts, status, true AS high_risk, true AS needs_approval
FROM valid WHERE amount >= 1000000
