-- Valid records that arrived high-risk or are large.
WITH valid AS (
    SELECT DISTINCT ON (source_partition, seq) *
    FROM txn_events
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL
      AND type IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'PAYMENT', 'REFUND', 'FEE', 'INTEREST', 'ADJUSTMENT')
)
SELECT key, source_partition, seq, record_ts, transaction_id, customer_id, type, amount, ts, status, amount >= 1000000 AS is_large, coalesce(high_risk, false) AS arrived_high_risk
FROM valid WHERE coalesce(high_risk, false) OR amount >= 1000000
