-- Each valid record with its 1-based position in its customer's history.
WITH valid AS (
    SELECT DISTINCT ON (source_partition, seq) *
    FROM txn_events
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL
      AND type IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'PAYMENT', 'REFUND', 'FEE', 'INTEREST', 'ADJUSTMENT')
)
SELECT customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY seq, source_partition) AS position,
    transaction_id, amount, type, ts, status
FROM valid
