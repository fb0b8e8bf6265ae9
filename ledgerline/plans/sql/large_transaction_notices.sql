-- Id, customer and amount of each large valid record.
WITH valid AS (
    SELECT DISTINCT ON (source_partition, seq) *
    FROM txn_events
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL
      AND type IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'PAYMENT', 'REFUND', 'FEE', 'INTEREST', 'ADJUSTMENT')
)
SELECT source_partition, seq, transaction_id, customer_id, amount
FROM valid WHERE amount >= 1000000
