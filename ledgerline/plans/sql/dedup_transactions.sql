-- The first valid record of every transaction id; records without an id all kept.
WITH valid AS (
    SELECT DISTINCT ON (source_partition, seq) *
    FROM txn_events
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL
      AND type IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'PAYMENT', 'REFUND', 'FEE', 'INTEREST', 'ADJUSTMENT')
),
firsts AS (
    SELECT * FROM (
        SELECT DISTINCT ON (transaction_id) * FROM valid WHERE transaction_id IS NOT NULL
        ORDER BY transaction_id, seq, source_partition
    )
    UNION ALL
    SELECT * FROM valid WHERE transaction_id IS NULL
)
SELECT key, source_partition, seq, record_ts, transaction_id, customer_id, type, amount, ts, status FROM firsts
