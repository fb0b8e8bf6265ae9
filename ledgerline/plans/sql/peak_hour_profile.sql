-- Count, mean amount and share of all valid records per payload hour.
WITH valid AS (
    SELECT DISTINCT ON (source_partition, seq) *
    FROM txn_events
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL
      AND type IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'PAYMENT', 'REFUND', 'FEE', 'INTEREST', 'ADJUSTMENT')
)
SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS txn_count, avg(CAST(amount AS DOUBLE)) AS avg_amount,
    count(*) / (SELECT count(*) FROM valid) AS share
FROM valid GROUP BY ALL
