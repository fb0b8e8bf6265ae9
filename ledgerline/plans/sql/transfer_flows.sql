-- Count, total and time range per (source account, destination account).
WITH valid AS (
    SELECT DISTINCT ON (source_partition, seq) *
    FROM txn_events
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL
      AND type IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'PAYMENT', 'REFUND', 'FEE', 'INTEREST', 'ADJUSTMENT')
)
SELECT source_account_id, destination_account_id, count(*) AS txn_count,
    CAST(sum(amount) AS DECIMAL(25, 2)) AS total_amount, min(ts) AS first_ts, max(ts) AS last_ts
FROM valid WHERE source_account_id IS NOT NULL AND destination_account_id IS NOT NULL
GROUP BY ALL
