-- Monthly count and amount per normalised category.
WITH valid AS (
    SELECT DISTINCT ON (source_partition, seq) *
    FROM txn_events
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL
      AND type IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'PAYMENT', 'REFUND', 'FEE', 'INTEREST', 'ADJUSTMENT')
)
SELECT CAST(date_trunc('month', ts) AS DATE) AS month, upper(trim(category)) AS category_norm,
    count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(25, 2)) AS total_amount
FROM valid GROUP BY ALL
