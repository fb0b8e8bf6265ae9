-- Volume per normalised currency and type, summed as given.
WITH valid AS (
    SELECT DISTINCT ON (source_partition, seq) *
    FROM txn_events
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL
      AND type IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'PAYMENT', 'REFUND', 'FEE', 'INTEREST', 'ADJUSTMENT')
)
SELECT upper(trim(currency)) AS currency_norm, type, count(*) AS txn_count,
    CAST(sum(amount) AS DECIMAL(25, 2)) AS total_amount,
    count(*) FILTER (WHERE amount >= 1000000) AS large_count
FROM valid GROUP BY ALL
