-- Per payload day, the ten customers with the most payment, transfer and withdrawal spend.
WITH valid AS (
    SELECT DISTINCT ON (source_partition, seq) *
    FROM txn_events
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL
      AND type IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'PAYMENT', 'REFUND', 'FEE', 'INTEREST', 'ADJUSTMENT')
)
, spend AS (
    SELECT CAST(ts AS DATE) AS day, customer_id, CAST(sum(amount) AS DECIMAL(25, 2)) AS spend
    FROM valid WHERE type IN ('PAYMENT', 'TRANSFER', 'WITHDRAWAL') GROUP BY ALL
)
SELECT day, rank, customer_id, spend FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY spend DESC, customer_id) AS INTEGER) AS rank FROM spend
) WHERE rank <= 10
