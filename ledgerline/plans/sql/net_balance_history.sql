-- The key's net balance of counted deposits minus withdrawals after each counted record.
WITH valid AS (
    SELECT DISTINCT ON (source_partition, seq) *
    FROM txn_events
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL
      AND type IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'PAYMENT', 'REFUND', 'FEE', 'INTEREST', 'ADJUSTMENT')
)
SELECT key, source_partition, seq, type, amount,
    CAST(sum(CASE type WHEN 'DEPOSIT' THEN amount WHEN 'WITHDRAWAL' THEN -amount ELSE 0 END)
         OVER (PARTITION BY key ORDER BY seq, source_partition ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS DECIMAL(25, 2)) AS balance_after
FROM valid WHERE amount < 1000000 AND key IS NOT NULL
