-- Per key: net of counted deposits minus withdrawals and the last ten counted records.
WITH valid AS (
    SELECT DISTINCT ON (source_partition, seq) *
    FROM txn_events
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL
      AND type IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'PAYMENT', 'REFUND', 'FEE', 'INTEREST', 'ADJUSTMENT')
)
, counted AS (SELECT * FROM valid WHERE amount < 1000000 AND key IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC, source_partition DESC) AS rn FROM counted
)
SELECT key,
    CAST(sum(CASE type WHEN 'DEPOSIT' THEN amount WHEN 'WITHDRAWAL' THEN -amount ELSE 0 END) AS DECIMAL(25, 2)) AS balance,
    list({'seq': seq, 'transaction_id': transaction_id, 'customer_id': customer_id, 'type': type,
          'amount': amount, 'ts': ts, 'status': status} ORDER BY seq, source_partition)
        FILTER (WHERE rn <= 10) AS recent
FROM ranked GROUP BY key
