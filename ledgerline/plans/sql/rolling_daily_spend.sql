-- Per valid record: count and sum of its customer's records in (t - 24 h, t].
WITH valid AS (
    SELECT DISTINCT ON (source_partition, seq) *
    FROM txn_events
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL
      AND type IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'PAYMENT', 'REFUND', 'FEE', 'INTEREST', 'ADJUSTMENT')
)
SELECT source_partition, seq, customer_id, record_ts,
    count(*) OVER w AS count_24h,
    CAST(sum(amount) OVER w AS DECIMAL(25, 2)) AS amount_24h
FROM valid
WINDOW w AS (PARTITION BY customer_id ORDER BY epoch_us(record_ts)
             RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
