-- Per UTC day of record time: drift of payload time from record time + 8 hours.
WITH valid AS (
    SELECT DISTINCT ON (source_partition, seq) *
    FROM txn_events
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL
      AND type IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'PAYMENT', 'REFUND', 'FEE', 'INTEREST', 'ADJUSTMENT')
)
, skews AS (
    SELECT CAST(record_ts AT TIME ZONE 'UTC' AS DATE) AS day,
        CAST(floor((epoch_us(ts) - epoch_us(record_ts) - 28800000000) / 1000000.0) AS BIGINT) AS skew
    FROM valid
)
SELECT day, count(*) AS records, avg(CAST(skew AS DOUBLE)) AS mean_skew, max(abs(skew)) AS max_abs_skew,
    count(*) FILTER (WHERE abs(skew) > 60) AS skewed_count
FROM skews GROUP BY day
