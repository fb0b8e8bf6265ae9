-- Alert windows of the same key starting within the hour after each large record.
WITH valid AS (
    SELECT DISTINCT ON (source_partition, seq) *
    FROM txn_events
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL
      AND type IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'PAYMENT', 'REFUND', 'FEE', 'INTEREST', 'ADJUSTMENT')
),
counted AS (
    SELECT * FROM valid WHERE amount < 1000000 AND key IS NOT NULL
),
lateness AS (
    SELECT *,
        max(record_ts) OVER (PARTITION BY source_partition ORDER BY seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time,
        (epoch_us(record_ts) // 300000000 + 1) * 300000000 AS end5_us,
        (epoch_us(record_ts) // 3600000000 + 1) * 3600000000 AS end60_us
    FROM counted
),
kept5 AS (
    SELECT * FROM lateness WHERE end5_us > epoch_us(stream_time)
),
kept60 AS (
    SELECT * FROM lateness WHERE end60_us + 82800000000 > epoch_us(stream_time)
),
windows5 AS (
    SELECT key,
        to_timestamp((end5_us - 300000000) // 1000000) AS window_start,
        to_timestamp(end5_us // 1000000) AS window_end,
        count(*) AS txn_count
    FROM kept5
    GROUP BY ALL
),
alerts AS (
    SELECT key, window_start, window_end, txn_count,
        'Suspicious Activity Detected' AS message, 'HIGH' AS severity
    FROM windows5 WHERE txn_count >= 5
)
SELECT v.source_partition, v.seq, v.key, v.record_ts, v.amount,
    count(a.window_start) AS alerts_within_hour
FROM valid v LEFT JOIN alerts a
    ON a.key = v.key AND a.window_start >= v.record_ts AND a.window_start < v.record_ts + INTERVAL 1 HOUR
WHERE v.amount >= 1000000 AND v.key IS NOT NULL
GROUP BY v.source_partition, v.seq, v.key, v.record_ts, v.amount
