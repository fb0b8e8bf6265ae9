-- One row per profile: contact, opening balance, volume and alert windows.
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
, vol AS (
    SELECT customer_id, count(*) AS n, sum(amount) AS s, count(*) FILTER (WHERE amount >= 1000000) AS nl, max(ts) AS last_ts
    FROM valid GROUP BY customer_id
),
al AS (SELECT key, count(*) AS n FROM alerts GROUP BY key)
SELECT p.customer_id, p.name, lower(trim(p.email)) AS email, a.balance AS account_balance,
    coalesce(v.n, 0) AS txn_count, CAST(coalesce(v.s, 0) AS DECIMAL(25, 2)) AS total_amount,
    coalesce(v.nl, 0) AS large_count, v.last_ts, coalesce(al.n, 0) AS alert_windows
FROM customer_profiles p
LEFT JOIN account_snapshots a ON a.customer_id = p.customer_id
LEFT JOIN vol v ON v.customer_id = p.customer_id
LEFT JOIN al ON al.key = p.customer_id
