-- Bursts of five or more counted records within five minutes, and whether an alert window touches them.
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
),
numbered AS (
    SELECT *, row_number() OVER w AS n, lead(record_ts, 4) OVER w - record_ts < INTERVAL 5 MINUTE AS opens
    FROM counted WINDOW w AS (PARTITION BY key ORDER BY record_ts, seq, source_partition)
),
reached AS (
    SELECT *, max(CASE WHEN opens THEN n + 4 END) OVER (PARTITION BY key ORDER BY n) AS last_n FROM numbered
),
members AS (
    SELECT *, n > coalesce(lag(last_n) OVER (PARTITION BY key ORDER BY n), 0) AS begins FROM reached
),
bursts AS (
    SELECT key, burst, min(record_ts) AS burst_start, max(record_ts) AS burst_end, count(*) AS txn_count,
        CAST(sum(amount) AS DECIMAL(25, 2)) AS total_amount
    FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY key ORDER BY n) AS burst FROM members WHERE n <= last_n)
    GROUP BY key, burst
)
SELECT key, burst_start, burst_end, txn_count, total_amount,
    EXISTS (SELECT 1 FROM alerts a WHERE a.key = b.key AND a.window_start <= b.burst_end AND a.window_end > b.burst_start) AS alerted
FROM bursts b
