-- One row per kept record whose running window count reaches five or more.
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
)
SELECT * FROM (
    SELECT key,
        to_timestamp((end5_us - 300000000) // 1000000) AS window_start,
        to_timestamp(end5_us // 1000000) AS window_end,
        source_partition, seq,
        row_number() OVER (PARTITION BY key, end5_us ORDER BY seq, source_partition) AS running_count
    FROM kept5
) WHERE running_count >= 5
