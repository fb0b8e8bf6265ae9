-- Records more than three sample standard deviations above the mean of at least ten earlier amounts.
WITH valid AS (
    SELECT DISTINCT ON (source_partition, seq) *
    FROM txn_events
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL
      AND type IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'PAYMENT', 'REFUND', 'FEE', 'INTEREST', 'ADJUSTMENT')
)
, moments AS (
    SELECT customer_id, source_partition, seq, amount,
        count(*) OVER w AS prior_count,
        avg(CAST(amount AS DOUBLE)) OVER w AS prior_mean,
        stddev_samp(CAST(amount AS DOUBLE)) OVER w AS prior_stddev
    FROM valid
    WINDOW w AS (PARTITION BY customer_id ORDER BY seq, source_partition
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT * FROM moments
WHERE prior_count >= 10 AND CAST(amount AS DOUBLE) > prior_mean + 3 * prior_stddev
