-- Per payload customer: share of records at payload hours 23 and 0-5.
WITH valid AS (
    SELECT DISTINCT ON (source_partition, seq) *
    FROM txn_events
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL
      AND type IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'PAYMENT', 'REFUND', 'FEE', 'INTEREST', 'ADJUSTMENT')
)
SELECT customer_id, count(*) AS txn_count,
    count(*) FILTER (WHERE hour(ts) = 23 OR hour(ts) <= 5) AS night_count,
    count(*) FILTER (WHERE hour(ts) = 23 OR hour(ts) <= 5) / count(*) AS night_share
FROM valid GROUP BY customer_id
