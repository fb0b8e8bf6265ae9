-- Each valid record posted to its customer's account in arrival order.
WITH RECURSIVE valid AS (
    SELECT DISTINCT ON (source_partition, seq) *
    FROM txn_events
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL
      AND type IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'PAYMENT', 'REFUND', 'FEE', 'INTEREST', 'ADJUSTMENT')
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY seq, source_partition) AS rn
    FROM valid
),
walk(customer_id, rn, bal, ver, accepted, bal_before) AS (
    SELECT customer_id, CAST(0 AS BIGINT), CAST(balance AS DECIMAL(38, 2)), CAST(version AS BIGINT),
        CAST(NULL AS BOOLEAN), CAST(NULL AS DECIMAL(38, 2))
    FROM account_snapshots
    UNION ALL
    SELECT w.customer_id, n.rn,
        CASE WHEN n.type = 'DEPOSIT' THEN w.bal + n.amount
             WHEN w.bal >= n.amount THEN w.bal - n.amount
             ELSE w.bal END,
        w.ver + CASE WHEN n.type = 'DEPOSIT' OR w.bal >= n.amount THEN 1 ELSE 0 END,
        n.type = 'DEPOSIT' OR w.bal >= n.amount,
        w.bal
    FROM walk w JOIN numbered n ON n.customer_id = w.customer_id AND n.rn = w.rn + 1
),
postings AS (
    SELECT n.*,
        CASE WHEN w.accepted THEN 'COMPLETED' ELSE 'FAILED' END AS outcome,
        CASE WHEN w.customer_id IS NULL THEN 'no account'
             WHEN NOT w.accepted THEN 'insufficient balance' END AS failure_reason,
        CAST(w.bal_before AS DECIMAL(15, 2)) AS balance_before,
        CAST(w.bal AS DECIMAL(15, 2)) AS balance_after,
        w.ver AS version_after,
        coalesce(w.accepted, false) AS accepted
    FROM numbered n LEFT JOIN walk w ON w.customer_id = n.customer_id AND w.rn = n.rn
)
SELECT key, source_partition, seq, record_ts, transaction_id, customer_id, type, amount, ts, outcome AS status, failure_reason,
    balance_after, version_after AS version
FROM postings
