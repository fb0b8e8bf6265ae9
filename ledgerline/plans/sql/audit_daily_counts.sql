-- Per day of transaction time and status: events, distinct transactions, amount.
SELECT CAST(transaction_time AS DATE) AS day, status, count(*) AS events,
    count(DISTINCT transaction_id) AS transactions, CAST(sum(amount) AS DECIMAL(25, 2)) AS total_amount
FROM audit_history GROUP BY ALL
