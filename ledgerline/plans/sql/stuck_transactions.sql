-- Transactions with a SENT audit row and no COMPLETED or FAILED row.
SELECT transaction_id,
    arg_min(customer_id, id) FILTER (WHERE status = 'SENT') AS customer_id,
    arg_min(transaction_type, id) FILTER (WHERE status = 'SENT') AS transaction_type,
    min(created_at) FILTER (WHERE status = 'SENT') AS first_sent_at,
    count(*) FILTER (WHERE status = 'SENT') AS sent_rows
FROM audit_history GROUP BY transaction_id
HAVING count(*) FILTER (WHERE status = 'SENT') > 0
   AND count(*) FILTER (WHERE status IN ('COMPLETED', 'FAILED')) = 0
