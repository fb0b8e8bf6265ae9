-- Audit rows with transaction time in [2026-02-10 00:00:00, 2026-02-12 23:59:59].
SELECT * FROM audit_history
WHERE transaction_time BETWEEN TIMESTAMP '2026-02-10 00:00:00' AND TIMESTAMP '2026-02-12 23:59:59'
