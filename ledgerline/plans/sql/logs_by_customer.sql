-- Audit rows of customer C000000001.
SELECT * FROM audit_history WHERE customer_id = 'C000000001'
