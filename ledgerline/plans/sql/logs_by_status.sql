-- Audit events with status FAILED.
SELECT * FROM audit_history WHERE status = 'FAILED'
