-- One SENT or FAILED event per acknowledged record; a missing id is derived from the envelope.
WITH records AS (SELECT DISTINCT ON (source_partition, seq) * FROM txn_events),
acks AS (SELECT DISTINCT ON (seq) * FROM send_acks),
ids AS (
    SELECT r.*, a.delivered, a.acked_at,
        sha256('send|' || r.source_partition || '|' || r.seq) AS h
    FROM records r JOIN acks a ON a.seq = r.seq
)
SELECT source_partition, seq,
    coalesce(transaction_id, substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-'
        || substr(h, 17, 4) || '-' || substr(h, 21, 12)) AS transaction_id,
    customer_id, type, amount, ts,
    CASE WHEN delivered THEN 'SENT' ELSE 'FAILED' END AS status,
    acked_at AS event_time
FROM ids
