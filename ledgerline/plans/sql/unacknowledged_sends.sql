-- Records of the transactions topic without any acknowledgement.
WITH records AS (SELECT DISTINCT ON (source_partition, seq) * FROM txn_events)
SELECT key, source_partition, seq, record_ts, transaction_id, customer_id
FROM records r WHERE NOT EXISTS (SELECT 1 FROM send_acks a WHERE a.seq = r.seq)
