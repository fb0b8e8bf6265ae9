-- Transaction ids held by two or more distinct records.
WITH records AS (SELECT DISTINCT ON (source_partition, seq) * FROM txn_events)
SELECT transaction_id, count(*) AS copies,
    count(DISTINCT {'c': customer_id, 't': type, 'a': amount, 'ts': ts}) AS distinct_payloads,
    min(seq) AS first_seq, max(seq) AS last_seq
FROM records WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) >= 2
