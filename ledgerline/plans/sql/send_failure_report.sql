-- Daily share of failed sends among acknowledged records.
WITH acks AS (SELECT DISTINCT ON (seq) * FROM send_acks)
SELECT CAST(acked_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS acked,
    count(*) FILTER (WHERE NOT delivered) AS failed,
    count(*) FILTER (WHERE NOT delivered) / count(*) AS failure_rate
FROM acks GROUP BY ALL
