-- Normalised emails and phones held by two or more customers.
WITH contacts AS (
    SELECT customer_id, 'email' AS contact_type, lower(trim(email)) AS contact_value FROM customer_profiles
    UNION ALL
    SELECT customer_id, 'phone',
        CASE WHEN regexp_replace(phone, '[^0-9]', '', 'g') LIKE '886%'
             THEN '0' || substr(regexp_replace(phone, '[^0-9]', '', 'g'), 4)
             ELSE regexp_replace(phone, '[^0-9]', '', 'g') END
    FROM customer_profiles
)
SELECT contact_type, contact_value, count(DISTINCT customer_id) AS customer_count,
    list(DISTINCT customer_id ORDER BY customer_id) AS customer_ids
FROM contacts GROUP BY ALL HAVING count(DISTINCT customer_id) >= 2
