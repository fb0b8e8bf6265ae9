-- The customer table after applying the change feed in (changed_at, change_id) order.
WITH ch AS (SELECT DISTINCT ON (change_id) * FROM profile_changes),
last AS (
    SELECT customer_id, arg_max({'name': name, 'email': email, 'phone': phone, 'balance': balance,
                                'changed_at': changed_at}, {'t': changed_at, 'i': change_id}) AS l,
        min(changed_at) AS first_at
    FROM ch GROUP BY customer_id
)
SELECT coalesce(p.customer_id, l.customer_id) AS customer_id,
    CASE WHEN l.l IS NULL THEN p.name ELSE l.l.name END AS name,
    CASE WHEN l.l IS NULL THEN p.email ELSE l.l.email END AS email,
    CASE WHEN l.l IS NULL THEN p.phone ELSE l.l.phone END AS phone,
    CAST(CASE WHEN l.l IS NULL THEN p.balance ELSE l.l.balance END AS DECIMAL(15, 2)) AS balance,
    CASE WHEN p.customer_id IS NULL THEN l.first_at ELSE p.created_at END AS created_at,
    CASE WHEN l.l IS NULL THEN p.updated_at ELSE l.l.changed_at END AS updated_at
FROM customer_profiles p FULL OUTER JOIN last l ON l.customer_id = p.customer_id
