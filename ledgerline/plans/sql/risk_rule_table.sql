-- The current rule per exact key; a null rule deletes; null fields default to 10, 1, 1.
WITH last AS (
    SELECT key, arg_max({'r': rule}, seq) AS pick FROM rule_changes WHERE key IS NOT NULL GROUP BY key
)
SELECT key AS type, pick.r.transaction_type AS transaction_type,
    coalesce(pick.r.base_risk, 10.0) AS base_risk,
    coalesce(pick.r.amount_multiplier, 1.0) AS amount_multiplier,
    coalesce(pick.r.time_multiplier, 1.0) AS time_multiplier
FROM last WHERE pick.r IS NOT NULL
