-- Every change of every rule with the span it was in force.
WITH rc AS (SELECT DISTINCT ON (seq) * FROM rule_changes WHERE key IS NOT NULL)
SELECT key, seq, record_ts AS valid_from,
    lead(record_ts) OVER (PARTITION BY key ORDER BY seq) AS valid_to,
    rule IS NULL AS deleted,
    CASE WHEN rule IS NULL THEN NULL ELSE coalesce(rule.base_risk, 10.0) END AS base_risk,
    CASE WHEN rule IS NULL THEN NULL ELSE coalesce(rule.amount_multiplier, 1.0) END AS amount_multiplier,
    CASE WHEN rule IS NULL THEN NULL ELSE coalesce(rule.time_multiplier, 1.0) END AS time_multiplier
FROM rc
