-- Every valid record scored with the final rule table.
WITH valid AS (
    SELECT DISTINCT ON (source_partition, seq) *
    FROM txn_events
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL
      AND type IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'PAYMENT', 'REFUND', 'FEE', 'INTEREST', 'ADJUSTMENT')
),
current_rules AS (
    SELECT key AS rule_key, pick.r AS rule FROM (
        SELECT key, arg_max({'r': rule}, seq) AS pick FROM rule_changes WHERE key IS NOT NULL GROUP BY key
    ) WHERE pick.r IS NOT NULL
),
flagged AS (
    SELECT *, coalesce(high_risk, false) OR amount >= 1000000 AS high_risk_out FROM valid
),
rescored AS (
    SELECT f.*,
        CASE WHEN r.rule IS NULL OR amount <= -10000 THEN 0.0::DOUBLE
        ELSE least(100.0::DOUBLE, floor((((coalesce(r.rule.base_risk, 10.0::DOUBLE)
                + log10(CAST(amount AS DOUBLE) / 10000.0::DOUBLE + 1.0::DOUBLE) * 10.0::DOUBLE * coalesce(r.rule.amount_multiplier, 1.0::DOUBLE))
                * (CASE type WHEN 'TRANSFER' THEN 1.3::DOUBLE WHEN 'WITHDRAWAL' THEN 1.2::DOUBLE WHEN 'PAYMENT' THEN 1.1::DOUBLE ELSE 1.0::DOUBLE END))
                * (CASE WHEN high_risk_out THEN 1.5::DOUBLE ELSE 1.0::DOUBLE END))
                * (CASE WHEN hour(ts) = 23 OR hour(ts) <= 5 THEN 1.0::DOUBLE + coalesce(r.rule.time_multiplier, 1.0::DOUBLE) * 0.2::DOUBLE ELSE 1.0::DOUBLE END)
                * 10.0::DOUBLE + 0.5::DOUBLE) / 10.0::DOUBLE)
        END AS current_score
    FROM flagged f LEFT JOIN current_rules r ON r.rule_key = f.type
)
SELECT source_partition, seq, transaction_id, customer_id, type, amount, ts,
    high_risk_out AS high_risk, current_score AS risk_score
FROM rescored
