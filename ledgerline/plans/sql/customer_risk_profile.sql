-- Per payload customer: volume, large, high-risk and night counts, and score level.
WITH valid AS (
    SELECT DISTINCT ON (source_partition, seq) *
    FROM txn_events
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL
      AND type IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'PAYMENT', 'REFUND', 'FEE', 'INTEREST', 'ADJUSTMENT')
),
rc AS (
    SELECT DISTINCT ON (seq) * FROM rule_changes WHERE key IS NOT NULL
),
flagged AS (
    SELECT *,
        coalesce(high_risk, false) OR amount >= 1000000 AS high_risk_out,
        coalesce(needs_approval, false) OR amount >= 1000000 AS needs_approval_out
    FROM valid
),
ruled AS (
    SELECT f.*, r.pick.r AS rule
    FROM flagged f
    LEFT JOIN LATERAL (
        SELECT arg_max({'r': c.rule}, c.seq) AS pick
        FROM rc c WHERE c.key = f.type AND c.record_ts <= f.record_ts
    ) r ON true
),
scored AS (
    SELECT *,
        CASE WHEN rule IS NULL OR amount <= -10000 THEN 0.0::DOUBLE
        ELSE least(100.0::DOUBLE, floor((((coalesce(rule.base_risk, 10.0::DOUBLE)
                + log10(CAST(amount AS DOUBLE) / 10000.0::DOUBLE + 1.0::DOUBLE) * 10.0::DOUBLE * coalesce(rule.amount_multiplier, 1.0::DOUBLE))
                * (CASE type WHEN 'TRANSFER' THEN 1.3::DOUBLE WHEN 'WITHDRAWAL' THEN 1.2::DOUBLE WHEN 'PAYMENT' THEN 1.1::DOUBLE ELSE 1.0::DOUBLE END))
                * (CASE WHEN high_risk_out THEN 1.5::DOUBLE ELSE 1.0::DOUBLE END))
                * (CASE WHEN hour(ts) = 23 OR hour(ts) <= 5 THEN 1.0::DOUBLE + coalesce(rule.time_multiplier, 1.0::DOUBLE) * 0.2::DOUBLE ELSE 1.0::DOUBLE END)
                * 10.0::DOUBLE + 0.5::DOUBLE) / 10.0::DOUBLE)
        END AS score_out
    FROM ruled
)
SELECT customer_id, count(*) AS txn_count,
    count(*) FILTER (WHERE amount >= 1000000) AS large_count,
    count(*) FILTER (WHERE high_risk_out) AS high_risk_count,
    count(*) FILTER (WHERE hour(ts) = 23 OR hour(ts) <= 5) AS night_count,
    CAST(sum(amount) AS DECIMAL(25, 2)) AS total_amount,
    avg(score_out) AS avg_score, max(score_out) AS max_score
FROM scored GROUP BY customer_id
