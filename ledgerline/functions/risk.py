"""Risk flags and the risk score, as plain Column expressions (no UDF).

The score of a transaction with a matching rule is computed in doubles, in this
order, so that rounding ties fall the same way every time:

1. ``s = base_risk + log10(amount / 10000 + 1) * 10 * amount_multiplier``
2. ``s`` times the type factor (below)
3. ``s * 1.5`` when the transaction is high-risk
4. ``s * (1 + time_multiplier * 0.2)`` when the payload hour is 23 or 0-5
5. ``min(100, floor(s * 10 + 0.5) / 10)``

Without a rule, or when ``amount <= -10000`` (the logarithm is undefined), the
score is 0.  Only the top is capped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.times import is_night
from ledgerline.functions.validity import is_large

# Type factors fixed in the scoring formula; every other type has factor 1.0.
TYPE_FACTORS = {"TRANSFER": 1.3, "WITHDRAWAL": 1.2, "PAYMENT": 1.1}

# Values a rule field takes when the changelog leaves it null.
RULE_DEFAULTS = {"base_risk": 10.0, "amount_multiplier": 1.0, "time_multiplier": 1.0}

# The four rules published before any other change: (type, base, amount multiplier, time multiplier).
SEED_RULES = [
    ("TRANSFER", 20.0, 1.5, 1.0),
    ("WITHDRAWAL", 15.0, 1.3, 1.0),
    ("PAYMENT", 10.0, 1.2, 1.0),
    ("DEPOSIT", 5.0, 1.0, 1.0),
]

SCORE_CAP = 100.0


def flag_large(df: DataFrame) -> DataFrame:
    """Large rows become high-risk and need approval; other rows keep their flags
    (a null flag reads as false)."""
    large = is_large()
    return df.withColumns({
        "high_risk": F.coalesce(F.col("high_risk"), F.lit(False)) | large,
        "needs_approval": F.coalesce(F.col("needs_approval"), F.lit(False)) | large,
    })


def needs_verification() -> Column:
    """High-risk as it arrived, or large."""
    return F.coalesce(F.col("high_risk"), F.lit(False)) | is_large()


def type_factor(type_col: str | Column = "type") -> Column:
    t = F.col(type_col) if isinstance(type_col, str) else type_col
    expr = F.lit(1.0)
    for name, factor in TYPE_FACTORS.items():
        expr = F.when(t == name, F.lit(factor)).otherwise(expr)
    return expr


def risk_score(
    amount: str = "amount",
    type_col: str = "type",
    ts: str = "ts",
    high_risk: str = "high_risk",
    base_risk: str = "base_risk",
    amount_multiplier: str = "amount_multiplier",
    time_multiplier: str = "time_multiplier",
    has_rule: str | Column | None = None,
) -> Column:
    """The risk score column; ``has_rule`` defaults to ``base_risk IS NOT NULL``."""
    amt = F.col(amount).cast("double")
    s = F.col(base_risk) + F.log10(amt / F.lit(10000.0) + F.lit(1.0)) * F.lit(10.0) * F.col(amount_multiplier)
    s = s * type_factor(type_col)
    s = s * F.when(F.coalesce(F.col(high_risk), F.lit(False)), F.lit(1.5)).otherwise(F.lit(1.0))
    s = s * F.when(is_night(ts), F.lit(1.0) + F.col(time_multiplier) * F.lit(0.2)).otherwise(F.lit(1.0))
    # Cap before rounding: identical to min(100, round) and keeps floor() in range.
    rounded = F.when(s >= F.lit(SCORE_CAP), F.lit(SCORE_CAP)).otherwise(
        F.floor(s * F.lit(10.0) + F.lit(0.5)).cast("double") / F.lit(10.0)
    )
    rule_present = F.col(base_risk).isNotNull() if has_rule is None else (
        F.col(has_rule) if isinstance(has_rule, str) else has_rule
    )
    usable = rule_present & (F.col(amount) > F.lit(-10000))
    return F.when(usable, rounded).otherwise(F.lit(0.0))
