"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x) for x in seq)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict(recursive=False).values())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return decimal.Decimal(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def _key(row):
    """Sorts by the exact values first: doubles may differ in their last digits."""
    exact = tuple((x is None, str(type(x)), x if x is not None else 0) for x in row if not isinstance(x, float))
    return exact, tuple(x for x in row if isinstance(x, float))


def assert_same_rows(spark_rows, duck_rows, rel=1e-6):
    """Integers and money must agree exactly, doubles within ``rel``."""
    assert len(spark_rows) == len(duck_rows), f"row counts differ: spark {len(spark_rows)} vs sql {len(duck_rows)}"
    a = sorted(spark_rows, key=_key)
    b = sorted(duck_rows, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"column counts differ: {x} vs {y}"
        for j, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-6), f"row {i} col {j}: {x} vs {y}"
            else:
                assert u == v, f"row {i} col {j}: {u!r} vs {v!r}\nspark: {x}\nsql:   {y}"
