"""Totals of the last 24 hours: odd records, and how few rows have to move."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.operators.rolling import rolling_totals

from .helpers import BASE, events

DAY = dt.timedelta(days=1)
TICK = dt.timedelta(microseconds=1)


@pytest.mark.parametrize("block_rows", [2, 1 << 20])
def test_ties_edges_and_missing_values(spark, block_rows):
    rows = [
        {"seq": 1, "amount": 5}, {"seq": 2, "amount": 7}, {"seq": 2, "amount": 7},
        {"seq": 3, "amount": -1, "record_ts": BASE + DAY - TICK}, {"seq": 4, "amount": 2, "record_ts": BASE + DAY},
        {"seq": 5, "amount": 9, "customer_id": "c001"},
        {"seq": 6, "amount": 1, "customer_id": None}, {"seq": 7, "amount": 1, "record_ts": None},
    ]
    found = rolling_totals(events(spark, rows), block_rows=block_rows).collect()
    assert sorted((r["seq"], r["customer_id"], r["record_ts"] - BASE, r["count_24h"], r["amount_24h"]) for r in found) == [
        (1, "C001", 0 * DAY, 3, Decimal(19)), (2, "C001", 0 * DAY, 3, Decimal(19)), (2, "C001", 0 * DAY, 3, Decimal(19)),
        (3, "C001", DAY - TICK, 4, Decimal(18)), (4, "C001", DAY, 2, Decimal(1)), (5, "c001", 0 * DAY, 1, Decimal(9)),
    ]
    assert rolling_totals(events(spark, []), block_rows=block_rows).isEmpty()


def test_customers_that_fit_into_a_block_need_no_join(spark):
    totals = rolling_totals(events(spark, [{"customer_id": f"C{i % 7}", "amount": i} for i in range(50)]))
    assert len(totals.collect()) == 50
    final = totals._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "Window" in final and "Join" not in final
    assert final.count("ShuffleQueryStage") == 1
