"""Bursts at the edges of the hours that are searched apart, and reversals that run again."""

import datetime as dt
import random
import tempfile

from ledgerline.operators.bursts import find_bursts
from ledgerline.plans import jobs
from ledgerline.sources.sinks import read_version

from .conftest import data_dir
from .helpers import BASE, events

NEAR = dt.timedelta(minutes=5)


def plain_bursts(times):
    times, found = sorted(times), []
    for i in range(len(times) - 4):
        if times[i + 4] - times[i] < NEAR:
            if found and i <= found[-1][1]:
                found[-1][1] = i + 4
            else:
                found.append([i, i + 4])
    return [(times[a], times[b], b - a + 1) for a, b in found]


def test_bursts_equal_a_plain_search_across_hours(spark):
    rng = random.Random(5)
    times = {"A": [BASE - dt.timedelta(seconds=s) for s in (0, 0, 0, 1, 299, 300, 301)], "B": [BASE + k * dt.timedelta(seconds=74) for k in range(200)]}
    for key in "CDEF":
        times[key] = [BASE + dt.timedelta(seconds=rng.randrange(4 * 3600)) for _ in range(180)]
    rows = [{"customer_id": key, "record_ts": t, "type": "FEE", "amount": 1} for key, ts in times.items() for t in ts]
    found = find_bursts(events(spark, rows).repartition(5)).collect()
    expected = [(key, *burst) for key, ts in times.items() for burst in plain_bursts(ts)]
    assert sorted((r["key"], r["burst_start"], r["burst_end"], r["txn_count"]) for r in found) == sorted(expected)
    assert find_bursts(events(spark, rows[:1]).limit(0)).count() == 0


def test_a_second_run_reverses_nothing_again(spark):
    root, data = tempfile.mkdtemp(prefix="ledgerline-reversals-"), data_dir("sf0.001")
    first = sorted(map(tuple, jobs.double_posting_reversal(spark, data, root).collect()))
    assert first == sorted(map(tuple, jobs.double_posting_reversal(spark, data, root).collect())) != []
    versions = [sorted(map(tuple, read_version(spark, f"{root}/accounts", n).select("customer_id", "balance").collect())) for n in (1, 2)]
    assert versions[0] == versions[1]
