import os

import pytest
from compare import assert_same

from tempest.operators.ordered import Buckets
from tempest.operators.smoothing import RangeSummary, half, smooth
from tempest.plans import smoothing


def brute_force(rows):
    """Plain loop over (seq, id, ts_ms, celsius) in seq order per id."""
    state, out = {}, {}
    for seq, key, ts, c in sorted(rows):
        if key in state:
            pt, pc = state[key]
            ts, c = half(pt + ts), (pc + c) / 2
        state[key] = (ts, c)
        out[seq] = (key, ts, c)
    return out


@pytest.mark.parametrize("sf,rows_per_bucket", [("sf0.001", 2_000_000), ("sf0.01", 2_000_000), ("sf0.01", 500),
                                                ("odd", 200)])
def test_smoothed_readings_match_sql(spark, data_root, sf, rows_per_bucket):
    folder = os.path.join(data_root, sf)
    assert_same(smoothing.smoothed_readings(spark, folder, rows_per_bucket), folder, smoothing.SMOOTHED_READINGS_SQL)


def test_smoothed_last_value_matches_sql(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    assert_same(smoothing.smoothed_last_value(spark, folder, 700), folder, smoothing.SMOOTHED_LAST_VALUE_SQL)


def test_tiny_buckets_match_brute_force(spark):
    """Buckets of a few rows never converge on their own; phase two must still give exact values."""
    import random

    rnd = random.Random(7)
    rows = []
    for i in range(400):
        key = rnd.choice(["a", "b", "c"])
        # Made-up readings for the test, including negative times and repeated values.
        ts = rnd.randint(-5000, 5000) if i % 7 else 1001
        temp = rnd.choice([32.0, 50.0, 98.6, rnd.uniform(-40, 120)])
        rows.append((i * 3, key, ts, temp))
    df = spark.createDataFrame(rows, "seq bigint, id string, ts_ms bigint, temperature double")
    got = {r["seq"]: (r["id"], r["ts_ms"], r["celsius"]) for r in smooth(df, buckets=Buckets("seq", 9, "id", ("a", "b"))).collect()}
    want = brute_force([(s, k, t, (f - 32) * (5.0 / 9.0)) for s, k, t, f in rows])
    assert got == want


@pytest.mark.parametrize("heat", [lambda i: 71.3, lambda i: 60 + i % 11 / 7, lambda i: float("inf") if i == 2500 else i % 90 - 40.0])
def test_a_regular_clock_leaves_few_readings_to_walk(spark, heat):
    """Made-up readings every 1,000 ms: the runs from both bounds never meet, but few states stay between them."""
    rows = [(i, "a", 1_700_000_000_000 + 1000 * i, heat(i)) for i in range(4000)]
    df = spark.createDataFrame(rows, "seq bigint, id string, ts_ms bigint, temperature double")
    got = {r["seq"]: (r["id"], r["ts_ms"], r["celsius"]) for r in smooth(df, buckets=Buckets("seq", 500, "id", ("a",))).collect()}
    plain = [(s, k, t, (f - 32) * (5.0 / 9.0)) for s, k, t, f in rows]
    assert got == brute_force(plain)
    summary = RangeSummary((0, -50.0), (2_000_000_000_000, 90.0))
    for _, _, ts, c in plain[:2000]:
        summary.add(ts, c)
    assert len(summary.times) < 200
