"""Ordered operators against plain loops on random small tables, with keys split into tiny buckets."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tempest.functions import FAHRENHEIT_TO_CELSIUS
from tempest.operators import alerts as ops

SCHEMA = "seq bigint, id string, ts_ms bigint, temperature double"
# Made-up sensor ids for the test, including odd spellings and a null.
IDS = ["sensor_1", "sensor_2", "sensor_02", "SENSOR_3", "sensor_4 ", "sensor-5", None]

temperature = st.one_of(
    st.floats(min_value=-40, max_value=140, allow_nan=False), st.just(float("nan")), st.none(),
    st.sampled_from([50.0, 20.0, 40.0]),
)
row = st.tuples(st.sampled_from(IDS), st.one_of(st.integers(-3000, 60_000), st.none()), temperature)


@st.composite
def tables(draw):
    base = draw(st.lists(row, min_size=1, max_size=40))
    rows = [(i * 7 + 3, *r) for i, r in enumerate(base)]
    copies = draw(st.lists(st.sampled_from(rows), max_size=5))
    return rows + copies


def valid(rows):
    seen, out = set(), []
    for r in sorted(rows, key=lambda r: r[0]):
        seq, key, ts, t = r
        if key is None or ts is None or t is None or math.isnan(t) or seq in seen:
            continue
        seen.add(seq)
        out.append(r)
    return out


def by_key(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    return groups


def sensor_no(key):
    if "_" not in key:
        return None
    part = key.split("_")[1]
    if not part or not all("0" <= ch <= "9" for ch in part):
        return None
    n = int(part)
    return n if n < 2**31 else None


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(tables())
def test_jump_alerts_per_sensor_and_global(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).filter("id is not null and ts_ms is not null and temperature is not null and not isnan(temperature)")
    v = valid(rows)
    want = {}
    for grp in by_key(v).values():
        prev = 0.0
        for seq, _, _, t in grp:
            if abs(t - prev) > 5.0:
                want[seq] = abs(t - prev)
            prev = t
    got = {r["seq"]: r["diff"] for r in ops.jump_alerts(df, 5.0, 0.0, "id", rows_per_bucket=4).collect()}
    assert got == want
    want_g, prev = {}, 0.0
    for seq, _, _, t in v:
        if abs(t - prev) > 5.0:
            want_g[seq] = abs(t - prev)
        prev = t
    got_g = {r["seq"]: r["diff"] for r in ops.jump_alerts(df, 5.0, 0.0, None, rows_per_bucket=4).collect()}
    assert got_g == want_g


@SETTINGS
@given(tables())
def test_expiring_alerts_and_idle_spells(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).filter("id is not null and ts_ms is not null and temperature is not null and not isnan(temperature)")
    want_a, want_i = {}, {}
    for grp in by_key(valid(rows)).values():
        for i, (seq, key, ts, t) in enumerate(grp):
            if i and ts - grp[i - 1][2] <= 1000 and abs(t - grp[i - 1][3]) > 1.5:
                want_a[seq] = abs(t - grp[i - 1][3])
            if i + 1 == len(grp) or grp[i + 1][2] - ts > 1000:
                want_i[seq] = (key, ts, ts + 1000)
    got_a = {r["seq"]: r["diff"] for r in ops.expiring_jump_alerts(df, 1.5, 1000, rows_per_bucket=4).collect()}
    got_i = {r["last_seq"]: (r["id"], r["last_ts_ms"], r["idle_at_ms"])
             for r in ops.idle_spells(df, 1000, rows_per_bucket=4).collect()}
    assert got_a == want_a
    assert got_i == want_i


@SETTINGS
@given(tables())
def test_sensor_and_shard_running_counts(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).filter("id is not null and ts_ms is not null and temperature is not null and not isnan(temperature)")
    key_n, shard_n, want = {}, {}, {}
    for seq, key, _, t in valid(rows):
        n = sensor_no(key)
        if n is None or not t > 20.0:
            continue
        shard = n % 4
        key_n[key] = key_n.get(key, 0) + 1
        shard_n[shard] = shard_n.get(shard, 0) + 1
        want[seq] = (key, key_n[key], shard_n[shard])
    got = {r["seq"]: (r["id"], r["key_cnt"], r["shard_cnt"])
           for r in ops.sensor_and_shard_high_counts(df, 20.0, 4, rows_per_bucket=4).collect()}
    assert got == want


@SETTINGS
@given(tables(), st.lists(st.tuples(st.integers(0, 300), st.sampled_from(IDS[:4]),
                                    st.one_of(st.none(), st.sampled_from([0.0, 5.0, 10.0, 30.0, -1.0]))), max_size=15))
def test_danger_and_rule_alerts_use_the_value_in_force(spark, rows, control):
    df = spark.createDataFrame(rows, SCHEMA).filter("id is not null and ts_ms is not null and temperature is not null and not isnan(temperature)")
    ctl = [(s, k, 0, v) for s, k, v in {(s, k): (s, k, v) for s, k, v in control}.values()]
    cdf = spark.createDataFrame(ctl, "seq bigint, id string, ts_ms bigint, threshold double")
    events = sorted([(r[0], 1, r) for r in valid(rows)] + [(c[0], 0, c) for c in ctl if c[3] is not None])
    in_force, prev, want_d, want_r = {}, {}, {}, {}
    for _, side, r in events:
        key = r[1]
        if side == 0:
            in_force[key] = r[3]
            continue
        seq, _, ts, t = r
        thr = in_force.get(key)
        c = (t - 32.0) * FAHRENHEIT_TO_CELSIUS
        if thr is not None and c > thr:
            want_d[seq] = thr
        if thr not in (None, 0.0) and key in prev and abs(t - prev[key]) > thr:
            want_r[seq] = thr
        prev[key] = t
    got_d = {r["seq"]: r["threshold"] for r in ops.danger_alerts(df, cdf, rows_per_bucket=4).collect()}
    got_r = {r["seq"]: r["rule"] for r in ops.rule_jump_alerts(df, cdf, rows_per_bucket=4).collect()}
    assert got_d == want_d
    assert got_r == want_r


@SETTINGS
@given(tables())
def test_late_rows_follow_the_running_maximum(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).filter("id is not null and ts_ms is not null and temperature is not null and not isnan(temperature)")
    want, top = {}, None
    for seq, _, ts, _ in valid(rows):
        start = ts - ts % 30_000
        if top is not None and start + 30_000 <= top - 5_000:
            want[seq] = (start, top - 5_000)
        top = ts if top is None else max(top, ts)
    got = {r["seq"]: (r["start_ms"], r["watermark_ms"]) for r in ops.late_rows(df, rows_per_bucket=4).collect()}
    assert got == want
