"""Exponential smoothing (alpha 0.5) of readings in arrival order, computed exactly and in parallel.

Per key, in seq order, the first reading passes through and every later output
is ``ts = trunc((prev_ts + ts) / 2)`` and ``c = (prev_c + c) / 2``. The step is
not associative (truncation, floating-point rounding), so it cannot be split
into partial results and merged. It is however monotone in the previous state
and halves any difference between two states.

A key that is one group is folded from its first reading. A key with many rows
is split into seq ranges (``tempest.operators.ordered``), and a range needs the
state that the ranges before it leave:

1. Each range is folded from the lowest and the highest finite state that any
   reading could leave behind. After some sixty readings no more than two times
   and three temperatures lie between the two runs, and each is followed to the
   range's end. On a regular clock they never meet, so one is not enough.
2. For each split key, the ranges are walked in order through those first
   readings only; the state reached there tells which of the few ends is the true one.
3. Every range is folded once, from its true state.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.functions import celsius
from tempest.operators.ordered import BUCKET, DEFAULT_ROWS_PER_BUCKET, Buckets, plan_buckets, prepare_scan
from tempest.session import ship_to_executors

OUTPUT = "seq long, id string, ts_ms long, celsius double"
SUMMARY = (
    f"id string, {BUCKET} long, ts_ms array<long>, celsius array<double>, beyond double, "
    "ts_from array<long>, ts_to array<long>, c_from array<double>, c_to array<double>"
)


def half(total: int) -> int:
    """Integer division by two truncating toward zero, as 64-bit integer division does."""
    return total // 2 if total >= 0 else -((-total) // 2)


def smooth_step(state_ts: int, state_c: float, ts: int, c: float) -> tuple[int, float]:
    """One smoothing step from the previous output to the next."""
    return half(state_ts + ts), (state_c + c) / 2


def few_between(low: tuple[int, float], high: tuple[int, float]) -> tuple[list[int], list[float]] | None:
    """All times and all temperatures from one state to another, or None if there are more than two or three."""
    if high[0] - low[0] > 1:
        return None
    heat = [low[1]]
    while heat[-1] < high[1] and len(heat) < 3:
        heat.append(math.nextafter(heat[-1], math.inf))
    return (list(range(low[0], high[0] + 1)), heat) if heat[-1] == high[1] else None


class RangeSummary:
    """What one range of a split key does to the state that enters it."""

    def __init__(self, low: tuple[int, float], high: tuple[int, float]):
        self.low, self.high = low, high
        self.times, self.heats = [], []  # the readings until few states are left
        self.beyond = 0.0  # sum of the infinite readings: an infinite state stays so, or becomes NaN
        self.starts, self.ends = ([], []), ([], [])

    def add(self, ts: int, c: float) -> None:
        if not math.isfinite(c):
            self.beyond += c
        if self.starts[0]:
            self.ends = [half(t + ts) for t in self.ends[0]], [(heat + c) / 2 for heat in self.ends[1]]
            return
        self.times.append(ts)
        self.heats.append(c)
        self.low, self.high = smooth_step(*self.low, ts, c), smooth_step(*self.high, ts, c)
        self.starts = self.ends = few_between(self.low, self.high) or ([], [])

    def row(self) -> tuple:
        return self.times, self.heats, self.beyond, self.starts[0], self.ends[0], self.starts[1], self.ends[1]


def _summaries(low: tuple[int, float], high: tuple[int, float]):
    names = [part.split()[0] for part in SUMMARY.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, summary = None, None
        for pdf in batches:
            done = []
            for key, bucket, ts, c in zip(*(pdf[name].tolist() for name in ("id", BUCKET, "ts_ms", "celsius"))):
                if (key, bucket) != group:
                    if group is not None:
                        done.append((*group, *summary.row()))
                    group, summary = (key, bucket), RangeSummary(low, high)
                summary.add(ts, c)
            yield pd.DataFrame(done, columns=names)
        if group is not None:
            yield pd.DataFrame([(*group, *summary.row())], columns=names)

    return run


def _walk(ranges: pd.DataFrame) -> pd.DataFrame:
    """The state that enters each range of one key but the first, as a row that comes before the range's readings."""
    state, entering = None, []
    for part in ranges.sort_values(BUCKET).itertuples(index=False, name=None):
        key, bucket, times, heats, beyond, ts_from, ts_to, c_from, c_to = part
        if state is not None:
            entering.append((bucket, key, *state, 0))
        endless = state is not None and not math.isfinite(state[1])
        c_after = state[1] + beyond if endless else None
        for ts, c in zip(times, heats):
            state = (int(ts), float(c)) if state is None else smooth_step(*state, int(ts), float(c))
        if len(ts_from):
            ts_after = ts_to[list(ts_from).index(state[0])]
            state = int(ts_after), float(c_after if endless else c_to[list(c_from).index(state[1])])
    return pd.DataFrame(entering, columns=["seq", "id", "ts_ms", "celsius", "side"])


def _entering_states(df: DataFrame, buckets: Buckets, slots: int) -> DataFrame:
    """Rows (side 0) with the state that enters each range of the split keys of ``df``."""
    split = df.filter(~buckets.whole_key())
    finite = F.when(F.abs("celsius") < F.lit(math.inf), F.col("celsius"))
    least = split.agg(F.min("ts_ms"), F.max("ts_ms"), F.min(finite), F.max(finite)).first()
    if least[0] is None:
        return split
    low, high = (least[0], least[2] or 0.0), (least[1], least[3] or 0.0)
    rows = prepare_scan(split, ["id"], buckets, partitions=slots).sortWithinPartitions("id", BUCKET, "seq")
    ranges = rows.select("id", BUCKET, "ts_ms", "celsius").mapInPandas(_summaries(low, high), SUMMARY)
    return ranges.groupBy("id").applyInPandas(_walk, f"{OUTPUT}, side int")


def _fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    group = state = None
    for pdf in batches:
        times, heats = [], []
        for key, bucket, ts, c in zip(*(pdf[name].tolist() for name in ("id", BUCKET, "ts_ms", "celsius"))):
            state = smooth_step(*state, ts, c) if (key, bucket) == group else (ts, c)
            group = key, bucket
            times.append(state[0])
            heats.append(state[1])
        smoothed = pdf.assign(ts_ms=times, celsius=heats)
        yield smoothed.loc[smoothed["side"] == 1, ["seq", "id", "ts_ms", "celsius"]]


def smooth(
    readings: DataFrame,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    buckets: Buckets | None = None,
    seq_stats: tuple[int, int, int] | None = None,
) -> DataFrame:
    """Smoothed (ts_ms, celsius) for every valid reading: seq, id, ts_ms, celsius.

    ``readings`` are valid readings (raw Fahrenheit); redelivered copies are
    dropped here. ``buckets`` overrides the planned split (for tests).
    """
    spark = readings.sparkSession
    ship_to_executors(spark)
    df = readings.select("seq", "id", "ts_ms", celsius("temperature").alias("celsius"), F.lit(1).alias("side"))
    buckets = buckets or plan_buckets(df, "seq", rows_per_bucket, "id", seq_stats)
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if buckets.key is None or buckets.hot:
        # A range's seq bound stands for its entering state, which sorts before a reading of that seq.
        df = df.unionByName(_entering_states(df, buckets, slots))
    rows = prepare_scan(df, ["id"], buckets, ["seq", "side"], partitions=slots)
    rows = rows.sortWithinPartitions("id", BUCKET, "seq", "side")
    return rows.select("seq", "id", BUCKET, "ts_ms", "celsius", "side").mapInPandas(_fold, OUTPUT)


def last_smoothed(smoothed: DataFrame) -> DataFrame:
    """Per id, the smoothed output of its reading with the largest seq: id, ts_ms, celsius."""
    pick = F.max_by(F.struct("ts_ms", "celsius"), F.col("seq"))
    return smoothed.groupBy("id").agg(pick.alias("_r")).select("id", "_r.ts_ms", "_r.celsius")
