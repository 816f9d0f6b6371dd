"""Tumbling-window aggregates over keyed readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempest.functions import celsius, epoch_window_start, sensor_number
from tempest.sources.readings import drop_redelivered


def window_average(
    readings: DataFrame,
    size_ms: int = 1000,
    key: str = "id",
    value: Column | None = None,
) -> DataFrame:
    """Mean of ``value`` (default Celsius) per key and epoch-aligned tumbling window.

    Output: key, end_ms (window end, the stamp of the result), avg_celsius, cnt.
    Redelivered copies collapse map-side before any shuffle, and a hot key is
    spread over many (key, window) groups.
    """
    value = celsius() if value is None else value
    df = readings.select(
        key, "seq", epoch_window_start("ts_ms", size_ms).alias("start_ms"), value.alias("v")
    )
    df = drop_redelivered(df, [key, "start_ms"])
    return df.groupBy(key, "start_ms").agg(
        F.avg("v").alias("avg_celsius"), F.count(F.lit(1)).alias("cnt")
    ).select(key, (F.col("start_ms") + F.lit(size_ms)).alias("end_ms"), "avg_celsius", "cnt")


def window_count(readings: DataFrame, size_ms: int = 30_000, key: str = "id") -> DataFrame:
    """Rows per key and epoch-aligned tumbling window: key, start_ms, end_ms, cnt."""
    df = readings.select(key, "seq", epoch_window_start("ts_ms", size_ms).alias("start_ms"))
    df = drop_redelivered(df, [key, "start_ms"])
    return df.groupBy(key, "start_ms").agg(F.count(F.lit(1)).alias("cnt")).select(
        key, "start_ms", (F.col("start_ms") + F.lit(size_ms)).alias("end_ms"), "cnt"
    )


def early_window_counts(
    readings: DataFrame, size_ms: int = 30_000, step_ms: int = 1_000, key: str = "id"
) -> DataFrame:
    """Cumulative count per key and window at every step end, from the first non-empty step to the window end.

    For each key and non-empty window, with f the step holding its earliest
    reading, one row per step end e from f's end through the window end:
    key, start_ms, end_ms, eval_ms = e, cnt = readings with ts_ms < e. The row
    at eval_ms = end_ms is the final count. Steps are pre-counted, so the per
    window work is bounded by size_ms / step_ms whatever the key's volume.
    """
    df = readings.select(
        key,
        "seq",
        epoch_window_start("ts_ms", size_ms).alias("start_ms"),
        epoch_window_start("ts_ms", step_ms).alias("step_ms"),
    )
    df = drop_redelivered(df, [key, "start_ms"])
    steps = df.groupBy(key, "start_ms", "step_ms").agg(F.count(F.lit(1)).alias("n"))
    per_window = steps.groupBy(key, "start_ms").agg(
        F.collect_list(F.struct("step_ms", "n")).alias("steps"), F.min("step_ms").alias("first_step")
    )
    evals = F.sequence(
        F.col("first_step") + F.lit(step_ms), F.col("start_ms") + F.lit(size_ms), F.lit(step_ms).cast("bigint")
    )
    return per_window.select(
        key, "start_ms", (F.col("start_ms") + F.lit(size_ms)).alias("end_ms"), "steps", F.explode(evals).alias("eval_ms")
    ).select(
        key,
        "start_ms",
        "end_ms",
        "eval_ms",
        F.aggregate(
            F.filter("steps", lambda s: s["step_ms"] < F.col("eval_ms")),
            F.lit(0).cast("bigint"),
            lambda acc, s: acc + s["n"],
        ).alias("cnt"),
    )


def window_start_ts(ts: str | Column, size_us: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size_us`` microseconds holding timestamp ``ts``."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_us).cast("bigint")))


def reading_bundles(readings: DataFrame, size_ms: int = 5_000, time_col: str = "arrival_time") -> DataFrame:
    """Each sensor's Celsius readings per tumbling window of processing (arrival) time.

    Output: id, sensor_no, window_start, window_end, readings as
    array<struct<seq, ts_ms, celsius>> ordered by seq. Each bundle carries its
    own sensor's number.
    """
    df = readings.select(
        "id", "seq", "ts_ms", celsius().alias("celsius"), window_start_ts(time_col, size_ms * 1000).alias("window_start")
    )
    df = drop_redelivered(df, ["id", "window_start"])
    return df.groupBy("id", "window_start").agg(
        F.array_sort(F.collect_list(F.struct("seq", "ts_ms", "celsius"))).alias("readings")
    ).select(
        "id",
        sensor_number("id").alias("sensor_no"),
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {size_ms} MILLISECONDS")).alias("window_end"),
        "readings",
    )


def window_cogroup(readings: DataFrame, thresholds: DataFrame, size_ms: int = 3_600_000) -> DataFrame:
    """Per id and tumbling event-time window: the seqs of both sides, either side possibly empty.

    Output: id, window_start_ms, reading_seqs, threshold_seqs (each sorted ascending).
    """
    r = readings.select("id", "seq", "ts_ms", F.lit(0).alias("side"))
    t = thresholds.select("id", "seq", "ts_ms", F.lit(1).alias("side"))
    u = r.unionByName(t).withColumn("window_start_ms", epoch_window_start("ts_ms", size_ms))
    return u.groupBy("id", "window_start_ms").agg(
        F.array_sort(F.collect_set(F.when(F.col("side") == 0, F.col("seq")))).alias("reading_seqs"),
        F.array_sort(F.collect_set(F.when(F.col("side") == 1, F.col("seq")))).alias("threshold_seqs"),
    )


def approx_distinct_per_window(readings: DataFrame, size_ms: int = 3_600_000, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ids and exact row count per tumbling event-time window.

    Rows are deduplicated on seq (spread evenly by hash) and then aggregated
    with HyperLogLog sketches merged map-side, so neither a hot id nor a busy
    window concentrates rows in one task.
    """
    df = drop_redelivered(readings.select("seq", "id", "ts_ms"))
    return df.groupBy(epoch_window_start("ts_ms", size_ms).alias("window_start_ms")).agg(
        F.approx_count_distinct("id", rsd).alias("sensors"), F.count(F.lit(1)).alias("readings")
    )


def approx_quantiles_per_window(
    readings: DataFrame, size_ms: int = 3_600_000, accuracy: int = 10_000
) -> DataFrame:
    """Exact count and approximate median and 95th percentile of Celsius per id and window.

    ``percentile_approx`` keeps a mergeable sketch per group, so the aggregate
    is computed partially before the shuffle and a hot sensor's hour is never
    gathered in one place. Rank error is at most 1/accuracy of the group size.
    """
    df = drop_redelivered(readings.select("seq", "id", "ts_ms", "temperature"))
    q = F.percentile_approx(celsius("temperature"), [0.5, 0.95], accuracy)
    return df.groupBy("id", epoch_window_start("ts_ms", size_ms).alias("hour_start_ms")).agg(
        F.count(F.lit(1)).alias("cnt"), q.alias("q")
    ).select("id", "hour_start_ms", "cnt", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
