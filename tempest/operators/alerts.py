"""Alerts over per-sensor reading sequences in arrival (seq) order.

All operators take valid readings (see ``tempest.sources.readings``), may see
redelivered copies, and use the bucketed scans of ``tempest.operators.ordered``
so that neither a hot sensor nor a global order runs in a single task.
Temperatures are compared in raw Fahrenheit with strict inequalities.
``seq_stats`` (minimum, maximum and count of seq, e.g. from the unfiltered
table's seq column) spares the bucket planning a pass over the filtered rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.functions import celsius, epoch_window_start, sensor_number
from tempest.operators.ordered import (
    BUCKET,
    DEFAULT_ROWS_PER_BUCKET,
    bucketed,
    last_value_so_far,
    boundary_rows,
    next_row,
    plan_buckets,
    prepare_scan,
    previous_row,
    running_count,
    running_max_before,
)

READING_COLS = ["seq", "id", "ts_ms", "temperature"]


def jump_alerts(
    readings: DataFrame,
    threshold: float = 5.0,
    initial: float = 0.0,
    key: str | None = "id",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    seq_stats: tuple[int, int, int] | None = None,
) -> DataFrame:
    """Readings that differ from the previous reading by more than ``threshold``.

    The previous value starts at ``initial`` and advances on every reading, so a
    first reading alerts unless it is within ``threshold`` of ``initial``. With
    ``key=None`` every sensor shares one sequence (global arrival order).
    Output: seq, id, ts_ms, temperature, diff.
    """
    keys = [key] if key else []
    df = readings.select(*READING_COLS)
    buckets = plan_buckets(df, "seq", rows_per_bucket, key, seq_stats)
    raw = boundary_rows(df, buckets)
    df = prepare_scan(df, keys, buckets)
    df = previous_row(df, keys, "seq", ["temperature"], "prev", raw=raw)
    diff = F.abs(F.col("temperature") - F.coalesce(F.col("prev.temperature"), F.lit(float(initial))))
    return (
        df.withColumn("diff", diff)
        .filter(F.col("diff") > F.lit(float(threshold)))
        .select("seq", "id", "ts_ms", "temperature", "diff")
    )


def expiring_jump_alerts(
    readings: DataFrame, threshold: float = 1.5, ttl_ms: int = 1000, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    seq_stats: tuple[int, int, int] | None = None,
) -> DataFrame:
    """Per-sensor jumps above ``threshold`` where the previous reading counts only within ``ttl_ms``.

    A first reading never alerts; a previous reading more than ``ttl_ms`` older
    is forgotten. Negative gaps (clock disorder) count. Output: seq, id, ts_ms,
    temperature, diff.
    """
    df = readings.select(*READING_COLS)
    buckets = plan_buckets(df, "seq", rows_per_bucket, "id", seq_stats)
    raw = boundary_rows(df, buckets)
    df = prepare_scan(df, ["id"], buckets)
    df = previous_row(df, ["id"], "seq", ["ts_ms", "temperature"], "prev", raw=raw)
    diff = F.abs(F.col("temperature") - F.col("prev.temperature"))
    fresh = F.col("prev").isNotNull() & ((F.col("ts_ms") - F.col("prev.ts_ms")) <= F.lit(ttl_ms))
    return (
        df.withColumn("diff", diff)
        .filter(fresh & (F.col("diff") > F.lit(float(threshold))))
        .select("seq", "id", "ts_ms", "temperature", "diff")
    )


def idle_spells(
    readings: DataFrame, ttl_ms: int = 1000, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    seq_stats: tuple[int, int, int] | None = None,
) -> DataFrame:
    """Readings after which the sensor stays silent for more than ``ttl_ms`` (or for good).

    Output: id, last_seq, last_ts_ms, idle_at_ms = last_ts_ms + ttl_ms.
    """
    df = readings.select(*READING_COLS)
    buckets = plan_buckets(df, "seq", rows_per_bucket, "id", seq_stats)
    raw = boundary_rows(df, buckets)
    df = prepare_scan(df, ["id"], buckets)
    df = next_row(df, ["id"], "seq", ["ts_ms"], "next", raw=raw)
    idle = F.col("next").isNull() | ((F.col("next.ts_ms") - F.col("ts_ms")) > F.lit(ttl_ms))
    return df.filter(idle).select(
        "id",
        F.col("seq").alias("last_seq"),
        F.col("ts_ms").alias("last_ts_ms"),
        (F.col("ts_ms") + F.lit(ttl_ms)).alias("idle_at_ms"),
    )


def with_shard(readings: DataFrame, shards: int) -> DataFrame:
    """Add ``shard = sensor_no mod shards`` (non-negative); rows without a sensor number are dropped."""
    return (
        readings.withColumn("sensor_no", sensor_number("id"))
        .filter(F.col("sensor_no").isNotNull())
        .withColumn("shard", F.pmod(F.col("sensor_no"), F.lit(shards)).cast("int"))
    )


def shard_high_counts(
    readings: DataFrame, threshold: float = 50.0, shards: int = 8, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    seq_stats: tuple[int, int, int] | None = None,
) -> DataFrame:
    """For each reading above ``threshold``: its shard and running count in that shard.

    Output: seq, shard, shard_cnt.
    """
    df = with_shard(readings.select(*READING_COLS), shards).filter(F.col("temperature") > F.lit(float(threshold)))
    buckets = plan_buckets(df, "seq", rows_per_bucket, "shard", seq_stats)
    raw = boundary_rows(df, buckets)
    df = prepare_scan(df, ["shard"], buckets)
    return running_count(df, ["shard"], "seq", "shard_cnt", raw=raw).select("seq", "shard", "shard_cnt")


def sensor_and_shard_high_counts(
    readings: DataFrame, threshold: float = 20.0, shards: int = 4, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    seq_stats: tuple[int, int, int] | None = None,
) -> DataFrame:
    """For each reading above ``threshold``: running counts per sensor and per shard.

    Output: seq, id, key_cnt, shard_cnt.
    """
    df = with_shard(readings.select(*READING_COLS), shards).filter(F.col("temperature") > F.lit(float(threshold)))
    by_shard = plan_buckets(df, "seq", rows_per_bucket, "shard", seq_stats)
    by_id = plan_buckets(df, "seq", rows_per_bucket, "id", seq_stats)
    kept = df
    df = prepare_scan(kept, ["shard"], by_shard)
    df = running_count(df, ["shard"], "seq", "shard_cnt", raw=boundary_rows(kept, by_shard)).drop(BUCKET)
    df = bucketed(df, ["id"], by_id)
    df = running_count(df, ["id"], "seq", "key_cnt", raw=boundary_rows(kept, by_id))
    return df.select("seq", "id", "key_cnt", "shard_cnt")


def interleaved(readings: DataFrame, control: DataFrame, value: str) -> DataFrame:
    """Readings (side 1) interleaved with control rows (side 0) carrying ``value``.

    On equal seq the control row sorts first, so it applies to that reading.
    """
    r = readings.select(
        "seq", "id", "ts_ms", "temperature", F.lit(1).alias("side"), F.lit(None).cast("double").alias(value)
    )
    c = control.select(
        "seq",
        "id",
        F.lit(None).cast("bigint").alias("ts_ms"),
        F.lit(None).cast("double").alias("temperature"),
        F.lit(0).alias("side"),
        F.col("threshold").alias(value),
    )
    return r.unionByName(c)


def danger_alerts(
    readings: DataFrame, thresholds: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    seq_stats: tuple[int, int, int] | None = None,
) -> DataFrame:
    """Readings whose Celsius value is strictly above the sensor's threshold in force at arrival.

    The threshold in force is the non-null threshold row of the same id with the
    largest seq at or before the reading's seq. Output: seq, id, ts_ms, celsius,
    threshold, label = 'danger'.
    """
    control = thresholds.filter(F.col("threshold").isNotNull())
    u = interleaved(readings, control, "thr")
    buckets = plan_buckets(u, "seq", rows_per_bucket, "id", seq_stats)
    raw = boundary_rows(u, buckets)
    df = prepare_scan(u, ["id"], buckets, ["seq", "side"])
    df = last_value_so_far(df, ["id"], ["seq", "side"], "thr", "threshold", raw=raw)
    return (
        df.filter((F.col("side") == 1) & F.col("threshold").isNotNull())
        .withColumn("celsius", celsius("temperature"))
        .filter(F.col("celsius") > F.col("threshold"))
        .select("seq", "id", "ts_ms", "celsius", "threshold", F.lit("danger").alias("label"))
    )


def rule_jump_alerts(
    readings: DataFrame, rules: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    seq_stats: tuple[int, int, int] | None = None,
) -> DataFrame:
    """Per-sensor jumps above the rule in force, taken from a rule change log.

    The rule in force is the latest non-null rule row at or before the reading
    (rules first on equal seq); 0.0 means no rule. The previous value is the
    sensor's previous reading, advanced whether or not a rule applies; a first
    reading only seeds it. Output: seq, id, ts_ms, temperature, diff, rule.
    """
    control = rules.filter(F.col("threshold").isNotNull())
    u = interleaved(readings, control, "rule_row")
    buckets = plan_buckets(u, "seq", rows_per_bucket, "id", seq_stats)
    raw = boundary_rows(u, buckets)
    df = prepare_scan(u, ["id"], buckets, ["seq", "side"])
    df = last_value_so_far(df, ["id"], ["seq", "side"], "rule_row", "rule", raw=raw)
    df = df.filter(F.col("side") == 1)
    df = previous_row(df, ["id"], "seq", ["temperature"], "prev", raw=raw.filter(F.col("side") == 1))
    diff = F.abs(F.col("temperature") - F.col("prev.temperature"))
    active = F.col("rule").isNotNull() & (F.col("rule") != F.lit(0.0)) & F.col("prev").isNotNull()
    return (
        df.withColumn("diff", diff)
        .filter(active & (F.col("diff") > F.col("rule")))
        .select("seq", "id", "ts_ms", "temperature", "diff", "rule")
    )


def late_rows(
    readings: DataFrame, size_ms: int = 30_000, delay_ms: int = 5_000, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    seq_stats: tuple[int, int, int] | None = None,
) -> DataFrame:
    """Rows a tumbling-window count with a bounded-disorder watermark drops as late.

    In global seq order, M is the largest ts_ms among earlier rows of any key;
    a row is late when its window ends at or before M - ``delay_ms``.
    Output: seq, id, ts_ms, start_ms, watermark_ms.
    """
    df = readings.select(*READING_COLS)
    buckets = plan_buckets(df, "seq", rows_per_bucket, None, seq_stats)
    raw = boundary_rows(df, buckets)
    df = prepare_scan(df, [], buckets)
    df = running_max_before(df, [], "seq", "ts_ms", "max_before", raw=raw)
    start = epoch_window_start("ts_ms", size_ms)
    wm = F.col("max_before") - F.lit(delay_ms)
    return (
        df.withColumn("start_ms", start)
        .withColumn("watermark_ms", wm)
        .filter(F.col("watermark_ms").isNotNull() & ((F.col("start_ms") + F.lit(size_ms)) <= F.col("watermark_ms")))
        .select("seq", "id", "ts_ms", "start_ms", "watermark_ms")
    )
