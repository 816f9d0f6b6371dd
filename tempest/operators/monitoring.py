"""Reports for whoever runs the alarms: incidents, trial runs of rules, gaps in the settings, and late corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.functions import celsius, epoch_window_start, proper_sensor_id
from tempest.operators.alerts import READING_COLS, danger_alerts, interleaved
from tempest.operators.ordered import (
    DEFAULT_ROWS_PER_BUCKET,
    boundary_rows,
    column_stats,
    last_value_so_far,
    next_row,
    plan_buckets,
    prepare_scan,
    previous_row,
    running_max_before,
)
from tempest.operators.rules import latest_per_key
from tempest.session import read_if_there
from tempest.sources.readings import drop_redelivered

DAY_MS = 86_400_000
GLITCHES = "seq long, id string, ts_ms long, temperature double, before double, after double, glitch boolean"


def danger_incidents(
    readings: DataFrame, thresholds: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    seq_stats: tuple[int, int, int] | None = None,
) -> DataFrame:
    """Unbroken runs of readings above the sensor's threshold in force, one row for each run.

    A run is known by the last reading before it that was not in danger. That is
    a value looked up across the seq ranges of a split sensor, so a run may cross
    ranges and even a sensor that is always in danger is added up in parallel.
    Output: id, first_seq, last_seq, start_ms, end_ms, readings, peak_celsius,
    ongoing (nothing of the sensor comes after).
    """
    union = interleaved(readings, thresholds.filter(F.col("threshold").isNotNull()), "thr")
    buckets = plan_buckets(union, "seq", rows_per_bucket, "id", seq_stats)
    df = prepare_scan(union, ["id"], buckets, ["seq", "side"])
    df = last_value_so_far(df, ["id"], ["seq", "side"], "thr", "threshold", raw=boundary_rows(union, buckets))
    df = df.filter(F.col("side") == 1).withColumn("celsius", celsius("temperature"))
    danger = F.coalesce(F.col("celsius") > F.col("threshold"), F.lit(False))
    df = df.withColumn("calm", F.when(~danger, F.col("seq")))
    df = last_value_so_far(df, ["id"], "seq", "calm", "calm_before", raw=boundary_rows(df, buckets))
    runs = df.filter(danger).groupBy("id", "calm_before").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.min("ts_ms").alias("start_ms"),
        F.max("ts_ms").alias("end_ms"), F.count(F.lit(1)).alias("readings"), F.max("celsius").alias("peak_celsius"),
    )
    last = readings.groupBy("id").agg(F.max("seq").alias("final_seq"))
    return runs.join(last, "id").select(
        "id", "first_seq", "last_seq", "start_ms", "end_ms", "readings", "peak_celsius",
        (F.col("last_seq") == F.col("final_seq")).alias("ongoing"),
    )


def jump_rule_backtest(
    readings: DataFrame, candidates: Sequence[float], rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    seq_stats: tuple[int, int, int] | None = None,
) -> DataFrame:
    """How many alerts each candidate rule would have raised per sensor: id, rule, alerts.

    One pass serves all candidates: every jump counts for the number of
    candidates it exceeds, and a candidate's alerts are the jumps that exceed at
    least as many. A sensor's first reading and jumps that are NaN exceed none.
    """
    rules = sorted({float(rule) for rule in candidates})
    if not rules:
        raise ValueError("a backtest needs a candidate")
    df = readings.select(*READING_COLS)
    buckets = plan_buckets(df, "seq", rows_per_bucket, "id", seq_stats)
    df = previous_row(prepare_scan(df, ["id"], buckets), ["id"], "seq", ["temperature"], "prev", raw=boundary_rows(df, buckets))
    jump = F.nanvl(F.abs(F.col("temperature") - F.col("prev.temperature")), F.lit(None).cast("double"))
    every = F.array(*[F.lit(rule) for rule in rules])
    exceeded = F.coalesce(F.when(jump.isNotNull(), F.size(F.filter(every, lambda rule: rule < jump))), F.lit(0))
    levels = df.groupBy("id", exceeded.alias("exceeded")).agg(F.count(F.lit(1)).alias("jumps"))
    levels = levels.groupBy("id").agg(F.collect_list(F.struct("exceeded", "jumps")).alias("levels"))
    above = F.filter("levels", lambda level: level["exceeded"] > F.col("place"))
    alerts = F.aggregate(above, F.lit(0).cast("long"), lambda total, level: total + level["jumps"])
    return levels.select("id", "levels", F.posexplode(every).alias("place", "rule")).select("id", "rule", alerts.alias("alerts"))


def monitoring_coverage(readings: DataFrame, thresholds: DataFrame, rules: DataFrame) -> DataFrame:
    """Every sensor that reports or has a setting: id, readings, last_ts_ms, threshold and rule (null: none).

    Each table is reduced to a row for an id before the three meet in one grouping.
    """

    def padded(table: DataFrame, **values) -> DataFrame:
        kinds = {"readings": "long", "last_ts_ms": "long", "threshold": "double", "rule": "double"}
        return table.select("id", *(values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in kinds.items()))

    seen = drop_redelivered(readings.select("id", "seq", "ts_ms"), ["id"]).groupBy("id").agg(
        F.count(F.lit(1)).alias("number"), F.max("ts_ms").alias("last")
    )
    in_force = latest_per_key(rules).filter(F.col("threshold") != 0.0)
    parts = padded(seen, readings=F.col("number"), last_ts_ms=F.col("last"))
    parts = parts.unionByName(padded(latest_per_key(thresholds), threshold=F.col("threshold")))
    parts = parts.unionByName(padded(in_force, rule=F.col("threshold")))
    return parts.groupBy("id").agg(
        F.coalesce(F.max("readings"), F.lit(0)).alias("readings"),
        *(F.max(name).alias(name) for name in ("last_ts_ms", "threshold", "rule")),
    )


def repair_window_counts(late: DataFrame, repairs_path: str, size_ms: int = 30_000) -> None:
    """Note late readings (seq, id, ts_ms) next to a stored window count, each once.

    Readings noted before are left out, so a repair can be repeated, also after
    it broke off: ``repaired_window_counts`` counts a reading once in any case.
    """
    rows = late.select("seq", "id", epoch_window_start("ts_ms", size_ms).alias("start_ms")).dropDuplicates(["seq"])
    noted = read_if_there(late.sparkSession, repairs_path)
    if noted is not None:
        rows = rows.join(noted.select("seq"), "seq", "left_anti")
    rows.write.mode("append").parquet(repairs_path)


def repaired_window_counts(spark: SparkSession, counts: DataFrame, repairs_path: str, size_ms: int = 30_000) -> DataFrame:
    """The complete table: id, start_ms, end_ms, streamed (stored count), added (late readings) and cnt, their sum."""
    late = spark.read.parquet(repairs_path).dropDuplicates(["seq"]).groupBy("id", "start_ms").agg(F.count(F.lit(1)).alias("added"))
    streamed = counts.select("id", "start_ms", F.col("cnt").alias("streamed"), F.lit(0).cast("long").alias("added"))
    both = streamed.unionByName(late.withColumn("streamed", F.lit(0).cast("long")))
    sums = both.groupBy("id", "start_ms").agg(F.sum("streamed").alias("streamed"), F.sum("added").alias("added"))
    return sums.select(
        "id", "start_ms", (F.col("start_ms") + size_ms).alias("end_ms"), "streamed", "added",
        (F.col("streamed") + F.col("added")).alias("cnt"),
    )


def glitches(
    readings: DataFrame, limit: float = 5.0, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Every reading once, with its neighbours' temperatures and whether it is a glitch.

    A glitch is more than ``limit`` above both neighbours, or below both, while
    they differ by no more than that. Neighbours are those in event time (then
    seq), so a late arrival stands in its place. A sensor's first and last
    readings are none. Output: seq, id, ts_ms, temperature, before, after, glitch.
    """
    df = readings.select(*READING_COLS)
    order = ["ts_ms", "seq"]
    buckets = plan_buckets(df, "ts_ms", rows_per_bucket, "id")
    raw = boundary_rows(df, buckets)
    df = prepare_scan(df, ["id"], buckets, order)
    df = previous_row(df, ["id"], order, ["temperature"], "prev", raw=raw)
    df = next_row(df, ["id"], order, ["temperature"], "next", raw=raw)
    df = df.select(*READING_COLS, F.col("prev.temperature").alias("before"), F.col("next.temperature").alias("after"))

    def difference(a: str, b: str) -> Column:
        # Infinite less infinite is NaN, which Spark ranks above every number.
        return F.nanvl(F.col(a) - F.col(b), F.lit(None).cast("double"))

    over, under = difference("temperature", "before"), difference("temperature", "after")
    away = ((over > limit) & (under > limit)) | ((over < -limit) & (under < -limit))
    return df.withColumn("glitch", F.coalesce(away & (F.abs(difference("before", "after")) <= limit), F.lit(False)))


def split_glitches(readings: DataFrame, path: str, limit: float = 5.0, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Write the readings to ``path``, those without glitches under ``glitch=false``, and return the glitches."""
    glitches(readings, limit, rows_per_bucket).write.partitionBy("glitch").parquet(path)
    stored = readings.sparkSession.read.schema(GLITCHES).parquet(path)
    return stored.filter("glitch").drop("glitch")


def uptime_daily(readings: DataFrame, ttl_ms: int = 1_000, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """How long each sensor was silent on each UTC day: id, day, observed_ms, silent_ms, longest_silence_ms.

    A reading covers the ``ttl_ms`` from its event time on. A sensor is observed
    from its first reading to the last reading of any sensor, so a dead one
    goes on being silent. Silences are cut at midnight.
    """
    times = readings.select("id", "ts_ms")
    stats = column_stats(times, "ts_ms")
    end = F.lit(stats[1] if stats else 0).cast("long")
    buckets = plan_buckets(times, "ts_ms", rows_per_bucket, "id", stats)
    df = next_row(prepare_scan(times, ["id"], buckets, "ts_ms"), ["id"], "ts_ms", ["ts_ms"], "next", raw=boundary_rows(times, buckets))
    silences = df.select("id", (F.col("ts_ms") + ttl_ms).alias("start"), F.coalesce("next.ts_ms", end).alias("stop"))
    observed = times.groupBy("id").agg(F.min("ts_ms").alias("start")).withColumn("stop", end)

    def by_day(spans: DataFrame, kind: str) -> DataFrame:
        """The part of each span (``start`` included, ``stop`` not) on each day that it touches."""
        first, last = (epoch_window_start(moment, DAY_MS) for moment in ("start", F.col("stop") - 1))
        days = spans.filter("start < stop").select("*", F.explode(F.sequence(first, last, F.lit(DAY_MS).cast("long"))).alias("midnight"))
        part = F.least("stop", F.col("midnight") + DAY_MS) - F.greatest("start", "midnight")
        return days.select("id", "midnight", F.lit(kind).alias("kind"), part.alias("length"))

    silent = F.when(F.col("kind") == "silent", F.col("length")).otherwise(0)
    return by_day(observed, "observed").unionByName(by_day(silences, "silent")).groupBy("id", "midnight").agg(
        F.sum(F.when(F.col("kind") == "observed", F.col("length"))).alias("observed_ms"),
        F.sum(silent).alias("silent_ms"),
        F.max(silent).alias("longest_silence_ms"),
    ).select(
        "id", F.date_from_unix_date((F.col("midnight") / DAY_MS).cast("int")).alias("day"),
        "observed_ms", "silent_ms", "longest_silence_ms",
    )


def watermark_backtest(
    readings: DataFrame, delays_ms: Sequence[int], size_ms: int = 30_000, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    seq_stats: tuple[int, int, int] | None = None,
) -> DataFrame:
    """What windowed counts would lose under each watermark delay.

    One pass serves all delays: a reading's lag behind the largest event time
    before it tells under which of them it is late. Output: delay_ms, readings,
    late, and of all counts (``counts``) those that miss some readings
    (``short_counts``) or all of them (``lost_counts``).
    """
    delays = sorted({int(delay) for delay in delays_ms})
    if not delays:
        raise ValueError("a backtest needs a delay")
    df = readings.select("seq", "id", "ts_ms")
    buckets = plan_buckets(df, "seq", rows_per_bucket, None, seq_stats)
    df = running_max_before(prepare_scan(df, [], buckets), [], "seq", "ts_ms", "max_before", raw=boundary_rows(df, buckets))
    start = epoch_window_start("ts_ms", size_ms)
    lag = F.col("max_before") - start - size_ms
    late = [F.count_if(F.coalesce(lag >= delay, F.lit(False))).alias(f"late_{k}") for k, delay in enumerate(delays)]
    windows = df.groupBy("id", start.alias("start_ms")).agg(F.count(F.lit(1)).alias("n"), *late)

    def outcome(k: int, delay: int) -> Column:
        missed = F.col(f"late_{k}")
        return F.struct(
            F.lit(delay).cast("long").alias("delay_ms"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("readings"),
            F.coalesce(F.sum(missed), F.lit(0)).alias("late"),
            F.count(F.lit(1)).alias("counts"),
            F.count_if((missed > 0) & (missed < F.col("n"))).alias("short_counts"),
            F.count_if(missed == F.col("n")).alias("lost_counts"),
        )

    outcomes = [outcome(k, delay).alias(f"outcome_{k}") for k, delay in enumerate(delays)]
    return windows.agg(*outcomes).select(F.inline(F.array(*[f"outcome_{k}" for k in range(len(delays))])))


def misspelled_ids(readings: DataFrame) -> DataFrame:
    """The readings' ids that stand for another, proper one: id, sensor."""
    ids = readings.select("id").distinct().withColumn("sensor", proper_sensor_id())
    return ids.filter(F.col("sensor") != F.col("id"))


def misnamed_alerts(
    readings: DataFrame, thresholds: DataFrame, misspelled: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Danger that went unseen because a reading came under a misspelled id: seq, id, sensor, ts_ms, celsius, threshold.

    ``misspelled`` maps ids to proper ones (id, sensor). The proper id's threshold
    in force applies. Readings that are above a threshold stored under the
    misspelled id itself were reported already and are left out.
    """
    misnamed = readings.join(misspelled, "id")
    seen = danger_alerts(misnamed.drop("sensor"), thresholds, rows_per_bucket).select("seq")
    renamed = misnamed.drop("id").withColumnRenamed("sensor", "id")
    found = danger_alerts(renamed, thresholds, rows_per_bucket).withColumnRenamed("id", "sensor")
    stored = drop_redelivered(misnamed.select("seq", "id"))
    return found.join(seen, "seq", "left_anti").join(stored, "seq").select("seq", "id", "sensor", "ts_ms", "celsius", "threshold")
