"""Streaming jobs. Each builds a streaming DataFrame and runs it into a checkpointed sink.

``run_*`` functions take input, output and checkpoint paths, process what is
available (``availableNow``) and return the finished query; run again with
the same checkpoint after more input arrives and they resume where they
stopped, without losing or repeating output. Sinks are either Spark's file
sink (exactly once through its commit log) or ``foreachBatch`` writers that
write one folder per micro-batch id once, so a retried micro-batch keeps the
committed copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tempest.functions import parse_coded_line
from tempest.operators.alerts import with_shard
from tempest.operators.joins import reached_buckets, time_bucket
from tempest.plans.coded import to_events
from tempest.sources.messages import decode_messages
from tempest.sources.readings import invalid_reason, is_valid_reading, with_event_time
from tempest.session import read_if_there, ship_to_executors, write_once
from tempest.streaming import stateful
from tempest.streaming.replay import fold_in_order, settled
from tempest.streaming.sources import drop_seen_copies
from tempest.streaming.windows import AlertWindows, CogroupWindows, WindowStream



# ---------------------------------------------------------------- runners

# Parts that a query's state is dealt over, for each core. Each part costs time in every micro-batch, even without rows.
STATE_PARTS_PER_CORE = 4


def _start(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a query whose state has parts for the cores there are, and no more than the session's shuffles have.

    A query takes its own copy of the session's settings, and one that goes on
    from a checkpoint keeps the number of parts it began with.
    """
    name = "spark.sql.shuffle.partitions"
    parts = spark.conf.get(name)
    spark.conf.set(name, min(int(parts), STATE_PARTS_PER_CORE * spark.sparkContext.defaultParallelism))
    try:
        return writer.start()
    finally:
        spark.conf.set(name, parts)


def run_to_files(
    df: DataFrame, output_path: str, checkpoint_path: str, mode: str = "append", available_now: bool = True
) -> StreamingQuery:
    """Write a stream to Parquet files with a checkpoint; with ``available_now`` process the input and stop."""
    w = df.writeStream.format("parquet").option("path", output_path).option("checkpointLocation", checkpoint_path)
    w = w.outputMode(mode)
    if available_now:
        w = w.trigger(availableNow=True)
    q = _start(w, df.sparkSession)
    if available_now:
        q.awaitTermination()
    return q


def run_batches(
    df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint_path: str, mode: str = "append",
    available_now: bool = True,
) -> StreamingQuery:
    """Hand each micro-batch to ``handler(batch, batch_id)`` with a checkpoint."""
    w = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_path).outputMode(mode)
    if available_now:
        w = w.trigger(availableNow=True)
    q = _start(w, df.sparkSession)
    if available_now:
        q.awaitTermination()
    return q


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler writing each micro-batch to ``path/batch=<id>`` once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{path}/batch={batch_id}")

    return write


def unseen_rows(batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """One row for each seq of a micro-batch that no earlier micro-batch wrote to ``path``, however long ago."""
    rows = batch.dropDuplicates(["seq"])
    earlier = read_if_there(batch.sparkSession, path) if batch_id > 0 else None
    if earlier is None:
        return rows
    # The batch's own range of seq lets the reader skip most of what was written before.
    low, high = rows.agg(F.min("seq"), F.max("seq")).first()
    before = earlier.where((F.col("batch") < batch_id) & F.col("seq").between(low, high)).select("seq")
    return rows.join(before, "seq", "left_anti")


def unseen_writer(path: str) -> Callable[[DataFrame, int], None]:
    """Like :func:`batch_writer`, without the rows whose seq an earlier micro-batch has written."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(unseen_rows(batch, path, batch_id), f"{path}/batch={batch_id}")

    return write


# ---------------------------------------------------------------- readings


def readings_for_state(stream: DataFrame) -> DataFrame:
    """Valid readings for the per-key folds, which skip copies themselves."""
    ship_to_executors(stream.sparkSession)
    return stream.filter(is_valid_reading()).select("seq", "id", "ts_ms", "temperature")


def sensor_jump_alerts_stream(readings: DataFrame, threshold: float = 5.0, initial: float = 0.0) -> DataFrame:
    """Per-sensor jump alerts. Like all folds here it returns revisions; ``replay.settled`` has the alerts that stand."""
    return fold_in_order(readings_for_state(readings), ["id"], stateful.jump_step(threshold), initial, stateful.JUMP_RESULT)


def smoothed_readings_stream(readings: DataFrame) -> DataFrame:
    """Per-sensor exponential smoothing that goes on from the last smoothed reading."""
    return fold_in_order(readings_for_state(readings), ["id"], stateful.smoothing_step, None, stateful.SMOOTH_RESULT)


def idle_reports_stream(readings: DataFrame, ttl_ms: int = 1000) -> DataFrame:
    """Reports of sensors that fall silent for more than ``ttl_ms``, withdrawn when a reading disproves them."""
    return fold_in_order(
        readings_for_state(readings), ["id"], stateful.idle_step(ttl_ms), None, stateful.IDLE_RESULT, result_key="last_seq"
    )


def _tagged(readings: DataFrame, control: DataFrame) -> DataFrame:
    """Readings (side 1) and control rows (side 0) as one stream. Either may be behind: late control rows correct alerts."""
    r = readings_for_state(readings).select(
        "seq", "id", "ts_ms", "temperature", F.lit(1).alias("side"), F.lit(None).cast("double").alias("control")
    )
    c = control.filter(F.col("threshold").isNotNull()).select(
        "seq", "id", F.lit(0).cast("bigint").alias("ts_ms"), F.lit(None).cast("double").alias("temperature"),
        F.lit(0).alias("side"), F.col("threshold").alias("control"),
    )
    return r.unionByName(c)


def danger_alerts_stream(readings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Readings above the sensor's threshold in force, from a readings and a threshold stream."""
    return fold_in_order(
        _tagged(readings, thresholds), ["id"], stateful.danger_step, None, stateful.DANGER_RESULT, ["seq", "side"]
    )


def rule_jump_alerts_stream(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Jumps above the sensor's rule in force, from a readings stream and a rule change log."""
    return fold_in_order(
        _tagged(readings, rules), ["id"], stateful.rule_jump_step, (None, None), stateful.RULE_RESULT, ["seq", "side"]
    )


def shard_high_counts_stream(readings: DataFrame, threshold: float = 50.0, shards: int = 8) -> DataFrame:
    """Running per-shard counts of readings above ``threshold``."""
    df = with_shard(readings_for_state(readings), shards).filter(F.col("temperature") > F.lit(float(threshold)))
    return fold_in_order(
        df.select("seq", "shard"), ["shard"], stateful.count_step("shard", "shard_cnt"), 0, stateful.SHARD_RESULT
    )


def sensor_high_counts_stream(readings: DataFrame, threshold: float = 20.0) -> DataFrame:
    """Running per-sensor counts of readings above ``threshold``, of sensors that have a number."""
    df = with_shard(readings_for_state(readings), 1).filter(F.col("temperature") > F.lit(float(threshold)))
    return fold_in_order(df.select("seq", "id"), ["id"], stateful.count_step("id", "key_cnt"), 0, stateful.SENSOR_RESULT)


def run_sensor_and_shard_counts(
    readings: DataFrame, output_path: str, checkpoint_path: str, threshold: float = 20.0, shards: int = 4
) -> None:
    """Count high readings per sensor and per shard, as two queries over the same stream, each with its checkpoint."""
    by_sensor = sensor_high_counts_stream(readings, threshold)
    run_to_files(by_sensor, f"{output_path}/sensors", f"{checkpoint_path}/sensors")
    run_to_files(shard_high_counts_stream(readings, threshold, shards), f"{output_path}/shards", f"{checkpoint_path}/shards")


def sensor_and_shard_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """Both counts of every high reading: seq, id, key_cnt, shard_cnt."""
    sensors, shards = (settled(spark.read.parquet(f"{output_path}/{part}")) for part in ("sensors", "shards"))
    return sensors.join(shards, "seq").select("seq", "id", "key_cnt", "shard_cnt")


# Parts that a currency's orders are dealt over; each keeps the currency's versions.
ORDER_PARTS = 16


def rates_as_of_stream(orders: DataFrame, rates: DataFrame, parts: int = ORDER_PARTS) -> DataFrame:
    """Orders with the rate version valid at their time, from a stream of orders and one of versions.

    An order that comes before its version gets it later, and a late version
    replaces an older one in the orders it applies to. Orders of a frequent
    currency are dealt over ``parts`` groups, and every version goes to each.
    """
    part = F.pmod(F.xxhash64("order_id"), F.lit(parts)).cast("int")
    o = orders.select(
        "currency", part.alias("part"), F.unix_micros(F.col("order_time").cast("timestamp")).alias("at"), F.lit(1).alias("side"),
        F.col("order_id").alias("seq"), F.lit(0).cast("bigint").alias("rate"),
    )
    every = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    r = rates.select(
        "currency", every.alias("part"), F.unix_micros(F.col("version_time").cast("timestamp")).alias("at"), F.lit(0).alias("side"), "seq", "rate"
    )
    return fold_in_order(
        o.unionByName(r), ["currency", "part"], stateful.rate_step, None, stateful.RATE_RESULT, ["at", "side", "seq"], "order_id"
    )


def orders_with_rates(results: DataFrame) -> DataFrame:
    """The final row of every order: order_id, currency, order_time, rate, version_time, seq (the version's)."""
    time = {name: F.timestamp_micros(f"{name}_us").cast("timestamp_ntz").alias(name) for name in ("order_time", "version_time")}
    return settled(results, "order_id").select(
        "order_id", "currency", time["order_time"], "rate", time["version_time"], "seq"
    )


def expiring_alerts_stream(
    readings: DataFrame, threshold: float = 1.5, ttl_ms: int = 1000, watermark: str = "1 second"
) -> DataFrame:
    """Expiring jump alerts and idle reports; event-time timeouts clear idle sensors' state.

    Rows behind the event-time watermark are dropped by Spark before the
    state function sees them.
    """
    df = with_event_time(readings_for_state(readings)).withWatermark("event_time", watermark)
    return df.groupBy("id").applyInPandasWithState(
        stateful.expiring_fn(threshold, ttl_ms), stateful.EXPIRY_OUTPUT, stateful.EXPIRY_STATE, "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def active_rules_stream(rules: DataFrame) -> DataFrame:
    """Latest non-null rule per id, 0.0 kept as a tombstone; emitted in update mode."""
    pick = F.max_by(F.struct("threshold", "seq"), F.col("seq"))
    return (
        rules.filter(F.col("threshold").isNotNull())
        .groupBy("id")
        .agg(pick.alias("_r"))
        .select("id", F.col("_r.threshold").alias("threshold"), F.col("_r.seq").alias("seq"))
    )


def latest_per_id(spark: SparkSession, updates_path: str) -> DataFrame:
    """From per-micro-batch update folders, each id's row of the latest micro-batch."""
    df = spark.read.parquet(updates_path)
    pick = F.max_by(F.struct("threshold", "seq"), F.struct("batch", "seq"))
    return df.groupBy("id").agg(pick.alias("_r")).select("id", "_r.threshold")


def run_readings_ingest(
    readings: DataFrame, clean_path: str, quarantine_path: str, checkpoint_path: str
) -> StreamingQuery:
    """Ingest a readings stream into a clean table and a quarantine, one folder per micro-batch.

    A seq that is in a table already is not written to it again, however much later its copy comes.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            clean = unseen_rows(batch.filter(is_valid_reading()), clean_path, batch_id)
            write_once(with_event_time(clean), f"{clean_path}/batch={batch_id}")
            bad = batch.withColumn("reason", invalid_reason()).filter(F.col("reason").isNotNull())
            write_once(unseen_rows(bad, quarantine_path, batch_id), f"{quarantine_path}/batch={batch_id}")
        finally:
            batch.unpersist()

    return run_batches(readings, handle, checkpoint_path)


def _side(rows: DataFrame, side: int, *names: str) -> DataFrame:
    return rows.select(F.lit(side).alias("side"), "seq", "id", "ts_ms", *names)


def run_window_stream(readings: DataFrame, windows: WindowStream, checkpoint_path: str) -> StreamingQuery:
    """Hand valid readings, each once, to ``windows``, which writes under its own path (see ``streaming.windows``)."""
    valid = _side(readings.filter(is_valid_reading()), 1, "temperature")
    return run_batches(drop_seen_copies(valid, ["seq"]), windows, checkpoint_path)


def run_danger_alert_counts(
    readings: DataFrame, thresholds: DataFrame, path: str, checkpoint_path: str, size_ms: int = 30_000, delay_ms: int = 5_000
) -> AlertWindows:
    """Danger alerts per sensor and window: first the alerts of what is available, then the windows it finishes."""
    run_to_files(danger_alerts_stream(readings, thresholds), f"{path}/alerts", f"{checkpoint_path}/alerts")
    windows = AlertWindows(path, f"{path}/alerts", size_ms, delay_ms)
    run_window_stream(readings, windows, f"{checkpoint_path}/windows")
    return windows


def run_window_cogroup(readings: DataFrame, thresholds: DataFrame, windows: CogroupWindows, checkpoint_path: str) -> StreamingQuery:
    """Group valid readings and threshold rows by id and window; both streams move event time on."""
    both = _side(readings.filter(is_valid_reading()), 1).unionByName(_side(thresholds, 0))
    return run_batches(drop_seen_copies(both, ["side", "seq"]), windows, checkpoint_path)


# ---------------------------------------------------------------- coded feed


def coded_events_stream(lines: DataFrame, watermark: str = "10 seconds") -> DataFrame:
    """Keyed coded events from a stream of (seq, line), with an event-time watermark for later operators."""
    parsed = lines.select("seq", parse_coded_line("line").alias("p")).select("seq", "p.status", "p.code", "p.ts_ms")
    return to_events(parsed).withWatermark("event_time", watermark)


def run_coded_events(lines: DataFrame, output_path: str, quarantine_path: str, checkpoint_path: str) -> StreamingQuery:
    """Parse a (seq, line) stream into events and quarantined lines, one folder per micro-batch.

    Copies of a line (same seq) are dropped within a micro-batch and against
    everything written before, however much later they come. Events keep the
    10 s event-time watermark.
    """
    query = run_batches(coded_events_stream(lines), unseen_writer(output_path), checkpoint_path)
    run_batches(malformed_lines_stream(lines), unseen_writer(quarantine_path), f"{checkpoint_path}-quarantine")
    return query


def _deduped_events(lines: DataFrame) -> DataFrame:
    return coded_events_stream(lines).dropDuplicatesWithinWatermark(["seq"])


def malformed_lines_stream(lines: DataFrame) -> DataFrame:
    """The lines of a (seq, line) stream that do not parse, for quarantine."""
    return lines.select("seq", "line", parse_coded_line("line").alias("p")).filter(
        F.col("p.status") == "malformed"
    ).select("seq", "line")


def coded_interval_join_stream(
    left_lines: DataFrame, right_lines: DataFrame, lower_ms: int = -3_600_000, upper_ms: int = 3_600_000
) -> DataFrame:
    """Stream-stream interval join of coded events; watermarks on both sides bound the join state.

    Events meet by code and time bucket, as in ``operators.joins.interval_join``: a
    new event is compared with those of its own hours, not with all of its code,
    and the state of a frequent code is spread over the tasks.
    """
    bucket_ms = max(1, (upper_ms - lower_ms) // 2)
    left = _deduped_events(left_lines).select("seq", "code", "ts_ms", "event_time")
    right = _deduped_events(right_lines).select("seq", "code", "ts_ms", "event_time")
    l = left.select(*[F.col(c).alias(f"l_{c}") for c in left.columns])
    r = right.select(*[F.col(c).alias(f"r_{c}") for c in right.columns])
    l = l.withColumn("l_bucket", time_bucket(F.col("l_ts_ms"), bucket_ms))
    r = r.withColumn("r_bucket", F.explode(reached_buckets(F.col("r_ts_ms"), lower_ms, upper_ms, bucket_ms)))
    cond = (
        (F.col("l_code") == F.col("r_code"))
        & (F.col("l_bucket") == F.col("r_bucket"))
        & (F.col("r_event_time") >= F.col("l_event_time") + F.expr(f"INTERVAL {lower_ms} MILLISECONDS"))
        & (F.col("r_event_time") <= F.col("l_event_time") + F.expr(f"INTERVAL {upper_ms} MILLISECONDS"))
    )
    return l.join(r, cond, "inner").select("l_seq", "r_seq", F.col("l_code").alias("code"), "l_ts_ms", "r_ts_ms")


def coded_window_join_stream(left_lines: DataFrame, right_lines: DataFrame, size: str = "1 hour") -> DataFrame:
    """Stream-stream join of coded events with the same code in the same tumbling event-time window."""
    left = _deduped_events(left_lines).withColumn("w", F.window("event_time", size))
    right = _deduped_events(right_lines).withColumn("w", F.window("event_time", size))
    l = left.select(F.col("seq").alias("l_seq"), F.col("code").alias("l_code"), F.col("w").alias("l_w"))
    r = right.select(F.col("seq").alias("r_seq"), F.col("code").alias("r_code"), F.col("w").alias("r_w"))
    j = l.join(r, (F.col("l_code") == F.col("r_code")) & (F.col("l_w") == F.col("r_w")), "inner")
    return j.select("l_seq", "r_seq", F.col("l_code").alias("code"),
                    F.unix_millis(F.col("l_w.start")).alias("window_start_ms"))


# ---------------------------------------------------------------- messages and bundles


def message_table_stream(records: DataFrame, view: str = "messages_stream", watermark: str = "60 seconds") -> DataFrame:
    """Decoded topic records with a rowtime watermark, registered as a streaming view."""
    df = decode_messages(records).select(
        "topic_partition", "kafka_offset", "rowtime", "user", "message", "status"
    ).withWatermark("rowtime", watermark)
    df.createOrReplaceTempView(view)
    return df


def message_user_counts_stream(records: DataFrame, watermark: str = "60 seconds") -> DataFrame:
    """Per-user one-minute message counts; records behind the rowtime watermark are dropped."""
    df = decode_messages(records)
    ok = df.filter((F.col("status") == "ok") & F.col("user").isNotNull() & F.col("rowtime").isNotNull())
    agg = ok.withWatermark("rowtime", watermark).groupBy("user", F.window("rowtime", "1 minute")).agg(
        F.count(F.lit(1)).alias("cnt"), F.count("message").alias("with_message")
    )
    return agg.select("user", F.col("window.start").alias("window_start"), "cnt", "with_message")


def latest_user_counts(spark: SparkSession, updates_path: str) -> DataFrame:
    """From per-micro-batch update folders, the last count of every user and minute, minutes still open included."""
    last = F.max_by(F.struct("cnt", "with_message"), F.col("batch"))
    counts = spark.read.parquet(updates_path).groupBy("user", "window_start").agg(last.alias("_last"))
    return counts.select("user", "window_start", "_last.*")


def run_reading_arrivals(readings: DataFrame, arrivals_path: str, checkpoint_path: str) -> StreamingQuery:
    """Record each valid reading once, with the time it reached the job as its ``arrival_time``.

    ``operators.windows.reading_bundles`` bundles the recorded readings by that
    time, so a bundle is whole at any moment and none waits for a later row.
    """
    arrived = readings.filter(is_valid_reading()).withColumn("arrival_time", F.current_timestamp())
    return run_batches(arrived, unseen_writer(arrivals_path), checkpoint_path)
