"""Command-line entry points for the batch and streaming jobs.

Run ``python -m tempest.cli <job> --help`` (or pass the module to
``spark-submit``). Every job reads its inputs with declared schemas and writes
Parquet. Streaming jobs process the input available now and stop; run them
again with the same checkpoint to continue.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tempest.operators.rules import merge_rule_changes, upsert_thresholds
from tempest.operators.windows import window_average, window_count
from tempest.plans.coded import run_coded_events as run_coded_events_batch
from tempest.plans.orders import run_revenue_by_customer
from tempest.plans.readings import run_conform_readings
from tempest.session import build_session
from tempest.sources.readings import valid_readings
from tempest.sources.tables import read_path
from tempest.streaming import jobs
from tempest.streaming.windows import WindowStream
from tempest.streaming.sources import table_stream, topic_stream


def _window_averages(spark: SparkSession, a) -> None:
    window_average(valid_readings(read_path(spark, a.input, "readings")), a.size_ms).write.parquet(
        a.output
    )


def _window_counts(spark: SparkSession, a) -> None:
    window_count(valid_readings(read_path(spark, a.input, "readings")), a.size_ms).write.parquet(
        a.output
    )


def _conform(spark: SparkSession, a) -> None:
    run_conform_readings(spark, a.input, a.clean, a.quarantine)


def _coded_events(spark: SparkSession, a) -> None:
    run_coded_events_batch(spark, a.feed, a.output, a.quarantine)


def _revenue(spark: SparkSession, a) -> None:
    run_revenue_by_customer(spark, a.catalog, a.database, a.table, a.country).write.parquet(a.output)


def _merge_rules(spark: SparkSession, a) -> None:
    version = merge_rule_changes(spark, a.table, read_path(spark, a.changes, "jump_rules"))
    print(f"rules table {a.table} at version {version}")


def _upsert_thresholds(spark: SparkSession, a) -> None:
    version = upsert_thresholds(spark, a.table, read_path(spark, a.changes, "thresholds"))
    print(f"threshold table {a.table} at version {version}")


def _stream(spark: SparkSession, path: str, name: str, a):
    return table_stream(spark, path, name, a.max_files_per_trigger)


def _jump_stream(spark: SparkSession, a) -> None:
    df = jobs.sensor_jump_alerts_stream(_stream(spark, a.input, "readings", a), a.threshold, a.initial)
    jobs.run_to_files(df, a.output, a.checkpoint)


def _smoothing_stream(spark: SparkSession, a) -> None:
    jobs.run_to_files(jobs.smoothed_readings_stream(_stream(spark, a.input, "readings", a)), a.output, a.checkpoint)


def _danger_stream(spark: SparkSession, a) -> None:
    df = jobs.danger_alerts_stream(
        _stream(spark, a.readings, "readings", a), _stream(spark, a.thresholds, "thresholds", a)
    )
    jobs.run_to_files(df, a.output, a.checkpoint)


def _rule_stream(spark: SparkSession, a) -> None:
    df = jobs.rule_jump_alerts_stream(_stream(spark, a.readings, "readings", a), _stream(spark, a.rules, "jump_rules", a))
    jobs.run_to_files(df, a.output, a.checkpoint)


def _shard_counts_stream(spark: SparkSession, a) -> None:
    readings = _stream(spark, a.input, "readings", a)
    jobs.run_sensor_and_shard_counts(readings, a.output, a.checkpoint, a.threshold, a.shards)


def _rates_stream(spark: SparkSession, a) -> None:
    df = jobs.rates_as_of_stream(_stream(spark, a.orders, "customer_orders", a), _stream(spark, a.rates, "rates", a))
    jobs.run_to_files(df, a.output, a.checkpoint)


def _idle_stream(spark: SparkSession, a) -> None:
    jobs.run_to_files(jobs.idle_reports_stream(_stream(spark, a.input, "readings", a), a.ttl_ms), a.output, a.checkpoint)


def _shard_high_stream(spark: SparkSession, a) -> None:
    df = jobs.shard_high_counts_stream(_stream(spark, a.input, "readings", a), a.threshold, a.shards)
    jobs.run_to_files(df, a.output, a.checkpoint)


def _ingest_stream(spark: SparkSession, a) -> None:
    jobs.run_readings_ingest(_stream(spark, a.input, "readings", a), a.clean, a.quarantine, a.checkpoint)


def _window_stream(spark: SparkSession, a) -> None:
    windows = WindowStream(a.output, a.size_ms, a.delay_ms, a.tick_ms)
    jobs.run_window_stream(_stream(spark, a.input, "readings", a), windows, a.checkpoint)


def _alert_counts_stream(spark: SparkSession, a) -> None:
    readings, thresholds = _stream(spark, a.readings, "readings", a), _stream(spark, a.thresholds, "thresholds", a)
    jobs.run_danger_alert_counts(readings, thresholds, a.output, a.checkpoint, a.size_ms, a.delay_ms)


def _coded_stream(spark: SparkSession, a) -> None:
    jobs.run_coded_events(_stream(spark, a.input, "coded_lines", a), a.output, a.quarantine, a.checkpoint)


def _messages_stream(spark: SparkSession, a) -> None:
    if a.bootstrap_servers:
        records = topic_stream(spark, a.bootstrap_servers, a.topic)
    else:
        records = _stream(spark, a.input, "messages", a)
    jobs.run_to_files(jobs.message_table_stream(records), a.output, a.checkpoint)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tempest", description=__doc__.splitlines()[0])
    p.add_argument("--master", default=None, help="Spark master; the submitting environment's by default")
    sub = p.add_subparsers(dest="job", required=True)

    def job(name, fn, help_text, *args):
        s = sub.add_parser(name, help=help_text)
        for flag, kw in args:
            s.add_argument(flag, **kw)
        s.set_defaults(fn=fn)
        return s

    req = {"required": True}
    stream = ("--max-files-per-trigger", {"type": int, "default": None})
    job("window-averages", _window_averages, "Celsius means per sensor per tumbling window",
        ("--input", req), ("--output", req), ("--size-ms", {"type": int, "default": 1000}))
    job("window-counts", _window_counts, "Readings per sensor per tumbling window",
        ("--input", req), ("--output", req), ("--size-ms", {"type": int, "default": 30_000}))
    job("conform-readings", _conform, "Clean readings table and quarantine",
        ("--input", req), ("--clean", req), ("--quarantine", req))
    job("coded-events", _coded_events, "Parse a CODE|TIMESTAMP text feed into events and a quarantine",
        ("--feed", req), ("--output", req), ("--quarantine", req))
    job("revenue-by-customer", _revenue, "Revenue per customer of one country, read from a catalog table",
        ("--catalog", {"default": "spark_catalog"}), ("--database", req), ("--table", req),
        ("--country", {"default": "FRANCE"}), ("--output", req))
    job("merge-rules", _merge_rules, "Merge a batch of jump-rule changes into a stored rules table",
        ("--changes", req), ("--table", req))
    job("upsert-thresholds", _upsert_thresholds, "Upsert threshold rows into a stored current-threshold table",
        ("--changes", req), ("--table", req))
    job("jump-alerts-stream", _jump_stream, "Per-sensor jump alerts on a readings stream",
        ("--input", req), ("--output", req), ("--checkpoint", req), ("--threshold", {"type": float, "default": 5.0}),
        ("--initial", {"type": float, "default": 0.0}), stream)
    job("smoothing-stream", _smoothing_stream, "Per-sensor exponential smoothing on a readings stream",
        ("--input", req), ("--output", req), ("--checkpoint", req), stream)
    job("danger-alerts-stream", _danger_stream, "Readings above the threshold in force, from two streams",
        ("--readings", req), ("--thresholds", req), ("--output", req), ("--checkpoint", req), stream)
    job("rule-alerts-stream", _rule_stream, "Jump alerts against the rule in force, from two streams",
        ("--readings", req), ("--rules", req), ("--output", req), ("--checkpoint", req), stream)
    job("rates-as-of-stream", _rates_stream, "Orders with the rate version valid at their time, from two streams",
        ("--orders", req), ("--rates", req), ("--output", req), ("--checkpoint", req), stream)
    job("idle-sensors-stream", _idle_stream, "Reports of silent sensors on a readings stream",
        ("--input", req), ("--output", req), ("--checkpoint", req), ("--ttl-ms", {"type": int, "default": 1000}), stream)
    job("shard-counts-stream", _shard_counts_stream, "Running per-sensor and per-shard counts of high readings",
        ("--input", req), ("--output", req), ("--checkpoint", req), ("--threshold", {"type": float, "default": 20.0}),
        ("--shards", {"type": int, "default": 4}), stream)
    job("shard-high-counts-stream", _shard_high_stream, "Running per-shard counts of high readings",
        ("--input", req), ("--output", req), ("--checkpoint", req), ("--threshold", {"type": float, "default": 50.0}),
        ("--shards", {"type": int, "default": 8}), stream)
    job("readings-ingest-stream", _ingest_stream, "Clean table and quarantine from a readings stream",
        ("--input", req), ("--clean", req), ("--quarantine", req), ("--checkpoint", req), stream)
    window = (("--size-ms", {"type": int, "default": 30_000}), ("--delay-ms", {"type": int, "default": 5_000}), stream)
    job("window-counts-stream", _window_stream, "Window counts and Celsius totals, with early results every --tick-ms",
        ("--input", req), ("--output", req), ("--checkpoint", req), ("--tick-ms", {"type": int, "default": None}), *window)
    job("danger-alert-counts-stream", _alert_counts_stream, "Danger alerts per sensor and window, from two streams",
        ("--readings", req), ("--thresholds", req), ("--output", req), ("--checkpoint", req), *window)
    job("coded-events-stream", _coded_stream, "Coded events and quarantined lines from a (seq, line) stream",
        ("--input", req), ("--output", req), ("--quarantine", req), ("--checkpoint", req), stream)
    job("messages-stream", _messages_stream, "Decoded message table from a topic or from files of topic records",
        ("--input", {"default": None}), ("--bootstrap-servers", {"default": None}), ("--topic", {"default": None}),
        ("--output", req), ("--checkpoint", req), stream)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(args.master, f"tempest-{args.job}")
    args.fn(spark, args)


if __name__ == "__main__":
    main()
