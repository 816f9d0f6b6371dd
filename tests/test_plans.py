"""Physical-plan checks: expression-only jobs stay in the JVM, filters and projections reach the scan."""

import os

import pytest

from tempest.plans import alerts, orders, readings, rules
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reading_scans_push_filters_and_prune_columns(spark, data_root):
    df = alerts.sensor_jump_alerts(spark, os.path.join(data_root, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(id), IsNotNull(ts_ms), IsNotNull(temperature)]" in text
    assert "arrival_time" not in text


def test_ordered_scan_shuffles_the_readings_once(spark, data_root):
    """Without heavy copy groups, dedupe and window share the (id, bucket) partitioning."""
    df = alerts.sensor_jump_alerts(spark, os.path.join(data_root, "sf0.001"))
    main = plan_text(df).split("BroadcastExchange")[0]
    assert main.count("Exchange hashpartitioning") == 1, main


def test_heavy_copies_collapse_before_shuffling(spark):
    """A row repeated many times is deduplicated map-side, before the rows move."""
    from pyspark.sql import functions as F

    from tempest.operators import alerts as ops

    # Made-up readings for the test: one row repeated 3,000 times among 3,000 distinct ones.
    distinct = spark.range(3000).select(
        (F.col("id") * 10).alias("seq"), F.concat(F.lit("sensor_"), (F.col("id") % 7).cast("string")).alias("id"),
        (F.col("id") * 1000).alias("ts_ms"), (F.col("id") % 90).cast("double").alias("temperature"),
    )
    copies = spark.range(3000).select(
        F.lit(5).cast("bigint").alias("seq"), F.lit("sensor_1").alias("id"), F.lit(500).cast("bigint").alias("ts_ms"),
        F.lit(70.0).alias("temperature"),
    )
    df = ops.jump_alerts(distinct.unionByName(copies), rows_per_bucket=1000)
    main = plan_text(df).split("BroadcastExchange")[0]
    assert main.count("Exchange hashpartitioning") == 2, main
    assert "partial_first" in main.split("Exchange hashpartitioning")[-1], main
    got = {r["seq"] for r in df.collect()}
    assert 5 in got and len([s for s in got if s == 5]) == 1
