"""Runs of neighbouring rows of one key: sessions of activity, and versions of a record that changes.

Both look at the row before, also across the ranges that a key with many rows
is split into, so the rows of one user or customer are never all in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.operators.ordered import (
    DEFAULT_ROWS_PER_BUCKET,
    boundary_rows,
    last_value_so_far,
    next_row,
    plan_buckets,
    prepare_scan,
    previous_row,
    running_count,
    with_bucket,
)
from tempest.session import scratch_path


def user_sessions(messages: DataFrame, gap_ms: int = 30 * 60_000, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Sessions of decoded messages (user, rowtime, message): a longer gap than ``gap_ms`` starts a new one.

    Records equal in all three are one message sent again. Output: user,
    session_start, session_end, messages, and resent, the records beyond the
    first of each message.
    """
    known = messages.filter(F.col("user").isNotNull() & F.col("rowtime").isNotNull())
    sent = known.groupBy("user", F.unix_micros("rowtime").alias("at"), "message").agg(F.count(F.lit(1)).alias("records"))
    moments = sent.groupBy("user", "at").agg(F.count(F.lit(1)).alias("messages"), F.sum("records").alias("records"))
    # Planning and scans read these rows several times; stored, the messages are decoded once.
    stored = scratch_path(messages.sparkSession, "sessions")
    moments.write.parquet(stored)
    moments = messages.sparkSession.read.parquet(stored)
    buckets = plan_buckets(moments, "at", rows_per_bucket, "user")
    df = prepare_scan(moments, ["user"], buckets, "at")
    df = previous_row(df, ["user"], "at", ["at"], "prev", raw=boundary_rows(moments, buckets))
    goes_on = F.coalesce(F.col("at") - F.col("prev.at") <= gap_ms * 1000, F.lit(False))
    df = df.withColumn("opening", F.when(~goes_on, F.col("at")))
    df = last_value_so_far(df, ["user"], "at", "opening", "start", raw=boundary_rows(df, buckets))
    return df.groupBy("user", "start").agg(
        F.max("at").alias("end"), F.sum("messages").alias("messages"), F.sum("records").alias("records")
    ).select(
        "user", F.timestamp_micros("start").alias("session_start"), F.timestamp_micros("end").alias("session_end"),
        "messages", (F.col("records") - F.col("messages")).alias("resent"),
    )


def customer_versions(orders: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The names and countries that each customer's orders show over time, one row for each change.

    Outer spaces, and case in a country, make no difference. A null tells
    nothing new: the last known value goes on. Output: c_id, version (from 1),
    name, country, valid_from, valid_to (null for the current one), orders.
    """
    order = ["at", "order_id"]
    df = orders.select(
        "c_id", "order_id", F.unix_micros("order_time").alias("at"),
        F.trim("c_name").alias("own_name"), F.upper(F.trim("c_country")).alias("own_country"),
    )
    buckets = plan_buckets(df, "at", rows_per_bucket, "c_id")
    raw = boundary_rows(df, buckets)
    df = prepare_scan(df, ["c_id"], buckets, order)
    for name in ("name", "country"):
        df = last_value_so_far(df, ["c_id"], order, f"own_{name}", name, raw=raw)
    df = previous_row(df, ["c_id"], order, ["name", "country"], "prev", raw=boundary_rows(df, buckets))
    same = F.col("name").eqNullSafe(F.col("prev.name")) & F.col("country").eqNullSafe(F.col("prev.country"))
    # The first order of a version stands for it.
    df = df.withColumn("opening", F.when(F.col("prev").isNull() | ~same, F.struct(*order)))
    df = last_value_so_far(df, ["c_id"], order, "opening", "first", raw=boundary_rows(df, buckets))
    versions = df.groupBy("c_id", "first.at", "first.order_id").agg(
        F.min("name").alias("name"), F.min("country").alias("country"), F.count(F.lit(1)).alias("orders")
    )
    versions = with_bucket(versions, buckets)
    versions = running_count(versions, ["c_id"], order, "version", raw=boundary_rows(versions, buckets))
    versions = next_row(versions, ["c_id"], order, ["at"], "next", raw=boundary_rows(versions, buckets))
    return versions.select(
        "c_id", "version", "name", "country", F.timestamp_micros("at").alias("valid_from"),
        F.timestamp_micros("next.at").alias("valid_to"), "orders",
    )
