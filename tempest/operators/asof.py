"""As-of joins: attach to each fact the version of its key valid at the fact's time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempest.functions import utc_timestamp
from tempest.operators.ordered import (
    BUCKET,
    DEFAULT_ROWS_PER_BUCKET,
    bucketed,
    last_value_so_far,
    plan_buckets,
    boundary_rows,
)

# Versions tables up to this many rows are broadcast to every task.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def asof_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    fact_time: str,
    version_time: str,
    version_order: str,
    version_cols: Sequence[str],
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Inner as-of join: each fact gets the version of the same ``key`` with the largest
    ``version_time`` at or before ``fact_time``, ties broken by the larger ``version_order``.

    Facts without such a version are dropped. The facts' columns are kept and
    ``version_cols`` of the chosen version are added.

    A versions table whose row count is at most ``max_broadcast_rows`` is turned
    into validity ranges [version_time, next version_time) and broadcast, so the
    facts are never shuffled. Larger versions tables are interleaved with the
    facts by time and resolved with the bucketed as-of scan, which splits each
    key into time ranges so that a key with many facts is not one task.
    """
    cols = list(dict.fromkeys([version_time, version_order, *version_cols]))
    if versions.count() <= max_broadcast_rows:
        order = Window.partitionBy(key).orderBy(F.col(version_time), F.col(version_order))
        ranges = versions.select(key, *cols).withColumn("_valid_to", F.lead(version_time).over(order))
        v = ranges.select(F.col(key).alias("_vkey"), *cols, "_valid_to")
        cond = (
            (F.col(key) == F.col("_vkey"))
            & (F.col(version_time) <= F.col(fact_time))
            & (F.col("_valid_to").isNull() | (F.col(fact_time) < F.col("_valid_to")))
        )
        return facts.join(F.broadcast(v), cond, "inner").drop("_vkey", "_valid_to")

    fact_cols = facts.columns
    f = facts.select(
        *fact_cols,
        F.unix_micros(F.col(fact_time)).alias("_t"),
        F.lit(1).alias("_side"),
        F.lit(None).cast("long").alias("_vo"),
        F.lit(None).cast(_struct_type(versions, cols)).alias("_v"),
    )
    v = versions.select(
        *[F.lit(None).cast(facts.schema[c].dataType).alias(c) for c in fact_cols if c != key],
        F.col(key),
        F.unix_micros(F.col(version_time)).alias("_t"),
        F.lit(0).alias("_side"),
        F.col(version_order).cast("long").alias("_vo"),
        F.struct(*[F.col(c) for c in cols]).alias("_v"),
    )
    u = f.unionByName(v)
    buckets = plan_buckets(u, "_t", rows_per_bucket, key)
    df = bucketed(u, [key], buckets)
    df = last_value_so_far(df, [key], ["_t", "_side", "_vo"], "_v", "_asof", raw=boundary_rows(u, buckets))
    return df.filter((F.col("_side") == 1) & F.col("_asof").isNotNull()).select(
        *fact_cols, *[F.col(f"_asof.{c}").alias(c) for c in cols]
    ).drop(BUCKET)


def _struct_type(df: DataFrame, cols: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, df.schema[c].dataType) for c in cols])


def snapshot(versions: DataFrame, key: str, version_time: str, version_order: str, at=None) -> DataFrame:
    """Per key, the version valid at time ``at`` (all versions when ``at`` is None).

    ``at`` is a timestamp, or zone-less text read as UTC.

    The valid version is the one with the largest ``version_time`` at or before
    ``at``, ties broken by the larger ``version_order``. Keys whose first version
    is later give no row.
    """
    if isinstance(at, str):
        at = utc_timestamp(F.lit(at))
    v = versions if at is None else versions.filter(F.col(version_time) <= F.lit(at))
    others = [c for c in v.columns if c != key]
    pick = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(F.col(version_time), F.col(version_order)))
    return v.groupBy(key).agg(pick.alias("_r")).select(key, *[F.col(f"_r.{c}").alias(c) for c in others])
