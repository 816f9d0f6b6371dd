"""Folding change logs into current-value tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempest.session import read_if_there, write_once

RULES_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("seq", T.LongType()),
])


def latest_per_key(changes: DataFrame, key: str = "id", value: str = "threshold", order: str = "seq") -> DataFrame:
    """The last non-null ``value`` per key in ``order``: key, value, order.

    ``max_by`` is computed partially before the shuffle, so a key with many
    changes costs one small partial record per task.
    """
    rec = F.max_by(F.struct(F.col(value).alias("v"), F.col(order).alias("o")), F.col(order))
    return (
        changes.filter(F.col(value).isNotNull())
        .groupBy(key)
        .agg(rec.alias("_r"))
        .select(key, F.col("_r.v").alias(value), F.col("_r.o").alias(order))
    )


def active_rules(changes: DataFrame) -> DataFrame:
    """Current rules from a rule change log: non-zero values upsert, 0.0 deletes.

    One row per id whose last non-null change is not 0.0 (negative values are
    rules too): id, threshold, seq.
    """
    return latest_per_key(changes).filter(F.col("threshold") != F.lit(0.0))


def read_rules_table(spark, table_path: str) -> DataFrame:
    """The current contents of a stored table written by :func:`merge_changes`."""
    log = read_if_there(spark, f"{table_path}/_log")
    row = None if log is None else log.agg(F.max("version").alias("v")).first()
    if row is None or row["v"] is None:
        return spark.createDataFrame([], RULES_SCHEMA)
    return spark.read.parquet(f"{table_path}/snapshot_{int(row['v']):08d}")


def merge_changes(
    spark, table_path: str, changes: DataFrame, value: str = "threshold", delete_value: float | None = 0.0
) -> int:
    """Merge one batch of keyed changes into the stored table at ``table_path``; return its version.

    Batches arrive in seq order. Non-null values upsert the id's row; when
    ``delete_value`` is set, that value deletes the id instead (a delete of an
    unknown id changes nothing). The table keeps a log of versions with the
    largest seq merged so far; changes at or below it were applied already, so
    merging a batch again changes nothing. Each merge writes a new snapshot
    folder and then appends one row to the log, so a failed merge leaves the
    previous version in place.
    """
    log = read_if_there(spark, f"{table_path}/_log")
    state = None if log is None else log.orderBy(F.col("version").desc()).first()
    version = 0 if state is None else int(state["version"])
    high = None if state is None else state["high_seq"]
    fresh = changes.filter(F.col(value).isNotNull()).select("id", F.col(value).alias("threshold"), "seq")
    if high is not None:
        fresh = fresh.filter(F.col("seq") > F.lit(high))
    top = fresh.agg(F.max("seq").alias("m")).first()["m"]
    if top is None:
        return version
    current = read_rules_table(spark, table_path) if version else None
    merged = fresh if current is None else current.select("id", "threshold", "seq").unionByName(fresh)
    folded = latest_per_key(merged)
    if delete_value is not None:
        folded = folded.filter(F.col("threshold") != F.lit(delete_value))
    new_version = version + 1
    write_once(folded, f"{table_path}/snapshot_{new_version:08d}")
    spark.createDataFrame(
        [(new_version, int(top) if high is None else max(int(top), int(high)))], "version int, high_seq bigint"
    ).coalesce(1).write.mode("append").parquet(f"{table_path}/_log")
    return new_version


def merge_rule_changes(spark, table_path: str, changes: DataFrame) -> int:
    """Merge jump-rule changes: non-zero values upsert, 0.0 deletes (see :func:`merge_changes`)."""
    return merge_changes(spark, table_path, changes, "threshold", 0.0)


def upsert_thresholds(spark, table_path: str, changes: DataFrame) -> int:
    """Merge threshold rows into a current-threshold table keyed by id; the largest seq wins."""
    return merge_changes(spark, table_path, changes, "threshold", None)
