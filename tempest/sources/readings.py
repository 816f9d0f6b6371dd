"""Conforming raw sensor readings: validity, quarantine, redelivery and event time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_valid_reading() -> Column:
    """A usable reading has an id, an event time and a real temperature.

    NaN is excluded explicitly: Spark orders NaN above every number, so it would
    pass every strict 'above threshold' test.
    """
    return (
        F.col("id").isNotNull()
        & F.col("ts_ms").isNotNull()
        & F.col("temperature").isNotNull()
        & ~F.isnan("temperature")
    )


def invalid_reason() -> Column:
    """Name of the first failed check, in the order id, ts_ms, temperature; null when valid."""
    return (
        F.when(F.col("id").isNull(), F.lit("null_id"))
        .when(F.col("ts_ms").isNull(), F.lit("null_ts_ms"))
        .when(F.col("temperature").isNull(), F.lit("null_temperature"))
        .when(F.isnan("temperature"), F.lit("nan_temperature"))
    )


def valid_readings(raw: DataFrame) -> DataFrame:
    """Rows passing :func:`is_valid_reading`. The null tests reach the Parquet scan as pushed filters."""
    return raw.filter(is_valid_reading())


def drop_redelivered(df: DataFrame, partition_keys: list[str] | None = None, order: str = "seq") -> DataFrame:
    """Keep one row per ``order`` value. Redelivered rows are exact copies, so any copy will do.

    The deduplication is an aggregate, so Spark collapses copies inside each
    input task before the shuffle: even if one row's copies were a large
    share of the table, only one copy per task crosses the network.
    ``partition_keys`` (columns the caller groups by next) join the grouping
    keys; copies share them, so the result is the same.
    """
    return df.dropDuplicates([*(partition_keys or []), order])


def with_event_time(df: DataFrame, ts_col: str = "ts_ms", name: str = "event_time") -> DataFrame:
    """Add the epoch-millisecond time as a timestamp (UTC, millisecond precision)."""
    return df.withColumn(name, F.timestamp_millis(F.col(ts_col)))


def conform_readings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw readings into a clean table and a quarantine.

    Clean: one row per distinct seq among valid rows, values unchanged, plus
    ``event_time``. Quarantine: every invalid row with ``reason``.
    """
    clean = with_event_time(drop_redelivered(valid_readings(raw)))
    quarantine = raw.withColumn("reason", invalid_reason()).filter(F.col("reason").isNotNull())
    return clean, quarantine
