"""Exponentially smoothed readings per sensor in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tempest.operators.ordered import DEFAULT_ROWS_PER_BUCKET, column_stats
from tempest.operators.smoothing import last_smoothed, smooth
from tempest.plans.sensor_windows import VALID_READINGS_CTE
from tempest.sources.readings import valid_readings
from tempest.sources.tables import read_table


def smoothed_readings(spark: SparkSession, base: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per-sensor smoothing (alpha 0.5) of Celsius readings and their timestamps, one output per reading."""
    raw = read_table(spark, base, "readings")
    return smooth(valid_readings(raw), rows_per_bucket, seq_stats=column_stats(raw))


def smoothed_last_value(spark: SparkSession, base: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Latest smoothed Celsius value and timestamp per sensor."""
    return last_smoothed(smoothed_readings(spark, base, rows_per_bucket))


# The recurrence written out as a recursive statement, one step per reading of a sensor.
SMOOTHED_CTE = f"""{VALID_READINGS_CTE},
o AS (SELECT seq, id, ts_ms, (temperature - 32) * (5::DOUBLE / 9::DOUBLE) AS c,
             row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM valid),
smoothed AS (
  SELECT seq, id, rn, ts_ms, c AS celsius FROM o WHERE rn = 1
  UNION ALL
  SELECT o.seq, o.id, o.rn,
         CASE WHEN s.ts_ms + o.ts_ms >= 0 THEN (s.ts_ms + o.ts_ms) // 2 ELSE -((-(s.ts_ms + o.ts_ms)) // 2) END,
         (s.celsius + o.c) / 2
  FROM smoothed s JOIN o ON o.id = s.id AND o.rn = s.rn + 1)"""

SMOOTHED_READINGS_SQL = f"""
WITH RECURSIVE {SMOOTHED_CTE}
SELECT seq, id, ts_ms, celsius FROM smoothed
"""

SMOOTHED_LAST_VALUE_SQL = f"""
WITH RECURSIVE {SMOOTHED_CTE}
SELECT id, arg_max(ts_ms, rn) AS ts_ms, arg_max(celsius, rn) AS celsius FROM smoothed GROUP BY id
"""
