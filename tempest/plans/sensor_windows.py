"""Windowed summaries of sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tempest.operators.windows import (
    approx_distinct_per_window,
    approx_quantiles_per_window,
    window_average,
    window_cogroup,
    window_count,
)
from tempest.operators import windows as window_ops
from tempest.sources.readings import valid_readings
from tempest.sources.tables import read_table

# Valid readings, one row per seq, shared by the statements below.
VALID_READINGS_CTE = """
valid AS (
  SELECT DISTINCT seq, id, ts_ms, temperature, arrival_time FROM readings
  WHERE id IS NOT NULL AND ts_ms IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
)"""


def sensor_window_averages(spark: SparkSession, base: str, size_ms: int = 1000) -> DataFrame:
    """Mean Celsius temperature per sensor per tumbling event-time window, stamped with the window end."""
    return window_average(valid_readings(read_table(spark, base, "readings")), size_ms)


SENSOR_WINDOW_AVERAGES_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT id, ts_ms - (((ts_ms % 1000) + 1000) % 1000) + 1000 AS end_ms,
       avg((temperature - 32) * (5::DOUBLE / 9::DOUBLE)) AS avg_celsius, count(*) AS cnt
FROM valid GROUP BY 1, 2
"""


def window_counts(spark: SparkSession, base: str, size_ms: int = 30_000) -> DataFrame:
    """Readings per sensor per epoch-aligned tumbling event-time window, with start and end."""
    return window_count(valid_readings(read_table(spark, base, "readings")), size_ms)


WINDOW_COUNTS_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT id, ts_ms - (((ts_ms % 30000) + 30000) % 30000) AS start_ms,
       ts_ms - (((ts_ms % 30000) + 30000) % 30000) + 30000 AS end_ms, count(*) AS cnt
FROM valid GROUP BY 1, 2, 3
"""


def early_window_counts(
    spark: SparkSession, base: str, size_ms: int = 30_000, step_ms: int = 1_000
) -> DataFrame:
    """Early results for 30-second window counts: each sensor's cumulative count at every whole second."""
    return window_ops.early_window_counts(valid_readings(read_table(spark, base, "readings")), size_ms, step_ms)


EARLY_WINDOW_COUNTS_SQL = f"""
WITH {VALID_READINGS_CTE},
w AS (SELECT id, ts_ms - (((ts_ms % 30000) + 30000) % 30000) AS start_ms, ts_ms FROM valid),
f AS (SELECT id, start_ms, min(ts_ms - (((ts_ms % 1000) + 1000) % 1000)) + 1000 AS first_end FROM w GROUP BY 1, 2),
e AS (SELECT id, start_ms, unnest(range(first_end, start_ms + 30000 + 1, 1000)) AS eval_ms FROM f)
SELECT e.id, e.start_ms, e.start_ms + 30000 AS end_ms, e.eval_ms,
       (SELECT count(*) FROM w WHERE w.id = e.id AND w.start_ms = e.start_ms AND w.ts_ms < e.eval_ms) AS cnt
FROM e
"""


def reading_bundles(spark: SparkSession, base: str, size_ms: int = 5_000) -> DataFrame:
    """Each sensor's Celsius readings per 5-second processing-time window, labelled with its sensor number."""
    return window_ops.reading_bundles(valid_readings(read_table(spark, base, "readings")), size_ms)


READING_BUNDLES_SQL = f"""
WITH {VALID_READINGS_CTE},
b AS (SELECT id, make_timestamp(epoch_us(arrival_time) - (((epoch_us(arrival_time) % 5000000) + 5000000) % 5000000)) AS window_start,
             seq, ts_ms, (temperature - 32) * (5::DOUBLE / 9::DOUBLE) AS celsius FROM valid)
SELECT id,
       CASE WHEN strpos(id, '_') > 0 AND regexp_full_match(split_part(id, '_', 2), '[0-9]+')
            THEN TRY_CAST(split_part(id, '_', 2) AS INTEGER) END AS sensor_no,
       window_start, window_start + INTERVAL 5 SECOND AS window_end,
       list({{'seq': seq, 'ts_ms': ts_ms, 'celsius': celsius}} ORDER BY seq) AS readings
FROM b GROUP BY id, window_start
"""


def reading_threshold_cogroup(spark: SparkSession, base: str, size_ms: int = 3_600_000) -> DataFrame:
    """Per sensor and one-hour event-time window: its reading seqs and threshold-update seqs together."""
    return window_cogroup(
        valid_readings(read_table(spark, base, "readings")), read_table(spark, base, "thresholds"), size_ms
    )


READING_THRESHOLD_COGROUP_SQL = f"""
WITH {VALID_READINGS_CTE},
u AS (SELECT id, seq, ts_ms, 0 AS side FROM valid UNION ALL SELECT id, seq, ts_ms, 1 FROM thresholds)
SELECT id, ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000) AS window_start_ms,
       coalesce(list(DISTINCT seq ORDER BY seq) FILTER (WHERE side = 0), []) AS reading_seqs,
       coalesce(list(DISTINCT seq ORDER BY seq) FILTER (WHERE side = 1), []) AS threshold_seqs
FROM u GROUP BY 1, 2
"""


def approx_active_sensors(spark: SparkSession, base: str, size_ms: int = 3_600_000) -> DataFrame:
    """Estimated number of distinct reporting sensors and exact reading count per one-hour window."""
    return approx_distinct_per_window(valid_readings(read_table(spark, base, "readings")), size_ms)


def approx_temperature_quantiles(spark: SparkSession, base: str, size_ms: int = 3_600_000) -> DataFrame:
    """Approximate median and 95th percentile of Celsius temperature per sensor per UTC hour."""
    return approx_quantiles_per_window(valid_readings(read_table(spark, base, "readings")), size_ms)


# Exact counterparts of the two estimates, used to check their error bounds.
EXACT_ACTIVE_SENSORS_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000) AS window_start_ms, count(DISTINCT id) AS sensors,
       count(*) AS readings
FROM valid GROUP BY 1
"""

EXACT_TEMPERATURE_RANKS_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT id, ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000) AS hour_start_ms,
       list((temperature - 32) * (5::DOUBLE / 9::DOUBLE) ORDER BY (temperature - 32) * (5::DOUBLE / 9::DOUBLE)) AS vals
FROM valid GROUP BY 1, 2
"""
