"""Alert jobs over the readings, thresholds and jump-rule tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.functions import celsius, epoch_window_start, utc_day
from tempest.operators import alerts as ops
from tempest.operators.ordered import (
    DEFAULT_ROWS_PER_BUCKET,
    column_stats,
    merge_stats,
    plan_buckets,
    prepare_scan,
    previous_row,
    boundary_rows,
)
from tempest.plans.sensor_windows import VALID_READINGS_CTE
from tempest.sources.readings import drop_redelivered, valid_readings
from tempest.sources.tables import read_table


def readings_and_stats(spark: SparkSession, base: str, *others: str) -> tuple[DataFrame, tuple[int, int, int] | None]:
    """Valid readings and the seq statistics of the readings (and ``others``) tables.

    The statistics come from the raw tables' seq columns, which costs a
    one-column scan instead of a pass over the filtered rows.
    """
    raw = read_table(spark, base, "readings")
    stats = merge_stats(column_stats(raw), *[column_stats(read_table(spark, base, t)) for t in others])
    return valid_readings(raw), stats


def sensor_jump_alerts(
    spark: SparkSession, base: str, threshold: float = 5.0, initial: float = 0.0,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Readings differing from the same sensor's previous reading by more than 5 °F; the first compares with 0.0."""
    readings, stats = readings_and_stats(spark, base)
    return ops.jump_alerts(readings, threshold, initial, "id", rows_per_bucket, stats).select("seq", "id", "temperature", "diff")


SENSOR_JUMP_ALERTS_SQL = f"""
WITH {VALID_READINGS_CTE},
s AS (SELECT seq, id, temperature,
             abs(temperature - coalesce(lag(temperature) OVER (PARTITION BY id ORDER BY seq), 0.0)) AS diff
      FROM valid)
SELECT seq, id, temperature, diff FROM s WHERE diff > 5.0
"""


def global_jump_alerts(
    spark: SparkSession, base: str, threshold: float = 5.0, initial: float = 0.0,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Readings differing by more than 5 °F from the previous reading of any sensor, in global arrival order."""
    readings, stats = readings_and_stats(spark, base)
    return ops.jump_alerts(readings, threshold, initial, None, rows_per_bucket, stats).select("seq", "id", "temperature", "diff")


GLOBAL_JUMP_ALERTS_SQL = f"""
WITH {VALID_READINGS_CTE},
s AS (SELECT seq, id, temperature,
             abs(temperature - coalesce(lag(temperature) OVER (ORDER BY seq), 0.0)) AS diff
      FROM valid)
SELECT seq, id, temperature, diff FROM s WHERE diff > 5.0
"""


def expiring_jump_alerts(
    spark: SparkSession, base: str, threshold: float = 1.5, ttl_ms: int = 1000,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Per-sensor jumps above 1.5 °F where a previous reading older than 1,000 ms is forgotten."""
    readings, stats = readings_and_stats(spark, base)
    return ops.expiring_jump_alerts(readings, threshold, ttl_ms, rows_per_bucket, stats).select("seq", "id", "temperature", "diff")


EXPIRING_JUMP_ALERTS_SQL = f"""
WITH {VALID_READINGS_CTE},
s AS (SELECT seq, id, ts_ms, temperature,
             lag(ts_ms) OVER (PARTITION BY id ORDER BY seq) AS pts,
             lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS pt
      FROM valid)
SELECT seq, id, temperature, abs(temperature - pt) AS diff FROM s
WHERE pt IS NOT NULL AND ts_ms - pts <= 1000 AND abs(temperature - pt) > 1.5
"""


def idle_sensors(
    spark: SparkSession, base: str, ttl_ms: int = 1000, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Each time a sensor falls silent for more than 1,000 ms, with the moment it counts as idle."""
    readings, stats = readings_and_stats(spark, base)
    return ops.idle_spells(readings, ttl_ms, rows_per_bucket, stats)


IDLE_SENSORS_SQL = f"""
WITH {VALID_READINGS_CTE},
s AS (SELECT seq, id, ts_ms, lead(ts_ms) OVER (PARTITION BY id ORDER BY seq) AS nts FROM valid)
SELECT id, seq AS last_seq, ts_ms AS last_ts_ms, ts_ms + 1000 AS idle_at_ms FROM s
WHERE nts IS NULL OR nts - ts_ms > 1000
"""

# DuckDB form of the sensor number: digits between the first and second '_'.
SENSOR_NO_SQL = (
    "CASE WHEN strpos(id, '_') > 0 AND regexp_full_match(split_part(id, '_', 2), '[0-9]+') "
    "THEN TRY_CAST(split_part(id, '_', 2) AS INTEGER) END"
)


def shard_high_counts(
    spark: SparkSession, base: str, threshold: float = 50.0, shards: int = 8,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """For each reading above 50 °F: its shard (sensor number mod 8) and the running count in that shard."""
    readings, stats = readings_and_stats(spark, base)
    return ops.shard_high_counts(readings, threshold, shards, rows_per_bucket, stats)


SHARD_HIGH_COUNTS_SQL = f"""
WITH {VALID_READINGS_CTE},
k AS (SELECT seq, temperature, {SENSOR_NO_SQL} AS sno FROM valid),
h AS (SELECT seq, CAST(((sno % 8) + 8) % 8 AS INTEGER) AS shard FROM k WHERE sno IS NOT NULL AND temperature > 50.0)
SELECT seq, shard, row_number() OVER (PARTITION BY shard ORDER BY seq) AS shard_cnt FROM h
"""


def sensor_shard_high_counts(
    spark: SparkSession, base: str, threshold: float = 20.0, shards: int = 4,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """For each reading above 20 °F: running counts of such readings for its sensor and its shard (mod 4)."""
    readings, stats = readings_and_stats(spark, base)
    return ops.sensor_and_shard_high_counts(readings, threshold, shards, rows_per_bucket, stats)


SENSOR_SHARD_HIGH_COUNTS_SQL = f"""
WITH {VALID_READINGS_CTE},
k AS (SELECT seq, id, temperature, {SENSOR_NO_SQL} AS sno FROM valid),
h AS (SELECT seq, id, ((sno % 4) + 4) % 4 AS shard FROM k WHERE sno IS NOT NULL AND temperature > 20.0)
SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS key_cnt,
       row_number() OVER (PARTITION BY shard ORDER BY seq) AS shard_cnt FROM h
"""


def _danger(spark: SparkSession, base: str, rows_per_bucket: int) -> DataFrame:
    readings, stats = readings_and_stats(spark, base, "thresholds")
    return ops.danger_alerts(readings, read_table(spark, base, "thresholds"), rows_per_bucket, stats)


def danger_alerts(spark: SparkSession, base: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Celsius readings strictly above the sensor's latest threshold at arrival, labelled 'danger'."""
    return _danger(spark, base, rows_per_bucket)


DANGER_ALERTS_CTE = f"""{VALID_READINGS_CTE},
thr AS (SELECT DISTINCT seq, id, threshold FROM thresholds WHERE threshold IS NOT NULL),
u AS (SELECT seq, id, ts_ms, temperature, 1 AS side, NULL::DOUBLE AS thr FROM valid
      UNION ALL SELECT seq, id, NULL, NULL, 0, threshold FROM thr),
s AS (SELECT *, last_value(thr IGNORE NULLS) OVER (PARTITION BY id ORDER BY seq, side
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS threshold FROM u),
danger AS (SELECT seq, id, ts_ms, (temperature - 32) * (5::DOUBLE / 9::DOUBLE) AS celsius, threshold,
                  'danger' AS label
           FROM s WHERE side = 1 AND threshold IS NOT NULL
                    AND (temperature - 32) * (5::DOUBLE / 9::DOUBLE) > threshold)"""

DANGER_ALERTS_SQL = f"""
WITH {DANGER_ALERTS_CTE}
SELECT seq, id, ts_ms, celsius, threshold, label FROM danger
"""


def danger_alert_counts(
    spark: SparkSession, base: str, size_ms: int = 30_000, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Danger alerts per sensor per 30-second event-time window, with the largest excess over the threshold."""
    alerts = _danger(spark, base, rows_per_bucket)
    return alerts.groupBy("id", epoch_window_start("ts_ms", size_ms).alias("start_ms")).agg(
        F.count(F.lit(1)).alias("alerts"), F.max(F.col("celsius") - F.col("threshold")).alias("max_excess")
    )


DANGER_ALERT_COUNTS_SQL = f"""
WITH {DANGER_ALERTS_CTE}
SELECT id, ts_ms - (((ts_ms % 30000) + 30000) % 30000) AS start_ms, count(*) AS alerts,
       max(celsius - threshold) AS max_excess
FROM danger GROUP BY 1, 2
"""


def _rule_alerts(spark: SparkSession, base: str, rows_per_bucket: int) -> DataFrame:
    readings, stats = readings_and_stats(spark, base, "jump_rules")
    return ops.rule_jump_alerts(readings, read_table(spark, base, "jump_rules"), rows_per_bucket, stats)


def rule_jump_alerts(spark: SparkSession, base: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per-sensor jumps above the rule in force at each reading, from the jump-rule change log."""
    return _rule_alerts(spark, base, rows_per_bucket).select("seq", "id", "temperature", "diff", "rule")


RULE_JUMP_ALERTS_CTE = f"""{VALID_READINGS_CTE},
rules AS (SELECT DISTINCT seq, id, threshold FROM jump_rules WHERE threshold IS NOT NULL),
ru AS (SELECT seq, id, ts_ms, temperature, 1 AS side, NULL::DOUBLE AS r FROM valid
       UNION ALL SELECT seq, id, NULL, NULL, 0, threshold FROM rules),
rs AS (SELECT *, last_value(r IGNORE NULLS) OVER (PARTITION BY id ORDER BY seq, side
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rule FROM ru),
rd AS (SELECT seq, id, ts_ms, temperature, rule, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS p
       FROM rs WHERE side = 1),
rule_alerts AS (SELECT seq, id, ts_ms, temperature, abs(temperature - p) AS diff, rule FROM rd
                WHERE rule IS NOT NULL AND rule <> 0.0 AND p IS NOT NULL AND abs(temperature - p) > rule)"""

RULE_JUMP_ALERTS_SQL = f"""
WITH {RULE_JUMP_ALERTS_CTE}
SELECT seq, id, temperature, diff, rule FROM rule_alerts
"""


def _day(ts_ms: str = "ts_ms"):
    return utc_day(ts_ms)


def sensor_daily_health(
    spark: SparkSession, base: str, jump: float = 5.0, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Per sensor and UTC day: reading count, Celsius mean, minimum and maximum, and jumps above 5 °F.

    Jumps compare with the sensor's previous reading across day boundaries; a
    first reading never counts.
    """
    readings, stats = readings_and_stats(spark, base)
    df = readings.select("seq", "id", "ts_ms", "temperature")
    buckets = plan_buckets(df, "seq", rows_per_bucket, "id", stats)
    raw = boundary_rows(df, buckets)
    df = prepare_scan(df, ["id"], buckets)
    df = previous_row(df, ["id"], "seq", ["temperature"], "prev", raw=raw)
    is_jump = F.col("prev").isNotNull() & (F.abs(F.col("temperature") - F.col("prev.temperature")) > F.lit(jump))
    c = celsius("temperature")
    return df.groupBy("id", _day().alias("day")).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.avg(c).alias("avg_celsius"),
        F.min(c).alias("min_celsius"),
        F.max(c).alias("max_celsius"),
        F.count(F.when(is_jump, F.lit(1))).alias("jumps"),
    )


SENSOR_DAILY_HEALTH_SQL = f"""
WITH {VALID_READINGS_CTE},
s AS (SELECT id, ts_ms, temperature, (temperature - 32) * (5::DOUBLE / 9::DOUBLE) AS c,
             lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS p FROM valid)
SELECT id, CAST(epoch_ms(ts_ms) AS DATE) AS day, count(*) AS cnt, avg(c) AS avg_celsius,
       min(c) AS min_celsius, max(c) AS max_celsius,
       count(*) FILTER (WHERE p IS NOT NULL AND abs(temperature - p) > 5.0) AS jumps
FROM s GROUP BY 1, 2
"""


def alerts_daily_summary(spark: SparkSession, base: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per sensor and UTC day: counts of danger alerts, per-sensor jump alerts and rule-driven jump alerts."""
    readings, stats = readings_and_stats(spark, base, "thresholds", "jump_rules")
    danger = ops.danger_alerts(readings, read_table(spark, base, "thresholds"), rows_per_bucket, stats)
    jumps = ops.jump_alerts(readings, 5.0, 0.0, "id", rows_per_bucket, stats)
    rules = ops.rule_jump_alerts(readings, read_table(spark, base, "jump_rules"), rows_per_bucket, stats)
    tagged = (
        danger.select("id", "ts_ms", F.lit("danger").alias("kind"))
        .unionByName(jumps.select("id", "ts_ms", F.lit("jumps").alias("kind")))
        .unionByName(rules.select("id", "ts_ms", F.lit("rule_jumps").alias("kind")))
    )
    return tagged.groupBy("id", _day().alias("day")).agg(
        *[F.count(F.when(F.col("kind") == k, F.lit(1))).alias(k) for k in ("danger", "jumps", "rule_jumps")]
    )


ALERTS_DAILY_SUMMARY_SQL = f"""
WITH {DANGER_ALERTS_CTE},
{RULE_JUMP_ALERTS_CTE.replace(VALID_READINGS_CTE + ",", "", 1)},
j AS (SELECT id, ts_ms, abs(temperature - coalesce(lag(temperature) OVER (PARTITION BY id ORDER BY seq), 0.0)) AS diff
      FROM valid),
tagged AS (SELECT id, ts_ms, 'danger' AS kind FROM danger
           UNION ALL SELECT id, ts_ms, 'jumps' FROM j WHERE diff > 5.0
           UNION ALL SELECT id, ts_ms, 'rule_jumps' FROM rule_alerts)
SELECT id, CAST(epoch_ms(ts_ms) AS DATE) AS day,
       count(*) FILTER (WHERE kind = 'danger') AS danger,
       count(*) FILTER (WHERE kind = 'jumps') AS jumps,
       count(*) FILTER (WHERE kind = 'rule_jumps') AS rule_jumps
FROM tagged GROUP BY 1, 2
"""


def late_row_drop(
    spark: SparkSession, base: str, size_ms: int = 30_000, delay_ms: int = 5_000,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Readings a 30-second window count with a 5-second watermark drops as late, in arrival order."""
    readings, stats = readings_and_stats(spark, base)
    return ops.late_rows(readings, size_ms, delay_ms, rows_per_bucket, stats)


LATE_ROWS_CTE = f"""{VALID_READINGS_CTE},
m AS (SELECT seq, id, ts_ms, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
      FROM valid),
late AS (SELECT seq, id, ts_ms, ts_ms - (((ts_ms % 30000) + 30000) % 30000) AS start_ms, mx - 5000 AS watermark_ms
         FROM m WHERE mx IS NOT NULL AND ts_ms - (((ts_ms % 30000) + 30000) % 30000) + 30000 <= mx - 5000)"""

LATE_ROW_DROP_SQL = f"""
WITH {LATE_ROWS_CTE}
SELECT seq, id, ts_ms, start_ms, watermark_ms FROM late
"""


def late_rows_by_sensor(
    spark: SparkSession, base: str, size_ms: int = 30_000, delay_ms: int = 5_000,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Per sensor: readings dropped as late by a 30-second window count with a 5-second watermark, and worst lag."""
    readings, stats = readings_and_stats(spark, base)
    late = ops.late_rows(readings, size_ms, delay_ms, rows_per_bucket, stats).groupBy("id").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max(F.col("watermark_ms") + F.lit(delay_ms) - F.col("ts_ms")).alias("max_lag_ms"),
    )
    totals = drop_redelivered(readings.select("seq", "id")).groupBy("id").agg(F.count(F.lit(1)).alias("total_rows"))
    return late.join(totals, "id").select("id", "late_rows", "total_rows", "max_lag_ms")


LATE_ROWS_BY_SENSOR_SQL = f"""
WITH {LATE_ROWS_CTE},
t AS (SELECT id, count(*) AS total_rows FROM valid GROUP BY id)
SELECT l.id, count(*) AS late_rows, any_value(t.total_rows) AS total_rows, max(l.watermark_ms + 5000 - l.ts_ms) AS max_lag_ms
FROM late l JOIN t ON l.id = t.id GROUP BY l.id
"""
