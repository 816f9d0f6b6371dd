"""Reports on alarms and their settings over a data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tempest.operators import monitoring as ops
from tempest.operators.ordered import DEFAULT_ROWS_PER_BUCKET
from tempest.plans.alerts import readings_and_stats
from tempest.plans.sensor_windows import VALID_READINGS_CTE
from tempest.session import scratch_path
from tempest.sources.readings import valid_readings
from tempest.sources.tables import read_table

# Degrees Fahrenheit.
CANDIDATE_RULES = (0.5, 0.9, 1.2, 1.5, 5.0)
CANDIDATE_DELAYS_MS = (1_000, 5_000, 10_000, 60_000)


def danger_incidents(spark: SparkSession, base: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each sensor's unbroken runs of readings above its threshold, so that one overheating is one row."""
    readings, stats = readings_and_stats(spark, base, "thresholds")
    return ops.danger_incidents(readings, read_table(spark, base, "thresholds"), rows_per_bucket, stats)


DANGER_INCIDENTS_SQL = f"""
WITH {VALID_READINGS_CTE},
t AS (SELECT DISTINCT seq, id, threshold FROM thresholds WHERE threshold IS NOT NULL),
r AS (SELECT v.*, (v.temperature - 32) * (5::DOUBLE / 9::DOUBLE) AS celsius, t.threshold
      FROM valid v ASOF LEFT JOIN t ON v.id = t.id AND v.seq >= t.seq),
f AS (SELECT *, coalesce(celsius > threshold, false) AS danger, max(seq) OVER (PARTITION BY id) AS final_seq FROM r),
g AS (SELECT *, count(*) FILTER (WHERE NOT danger) OVER (PARTITION BY id ORDER BY seq) AS run FROM f)
SELECT id, min(seq) AS first_seq, max(seq) AS last_seq, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms,
       count(*) AS readings, max(celsius) AS peak_celsius, max(seq) = max(final_seq) AS ongoing
FROM g WHERE danger GROUP BY id, run
"""


def jump_rule_backtest(
    spark: SparkSession, base: str, candidates: Sequence[float] = CANDIDATE_RULES, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """The alerts that each candidate jump rule would have raised per sensor, to choose a rule by."""
    readings, stats = readings_and_stats(spark, base)
    return ops.jump_rule_backtest(readings, candidates, rows_per_bucket, stats)


JUMP_RULE_BACKTEST_SQL = f"""
WITH {VALID_READINGS_CTE},
j AS (SELECT id, abs(temperature - lag(temperature) OVER (PARTITION BY id ORDER BY seq)) AS jump FROM valid),
c AS (SELECT unnest({list(CANDIDATE_RULES)}::DOUBLE[]) AS rule)
SELECT id, rule, count(*) FILTER (WHERE jump > rule AND NOT isnan(jump)) AS alerts FROM j, c GROUP BY 1, 2
"""


def monitoring_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Sensors that lack a threshold or a jump rule, and settings for sensors that never report."""
    readings = valid_readings(read_table(spark, base, "readings"))
    return ops.monitoring_coverage(readings, read_table(spark, base, "thresholds"), read_table(spark, base, "jump_rules"))


MONITORING_COVERAGE_SQL = f"""
WITH {VALID_READINGS_CTE},
r AS (SELECT id, count(*) AS readings, max(ts_ms) AS last_ts_ms FROM valid GROUP BY id),
t AS (SELECT id, arg_max(threshold, seq) AS threshold FROM thresholds WHERE threshold IS NOT NULL GROUP BY id),
j AS (SELECT id, arg_max(threshold, seq) AS rule FROM jump_rules WHERE threshold IS NOT NULL GROUP BY id
      HAVING arg_max(threshold, seq) <> 0.0)
SELECT id, coalesce(readings, 0) AS readings, last_ts_ms, threshold, rule
FROM r FULL JOIN t USING (id) FULL JOIN j USING (id)
"""


def sensor_glitches(
    spark: SparkSession, base: str, path: str | None = None, limit: float = 5.0, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Single faulty readings that jump away and straight back.

    All readings are written to ``path`` (by default a new folder under
    ``spark.checkpoint.dir``), those without glitches under ``glitch=false``.
    """
    readings = valid_readings(read_table(spark, base, "readings"))
    return ops.split_glitches(readings, path or scratch_path(spark, "readings-by-glitch"), limit, rows_per_bucket)


SENSOR_GLITCHES_SQL = f"""
WITH {VALID_READINGS_CTE},
n AS (SELECT seq, id, ts_ms, temperature, lag(temperature) OVER w AS before, lead(temperature) OVER w AS after
      FROM valid WINDOW w AS (PARTITION BY id ORDER BY ts_ms, seq)),
d AS (SELECT *, temperature - before AS over, temperature - after AS under, before - after AS apart FROM n)
SELECT seq, id, ts_ms, temperature, before, after FROM d
WHERE NOT isnan(over) AND NOT isnan(under) AND NOT isnan(apart) AND abs(apart) <= 5.0
  AND ((over > 5.0 AND under > 5.0) OR (over < -5.0 AND under < -5.0))
"""


def sensor_uptime_daily(
    spark: SparkSession, base: str, ttl_ms: int = 1_000, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Each sensor's silent time on each day since its first reading, also after its last."""
    return ops.uptime_daily(valid_readings(read_table(spark, base, "readings")), ttl_ms, rows_per_bucket)


SENSOR_UPTIME_DAILY_SQL = f"""
WITH {VALID_READINGS_CTE},
e AS (SELECT max(ts_ms) AS stop FROM valid),
s AS (SELECT id, ts_ms + 1000 AS a, coalesce(lead(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms), stop) AS b FROM valid, e),
o AS (SELECT id, min(ts_ms) AS a, any_value(stop) AS b FROM valid, e GROUP BY id),
spans AS (SELECT *, false AS seen FROM s WHERE a < b UNION ALL SELECT *, true FROM o WHERE a < b),
days AS (SELECT *, unnest(range(floor(a / 86400000)::BIGINT, floor((b - 1) / 86400000)::BIGINT + 1)) AS d FROM spans),
parts AS (SELECT id, d, seen, least(b, (d + 1) * 86400000) - greatest(a, d * 86400000) AS part FROM days)
SELECT id, DATE '1970-01-01' + d::INT AS day, sum(part) FILTER (WHERE seen)::BIGINT AS observed_ms,
       coalesce(sum(part) FILTER (WHERE NOT seen), 0)::BIGINT AS silent_ms,
       coalesce(max(part) FILTER (WHERE NOT seen), 0) AS longest_silence_ms
FROM parts GROUP BY id, d
"""


def watermark_backtest(
    spark: SparkSession, base: str, delays_ms: Sequence[int] = CANDIDATE_DELAYS_MS, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """What the 30-second window counts would have lost under each watermark delay, to choose one by."""
    readings, stats = readings_and_stats(spark, base)
    return ops.watermark_backtest(readings, delays_ms, rows_per_bucket=rows_per_bucket, seq_stats=stats)


WATERMARK_BACKTEST_SQL = f"""
WITH {VALID_READINGS_CTE},
m AS (SELECT id, floor(ts_ms / 30000)::BIGINT * 30000 AS start_ms,
             max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top FROM valid),
c AS (SELECT unnest({list(CANDIDATE_DELAYS_MS)}::BIGINT[]) AS delay_ms),
w AS (SELECT delay_ms, id, start_ms, count(start_ms) AS n, count(*) FILTER (WHERE start_ms + 30000 <= top - delay_ms) AS late
      FROM c LEFT JOIN m ON true GROUP BY ALL)
SELECT delay_ms, sum(n)::BIGINT AS readings, sum(late)::BIGINT AS late, count(*) FILTER (WHERE n > 0) AS counts,
       count(*) FILTER (WHERE late > 0 AND late < n) AS short_counts, count(*) FILTER (WHERE n > 0 AND late = n) AS lost_counts
FROM w GROUP BY delay_ms
"""


def misnamed_sensor_alerts(
    spark: SparkSession, base: str, path: str | None = None, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Danger alerts missed because a gateway misspelled the sensor's id.

    All misspelled ids are written to ``path`` with their proper ids, by
    default to a new folder under ``spark.checkpoint.dir``.
    """
    readings = valid_readings(read_table(spark, base, "readings"))
    path = path or scratch_path(spark, "misspelled-ids")
    ops.misspelled_ids(readings).write.parquet(path)
    return ops.misnamed_alerts(readings, read_table(spark, base, "thresholds"), spark.read.parquet(path), rows_per_bucket)


MISNAMED_SENSOR_ALERTS_SQL = f"""
WITH {VALID_READINGS_CTE},
m AS (SELECT *, 'sensor_' || regexp_extract(lower(id), '^ *sensor[_-]0*([0-9]+) *$', 1) AS sensor, (temperature - 32) * (5::DOUBLE / 9::DOUBLE) AS celsius
      FROM valid WHERE regexp_full_match(id, ' *[sS][eE][nN][sS][oO][rR][_-][0-9]+ *')),
t AS (SELECT DISTINCT seq, id, threshold FROM thresholds WHERE threshold IS NOT NULL),
p AS (SELECT m.*, t.threshold FROM m ASOF JOIN t ON m.sensor = t.id AND m.seq >= t.seq WHERE m.sensor <> m.id),
o AS (SELECT p.*, t.threshold AS own FROM p ASOF LEFT JOIN t ON p.id = t.id AND p.seq >= t.seq)
SELECT seq, id, sensor, ts_ms, celsius, threshold FROM o WHERE celsius > threshold AND NOT coalesce(celsius > own, false)
"""
