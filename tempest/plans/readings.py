"""Reading-level jobs: conforming, sensor numbers and tag routing."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.functions import sensor_number, tags_for
from tempest.plans.sensor_windows import VALID_READINGS_CTE
from tempest.sources.readings import conform_readings, drop_redelivered, valid_readings
from tempest.sources.tables import read_path, read_table


def conformed_readings(spark: SparkSession, base: str) -> DataFrame:
    """Valid readings, one row per seq, values unchanged, with ``event_time`` added."""
    clean, _ = conform_readings(read_table(spark, base, "readings"))
    return clean


CONFORMED_READINGS_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT seq, id, ts_ms, temperature, arrival_time, epoch_ms(ts_ms) AS event_time FROM valid
"""


def run_conform_readings(spark: SparkSession, input_path: str, clean_path: str, quarantine_path: str) -> None:
    """Job: read raw readings with the declared schema, write the clean table and the quarantine."""
    clean, quarantine = conform_readings(read_path(spark, input_path, "readings"))
    clean.write.parquet(clean_path)
    quarantine.write.parquet(quarantine_path)


def sensor_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct non-null sensor id with the integer after its first underscore."""
    ids = read_table(spark, base, "readings").select("id").filter(F.col("id").isNotNull()).distinct()
    return ids.select("id", sensor_number("id").alias("sensor_no"))


SENSOR_NUMBERS_SQL = """
SELECT id, CASE WHEN strpos(id, '_') > 0 AND regexp_full_match(split_part(id, '_', 2), '[0-9]+')
                THEN TRY_CAST(split_part(id, '_', 2) AS INTEGER) END AS sensor_no
FROM (SELECT DISTINCT id FROM readings WHERE id IS NOT NULL)
"""


def tagged_readings(spark: SparkSession, base: str, cutoff: float = 40.0) -> DataFrame:
    """Valid readings tagged ['cold', 'low'] below 40 °F, otherwise ['hot', 'high']."""
    df = drop_redelivered(valid_readings(read_table(spark, base, "readings")).select("seq", "id", "temperature"))
    return df.withColumn("tags", tags_for("temperature", cutoff))


TAGGED_READINGS_SQL = f"""
WITH {VALID_READINGS_CTE}
SELECT seq, id, temperature, CASE WHEN temperature < 40.0 THEN ['cold', 'low'] ELSE ['hot', 'high'] END AS tags
FROM valid
"""


def select_tags(tagged: DataFrame, tags: Iterable[str]) -> DataFrame:
    """Rows having any of ``tags``; a row matching several tags is returned once."""
    wanted = F.array(*[F.lit(t) for t in tags])
    return tagged.filter(F.arrays_overlap(F.col("tags"), wanted))


def run_route_tagged(
    spark: SparkSession, base: str, outputs: dict[str, Sequence[str]], cutoff: float = 40.0
) -> None:
    """Job: write one output per requested tag set, e.g. ``{"/out/cold": ["cold"]}``."""
    tagged = tagged_readings(spark, base, cutoff)
    for path, tags in outputs.items():
        select_tags(tagged, tags).write.parquet(path)
