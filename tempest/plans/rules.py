"""Current thresholds and jump rules from their change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tempest.operators.rules import active_rules as fold_rules
from tempest.operators.rules import latest_per_key
from tempest.sources.tables import read_table


def active_rules(spark: SparkSession, base: str) -> DataFrame:
    """Fold the jump-rule change log into the current rule table: non-zero values upsert, 0.0 deletes."""
    return fold_rules(read_table(spark, base, "jump_rules"))


ACTIVE_RULES_SQL = """
WITH r AS (SELECT DISTINCT seq, id, threshold FROM jump_rules WHERE threshold IS NOT NULL),
l AS (SELECT id, arg_max(threshold, seq) AS threshold, max(seq) AS seq FROM r GROUP BY id)
SELECT id, threshold, seq FROM l WHERE threshold <> 0.0
"""


def current_thresholds(spark: SparkSession, base: str) -> DataFrame:
    """Current Celsius alarm threshold per sensor: the non-null threshold with the largest seq."""
    return latest_per_key(read_table(spark, base, "thresholds"))


CURRENT_THRESHOLDS_SQL = """
WITH t AS (SELECT DISTINCT seq, id, threshold FROM thresholds WHERE threshold IS NOT NULL)
SELECT id, arg_max(threshold, seq) AS threshold, max(seq) AS seq FROM t GROUP BY id
"""
