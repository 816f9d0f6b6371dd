"""Registering stored tables in the session catalog and scanning them by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DEFAULT_CATALOG = "spark_catalog"


def register_external_table(
    spark: SparkSession,
    path: str,
    database: str,
    table: str,
    schema: StructType | None = None,
    fmt: str = "parquet",
    catalog: str = DEFAULT_CATALOG,
) -> None:
    """Register files at ``path`` as external table ``database.table`` and make both current.

    Creates the database when missing. An existing external table of that name
    is pointed at ``path``; a managed table of that name is left alone and is an
    error, since replacing it would delete its data.
    """
    spark.catalog.setCurrentCatalog(catalog)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.catalog.setCurrentDatabase(database)
    qualified = f"`{database}`.`{table}`"
    if spark.catalog.tableExists(f"{database}.{table}"):
        kind = spark.catalog.getTable(f"{database}.{table}").tableType
        if kind != "EXTERNAL":
            raise ValueError(f"{database}.{table} exists as a {kind} table; not replacing it")
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
        spark.catalog.refreshTable(f"{database}.{table}")
        return
    spark.catalog.createTable(f"{database}.{table}", path=path, source=fmt, schema=schema)


def scan(spark: SparkSession, table: str, database: str | None = None, catalog: str | None = None) -> DataFrame:
    """Make ``catalog`` and ``database`` current when given, then scan ``table`` by its bare name."""
    if catalog:
        spark.catalog.setCurrentCatalog(catalog)
    if database:
        spark.catalog.setCurrentDatabase(database)
    return spark.table(table)
