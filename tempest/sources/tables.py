"""Loading stored tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tempest import schemas


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` inside a data folder: ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its declared schema.

    Tables without a declared schema in this library are read with the schema
    stored in the Parquet footer.
    """
    reader = spark.read
    schema = schemas.BY_NAME.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or folder holding table ``name`` with its declared schema."""
    return spark.read.schema(schemas.BY_NAME[name]).parquet(path)
