"""Readings stored as CSV files, read with the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tempest import schemas

# Layout of readings CSV: a header row, null as an empty field, empty text as "",
# NaN spelled 'NaN', ISO timestamps with microseconds, and ids kept as they are,
# spaces, quotes, backslashes and line breaks included.
LAYOUT = {
    "header": "true",
    "escape": '"',
    "nanValue": "NaN",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The reader turns an empty field into the null value and "" into the empty one, so the two must differ.
READ_OPTIONS = {**LAYOUT, "nullValue": "\0", "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}

# A file whose values may hold line breaks is read by one task, so files are kept short.
ROWS_PER_FILE = 1_000_000


def read_readings_csv(spark: SparkSession, path: str, view: str | None = None) -> DataFrame:
    """Readings from CSV files at ``path`` with the declared schema; optionally registered as ``view``."""
    df = spark.read.options(**READ_OPTIONS).schema(schemas.READINGS).csv(path)
    if view:
        df.createOrReplaceTempView(view)
    return df


def read_readings_csv_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same files as a file stream over folder ``path``."""
    reader = spark.readStream.options(**READ_OPTIONS).schema(schemas.READINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(path)


def write_readings_csv(df: DataFrame, path: str) -> None:
    """Write readings in the layout :func:`read_readings_csv` expects."""
    df.write.options(**LAYOUT, nullValue="", emptyValue='""', maxRecordsPerFile=ROWS_PER_FILE).csv(path)
