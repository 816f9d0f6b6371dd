"""Text files with one record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, ``value`` exactly as written.

    Lines end only at '\\n', so carriage returns, tabs and other characters
    inside a line are kept; an empty line gives ''.
    """
    return spark.read.option("lineSep", "\n").text(path)


def read_text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same as a file stream over folder ``path``."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)


def write_text_lines(df: DataFrame, path: str, column: str = "value") -> None:
    """Write one string column as UTF-8 text files, one line per row."""
    df.select(column).write.option("lineSep", "\n").text(path)
