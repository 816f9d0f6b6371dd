"""Streaming readers with declared schemas, and the redelivery filter for streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest import schemas

# Keeps state on local disk and checkpoints what changed, where the default store holds all of it in memory.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files of table ``name`` arriving in folder ``path``, read as a stream with the declared schema.

    Files are taken oldest first; with ``max_files_per_trigger`` each
    micro-batch takes at most that many new files.
    """
    reader = spark.readStream.schema(schemas.BY_NAME[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """A Kafka topic from its earliest offsets, shaped like the stored ``messages`` table.

    Needs the Kafka connector on the classpath. The value is decoded as UTF-8
    text into ``payload``.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return raw.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("value").cast("string").alias("payload"),
    )


def drop_seen_copies(stream: DataFrame, keys: list[str], horizon: str | None = None) -> DataFrame:
    """Drop copies of rows with the same ``keys``, however late they come.

    The state grows by one small entry for each row, so it is kept in RocksDB
    (set for queries started from this session). With a ``horizon``, such as
    "7 days", a row is forgotten after that much processing time; as the
    watermark is on the time of the micro-batch, no row is dropped as late.
    """
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    if horizon is None:
        return stream.dropDuplicates(keys)
    arrived = stream.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", horizon)
    return arrived.dropDuplicatesWithinWatermark(keys).drop("_arrived")
