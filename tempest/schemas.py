"""Declared schemas of the input tables. Inputs are always read with these, never inferred."""

from pyspark.sql import types as T

READINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("arrival_time", T.TimestampType()),
])

THRESHOLDS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("threshold", T.DoubleType()),
])

JUMP_RULES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
])

CODED_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("line", T.StringType()),
])

RATES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("currency", T.StringType()),
    T.StructField("rate", T.LongType()),
    T.StructField("version_time", T.TimestampType()),
])

CUSTOMER_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("c_id", T.LongType()),
    T.StructField("c_name", T.StringType()),
    T.StructField("c_country", T.StringType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("order_time", T.TimestampType()),
])

MESSAGES = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

BY_NAME = {
    "readings": READINGS,
    "thresholds": THRESHOLDS,
    "jump_rules": JUMP_RULES,
    "coded_lines": CODED_LINES,
    "rates": RATES,
    "customer_orders": CUSTOMER_ORDERS,
    "messages": MESSAGES,
}
