"""Decoding message-topic records whose payload is a JSON object.

Records carry (topic_partition, kafka_offset, broker_time, payload). The payload
is parsed into Spark's VARIANT type, which keeps each field's JSON type, so
the checks below run as built-in expressions with no Python in the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempest.functions import utc_timestamp

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?\z"
JSON_SPACE = " \t\n\r"


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` as a column that is computed once for each row.

    Spark puts a column's expression in place of its name, also in filters on what
    is derived from it, and would parse a payload dozens of times. It does not do so
    with what ``explode`` returns.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def _field(v: Column, name: str) -> tuple[Column, Column, Column]:
    """(variant value, its type name, present-and-not-JSON-null) of top-level field ``name``."""
    path = f"$.{name}"
    value = F.variant_get(v, path, "variant") if hasattr(F, "variant_get") else F.expr(f"variant_get(v, '{path}')")
    kind = F.schema_of_variant(value)
    present = value.isNotNull() & ~F.is_variant_null(value)
    return value, kind, present


def decode_messages(records: DataFrame, payload: str = "payload") -> DataFrame:
    """Decode each record into rowtime, user, message and status.

    status is 'broken' unless the payload is exactly one JSON object (all fields
    null then), 'bad_field' when a present, non-null field has the wrong form,
    else 'ok'. user is a JSON integer or a string of ASCII digits, as bigint;
    message a JSON string; rowtime the 'timestamp' text
    ``yyyy-MM-dd HH:mm:ss[.f{1,3}]`` read as UTC. Missing fields give null. Of a
    field name that an object repeats, the last value counts (the session is set
    to allow it).
    """
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col(payload)
    trimmed = F.trim(text, F.lit(JSON_SPACE))
    # The parser stops at the end of the first value; as the only item of a list, the payload has to be one value.
    df = _once(records, "_items", F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    items = F.col("_items")
    v = F.try_variant_get(items, "$[0]", "variant")
    is_object = (
        v.isNotNull()
        & F.try_variant_get(items, "$[1]", "variant").isNull()
        & F.schema_of_variant(v).startswith("OBJECT")
        & trimmed.startswith("{")
        & trimmed.endswith("}")
    )
    df = _once(df, "_v", F.when(is_object, v))
    vv = F.col("_v")

    u, u_kind, u_present = _field(vv, "user")
    u_text = F.try_variant_get(vv, "$.user", "string")
    user = (
        F.when(u_kind.isin(*INTEGER_TYPES), F.try_variant_get(vv, "$.user", "bigint"))
        .when((u_kind == "STRING") & u_text.rlike(r"^[0-9]+\z"), u_text.try_cast("bigint"))
    )

    m, m_kind, m_present = _field(vv, "message")
    message = F.when(m_kind == "STRING", F.try_variant_get(vv, "$.message", "string"))

    t, t_kind, t_present = _field(vv, "timestamp")
    t_text = F.try_variant_get(vv, "$.timestamp", "string")
    rowtime = F.when((t_kind == "STRING") & t_text.rlike(TIMESTAMP_TEXT), utc_timestamp(t_text))

    df = df.select(
        *[c for c in records.columns if c != payload],
        F.col("_v").isNotNull().alias("_object"),
        rowtime.alias("rowtime"),
        user.alias("user"),
        message.alias("message"),
        u_present.alias("_up"),
        m_present.alias("_mp"),
        t_present.alias("_tp"),
    )
    bad = (
        (F.col("_up") & F.col("user").isNull())
        | (F.col("_mp") & F.col("message").isNull())
        | (F.col("_tp") & F.col("rowtime").isNull())
    )
    status = F.when(~F.col("_object"), F.lit("broken")).when(bad, F.lit("bad_field")).otherwise(F.lit("ok"))
    return df.withColumn("status", status).drop("_object", "_up", "_mp", "_tp")
