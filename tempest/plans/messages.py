"""Jobs over the message topic: the decoded message table and per-user counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.operators import runs
from tempest.operators.ordered import DEFAULT_ROWS_PER_BUCKET
from tempest.operators.windows import window_start_ts
from tempest.sources.messages import decode_messages
from tempest.sources.tables import read_table

ROWTIME_WATERMARK = "60 seconds"


def message_table(spark: SparkSession, base: str, view: str = "messages_decoded") -> DataFrame:
    """Topic records decoded into rowtime, user and message with a status, registered as a temporary view."""
    records = read_table(spark, base, "messages")
    df = decode_messages(records).select(
        "topic_partition", "kafka_offset", "rowtime", "user", "message", "status"
    ).withWatermark("rowtime", ROWTIME_WATERMARK)
    df.createOrReplaceTempView(view)
    return df


MESSAGE_DECODE_CTE = r"""
p AS (SELECT topic_partition, kafka_offset, payload,
             coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS obj FROM messages),
f AS (SELECT *,
             CASE WHEN obj THEN json_type(payload, '$.user') END AS ut,
             CASE WHEN obj THEN json_type(payload, '$.message') END AS mt,
             CASE WHEN obj THEN json_type(payload, '$.timestamp') END AS tt,
             CASE WHEN obj THEN json_extract_string(payload, '$.user') END AS us,
             CASE WHEN obj THEN json_extract_string(payload, '$.message') END AS ms,
             CASE WHEN obj THEN json_extract_string(payload, '$.timestamp') END AS ts FROM p),
d AS (SELECT topic_partition, kafka_offset, obj,
             CASE WHEN tt = 'VARCHAR' AND regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?')
                  THEN TRY_CAST(ts AS TIMESTAMP) END AS rowtime,
             CASE WHEN ut IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(us AS BIGINT)
                  WHEN ut = 'VARCHAR' AND regexp_full_match(us, '[0-9]+') THEN TRY_CAST(us AS BIGINT) END AS "user",
             CASE WHEN mt = 'VARCHAR' THEN ms END AS message,
             ut IS NOT NULL AND ut <> 'NULL' AS up, mt IS NOT NULL AND mt <> 'NULL' AS mp,
             tt IS NOT NULL AND tt <> 'NULL' AS tp FROM f),
decoded AS (SELECT topic_partition, kafka_offset, rowtime, "user", message,
                   CASE WHEN NOT obj THEN 'broken'
                        WHEN (up AND "user" IS NULL) OR (mp AND message IS NULL) OR (tp AND rowtime IS NULL) THEN 'bad_field'
                        ELSE 'ok' END AS status FROM d)"""

MESSAGE_TABLE_SQL = f"""
WITH {MESSAGE_DECODE_CTE}
SELECT topic_partition, kafka_offset, rowtime, "user", message, status FROM decoded
"""


def user_counts(decoded: DataFrame, size_us: int = 60_000_000) -> DataFrame:
    """Per user and tumbling window of rowtime: records and records with a message."""
    ok = decoded.filter((F.col("status") == "ok") & F.col("user").isNotNull() & F.col("rowtime").isNotNull())
    return ok.groupBy("user", window_start_ts("rowtime", size_us).alias("window_start")).agg(
        F.count(F.lit(1)).alias("cnt"), F.count("message").alias("with_message")
    )


def message_user_counts(spark: SparkSession, base: str) -> DataFrame:
    """Decoded messages per user per one-minute tumbling window of their rowtime."""
    return user_counts(decode_messages(read_table(spark, base, "messages")))


MESSAGE_USER_COUNTS_SQL = f"""
WITH {MESSAGE_DECODE_CTE}
SELECT "user", time_bucket(INTERVAL 1 MINUTE, rowtime) AS window_start, count(*) AS cnt, count(message) AS with_message
FROM decoded WHERE status = 'ok' AND "user" IS NOT NULL AND rowtime IS NOT NULL GROUP BY 1, 2
"""


def user_sessions(
    spark: SparkSession, base: str, gap_ms: int = 30 * 60_000, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Each user's sessions of messages, counting what the producer sent again once."""
    decoded = decode_messages(read_table(spark, base, "messages")).filter(F.col("status") == "ok")
    return runs.user_sessions(decoded, gap_ms, rows_per_bucket)


USER_SESSIONS_SQL = f"""
WITH {MESSAGE_DECODE_CTE},
s AS (SELECT "user", rowtime, message, count(*) AS records FROM decoded
      WHERE status = 'ok' AND "user" IS NOT NULL AND rowtime IS NOT NULL GROUP BY ALL),
g AS (SELECT *, coalesce(rowtime - lag(rowtime) OVER (PARTITION BY "user" ORDER BY rowtime) <= INTERVAL 30 MINUTE, false) AS goes_on FROM s),
r AS (SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY "user" ORDER BY rowtime) AS run FROM g)
SELECT "user", min(rowtime) AS session_start, max(rowtime) AS session_end, count(*) AS messages,
       (sum(records) - count(*))::BIGINT AS resent
FROM r GROUP BY "user", run
"""
