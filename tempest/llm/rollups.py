"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A store is a folder with one small table for each committed batch. Totals are
additive, so the sum over the batches is the present state, and no earlier
document is read again. Committing a batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.session import write_once

GROUP = ("source", "lang", "tokenizer_version")


def signed_changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Counted documents that go (sign -1) and come (sign 1); a revised count is one of each.

    Both tables hold ``source, lang, tokenizer_version, n_tokens`` for the documents that a batch touches.
    """
    signed = [
        table.select(*GROUP, "n_tokens", F.lit(sign).alias("sign"))
        for table, sign in ((before, -1), (after, 1))
        if table is not None
    ]
    if not signed:
        raise ValueError("a batch needs documents before or after it")
    return signed[0] if len(signed) == 1 else signed[0].unionByName(signed[1])


def commit_batch(changes: DataFrame, store: str, batch: int) -> None:
    """Add a batch of signed changes to the store, unless a batch of that number is there already.

    Null sources and languages are groups of their own; a null count adds a document without tokens.
    """
    sums = changes.groupBy(*GROUP).agg(
        F.sum("sign").cast("long").alias("documents"),
        F.coalesce(F.sum(F.col("n_tokens") * F.col("sign")), F.lit(0)).cast("long").alias("tokens"),
    )
    write_once(sums, f"{store}/batch={int(batch)}")


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens of every group that the committed batches leave with any."""
    totals = spark.read.parquet(store).groupBy(*GROUP).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
    )
    return totals.where("documents != 0 or tokens != 0")
