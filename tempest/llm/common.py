"""Helpers shared by the corpus operators: lineage cuts, size-checked broadcasts and scalable running totals."""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Rows up to which a lookup table is broadcast; beyond it the join is shuffled.
BROADCAST_ROWS = 20_000

# A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables that all executors share: the one that ``spark.checkpoint.dir`` names.

    Only a local session without that setting gets a temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not context.master.startswith("local[") and context.master != "local":
                raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="corpus-checkpoint-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared folder, so that a lost executor loses nothing."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def lookup(df: DataFrame, row_limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` kept in the checkpoint folder, and marked for broadcast only when it has at most ``row_limit`` rows."""
    kept = checkpointed(df)
    return F.broadcast(kept) if kept.count() <= row_limit else kept


def add_running_total(df: DataFrame, group: str, order: Column, amount: Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over the rows of the same ``group`` that come earlier in ``order``.

    ``order`` is a 64-bit hash of the row's key. Its top ten bits cut every
    group into 1,024 ranges, so a group that holds a third of all rows is spread
    over the cluster: ranges are summed first, and each row adds its place in
    its own range to the sum of the ranges before it. ``group`` must not be
    null. Rows with the same hash are ordered by their amount; equal rows are
    interchangeable.
    """
    part, before = f"{out}_range", f"{out}_before"
    keyed = df.withColumn(f"{out}_order", order).withColumn(part, F.shiftright(f"{out}_order", 54))
    keyed = keyed.withColumn(f"{out}_amount", amount)
    sums = keyed.groupBy(group, part).agg(F.sum(f"{out}_amount").alias("total"))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(group, part, F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias(before))
    within = (
        Window.partitionBy(group, part)
        .orderBy(f"{out}_order", f"{out}_amount")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        keyed.join(starts, [group, part])
        .withColumn(out, F.col(before) + F.coalesce(F.sum(f"{out}_amount").over(within), F.lit(0)))
        .drop(part, before, f"{out}_order", f"{out}_amount")
    )


class Remembered(dict):
    """What ``compute`` returned for recent texts, in two generations of at most ``limit`` entries each.

    A full table becomes the older generation, from which texts return as they
    are used, so frequent ones stay. Texts over 64 characters are computed anew.
    """

    def __init__(self, compute: Callable[[str], Any], limit: int = 100_000):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, text: str) -> Any:
        result = self.older[text] if text in self.older else self.compute(text)
        if len(text) <= 64:
            self.keep(text, result)
        return result

    def keep(self, text: str, result: Any) -> None:
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[text] = result
