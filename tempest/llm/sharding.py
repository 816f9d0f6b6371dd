"""Rendezvous hashing of record keys over weighted shards."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempest.llm.common import add_running_total


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard whose draw for ``key`` is highest.

    Every shard draws a number from a hash of the key and its own number,
    stretched by its weight, and the highest draw wins. A shard that joins can
    only win keys for itself, and the keys of one that leaves spread over the
    rest by weight; no other key moves. Shards of weight 0 get nothing. A null
    key is a key of its own, and equal keys always share a shard.
    """
    live = {shard: weight for shard, weight in weights.items() if weight > 0}
    if not live:
        raise ValueError("at least one shard needs a weight above 0")

    def draw(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        return F.struct((F.lit(float(weight)) / -F.log(uniform)).alias("draw"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*[draw(shard, weight) for shard, weight in sorted(live.items())]))["shard"]


def assign_shards(docs: DataFrame, weights: Mapping[int, float], key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard, counted from 0 without gaps.

    Slots follow a hash of the whole row, not its place in the input, so reruns agree;
    rows that are equal in every column are interchangeable. A large shard is
    numbered in parallel. An empty table gives an empty table.
    """
    placed = docs.withColumn("shard", rendezvous_shard(F.col(key), weights))
    order = F.xxhash64(*[F.col(f"`{name}`") for name in docs.columns])
    return add_running_total(placed, "shard", order, F.lit(1), "slot")
