"""Exact joins of documents by the Jaccard similarity of their word runs, with adaptive prefixes.

All shingles are put in one order. Two sets that are similar enough must share
one of the first few shingles of each; with a prefix longer by n, n more. Long
prefixes cost more postings but leave fewer candidates, so each document gets
the length that its own postings make cheapest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempest.llm.common import checkpointed, lookup
from tempest.llm.graph import connected_components
from tempest.llm.words import mix, small_batches, window_hashes, word_hashes
from tempest.session import ship_to_executors

# Prefixes are lengthened by up to this many shingles. Verifying a candidate costs about as much as so many postings.
LONGEST_EXTENSION = 12
VERIFY_COST = 20


def _first_shared(size: Column, percent: int) -> Column:
    """Length of the shortest prefix in which sets of at least ``percent`` similarity share a shingle."""
    return size - F.ceil(size * percent / 100 - 1e-9).cast("int") + 1


def _screened(size: int, percent: int) -> tuple[int, int]:
    """Prefix length and shared shingles for the first screen: a tenth of the set longer than the shortest."""
    extra = size // 10
    return size - -(-size * percent // 100) + 1 + extra, 1 + extra


def _set_key(shingles: np.ndarray) -> int | None:
    """A 64-bit hash of a set; null for an empty one."""
    if not len(shingles):
        return None
    return int(mix(mix(shingles ^ np.uint64(len(shingles))).sum(keepdims=True)).view(np.int64)[0])


def _shingle_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, size and hash of each document's set, and the prefix by hash order that screens it."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            hashes, firsts = word_hashes(batch.column("text"), fold_case=True)
            sizes, keys, prefixes, needs = [], [], [], []
            for a, b in zip(firsts[:-1], firsts[1:]):
                found = np.unique(window_hashes(hashes[a:b], words))
                length, _ = _screened(len(found), percent)
                # A partner may be smaller, and then shares as few as its own screen asks.
                _, need = _screened(-(-len(found) * percent // 100), percent)
                sizes.append(len(found))
                keys.append(_set_key(found))
                # Sets too small to differ by one shingle are similar only if equal.
                prefixes.append(found[:length].view(np.int64) if len(found) * (100 - percent) >= percent else [])
                needs.append(need)
            columns = [pa.array(sizes, pa.int32()), pa.array(keys, pa.int64()), pa.array(needs, pa.int32())]
            columns.append(pa.array(prefixes, pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *columns], names=["doc_id", "size", "node", "need", "prefix"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sets, f"doc_id {kind}, size int, node long, need int, prefix array<long>"
    )


def _whole_sets(docs: DataFrame, words: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            hashes, firsts = word_hashes(batch.column("text"), fold_case=True)
            found = [np.unique(window_hashes(hashes[a:b], words)) for a, b in zip(firsts[:-1], firsts[1:])]
            columns = [pa.array(map(_set_key, found), pa.int64()), pa.array([f.view(np.int64) for f in found], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("node"), *columns], names=["node", "own", "shingles"])

    # A row whose id another text shares can bring the wrong set, which its hash shows.
    return docs.mapInArrow(sets, "node long, own long, shingles array<long>").where("node = own").drop("own")


def _adaptive_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Postings (token, node, size, shared): each node's prefix in order of rising frequency, at its cheapest length."""
    tokens = sets.select("node", F.explode("shingles").alias("token"))
    frequent = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1")
    shared = tokens.join(frequent, "token").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("docs", "token"))).alias("live"))
    # Shingles that no other set has come first in the order and match nothing, so only their number counts.
    sized = shared.join(sets.select("node", F.size("shingles").alias("size")), "node")
    room = _first_shared(F.col("size"), percent) - (F.col("size") - F.size("live"))
    sized = sized.withColumn("room", room).where(F.col("room") + LONGEST_EXTENSION > 0)

    def cost(extra: Column) -> Column:
        taken = F.slice("live", 1, F.greatest(F.col("room") + extra, F.lit(0)))
        postings = F.aggregate(taken, F.lit(0).cast("long"), lambda total, t: total + t["docs"])
        return F.struct((postings + VERIFY_COST * postings / (extra + 1)).alias("cost"), extra.alias("extra"))

    # Similar sets share at least ``percent`` of this one, so a longer prefix cannot ask for more shingles than that.
    longest = F.least(F.lit(LONGEST_EXTENSION), F.ceil(F.col("size") * percent / 100 - 1e-9).cast("int") - 1)
    best = F.array_min(F.transform(F.sequence(F.lit(0), longest), cost))["extra"]
    chosen = sized.withColumn("extra", best).withColumn("own", F.col("size") - F.size("live"))
    prefix = F.slice("live", 1, F.greatest(F.col("room") + F.col("extra"), F.lit(0)))
    return chosen.select("node", "size", "own", (F.col("extra") + 1).alias("shared"), F.posexplode(prefix).alias("at", "t")).select(
        F.col("t.token").alias("token"), "node", "size", "own", "shared", (F.col("own") + F.col("at") + 1).alias("place")
    )


def _in_reach(left: str, right: str, percent: int, shared: Column) -> Column:
    """Whether a shingle stands early enough in both sets to be among the first ``shared`` that similar sets of these sizes share.

    Neither set may have so many shingles of its own that the rest is too few to share.
    """
    sizes = F.col(f"{left}.size") + F.col(f"{right}.size")
    common = F.ceil(sizes * percent / (100 + percent) - 1e-9)
    last = shared - common

    def early(side: str) -> Column:
        size = F.col(f"{side}.size")
        return (F.col(f"{side}.place") <= size + last) & (F.col(f"{side}.own") <= size - common)

    return early(left) & early(right)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are at least ``percent`` similar. Only sets that are in a pair are moved."""
    pairs = checkpointed(pairs)
    paired = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = sets.join(lookup(paired, row_limit=1_000_000), "node", "left_semi")
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    both = pairs.join(left, "a").join(right, "b").withColumn("common", F.size(F.array_intersect("left", "right")))
    union = F.size("left") + F.size("right") - F.col("common")
    return both.where(100 * F.col("common") >= percent * union).select("a", "b")


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Edges that connect all similar sets.

    First every posting list is linked to its hub, the set with the fewest
    shingles of its own, which in a group of edited copies is the original.
    That joins most of a large group at the cost of its size. Then only pairs
    that are still apart are compared, so a group's pairs are never all made.
    """
    postings = checkpointed(_adaptive_prefixes(sets, percent))
    hubs = postings.groupBy("token").agg(F.min(F.struct("own", "size", "node", "shared", "place")).alias("hub"))
    spokes = postings.alias("l").join(hubs.select("token", "hub.*").alias("r"), "token")
    spokes = spokes.where((F.col("l.node") != F.col("r.node")) & _in_reach("l", "r", percent, F.least("l.shared", "r.shared")))
    spokes = spokes.select(F.greatest("l.node", "r.node").alias("a"), F.least("l.node", "r.node").alias("b")).distinct()
    first = checkpointed(_verified(spokes, sets, percent))
    roots = connected_components(first)
    rooted = postings.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = rooted.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    rooted = checkpointed(rooted.join(mixed.select("token"), "token", "left_semi"))
    left, right = rooted.alias("l"), rooted.alias("r")
    apart = (F.col("l.node") > F.col("r.node")) & (F.col("l.root") != F.col("r.root"))
    near = F.least("l.size", "r.size") * 100 >= F.greatest("l.size", "r.size") * percent
    # Similar sets share a shingle even within their shortest prefixes; the longer ones must then share more.
    close = near & _in_reach("l", "r", percent, F.lit(1))
    met = left.join(right, (F.col("l.token") == F.col("r.token")) & apart & close)
    met = met.select(F.col("l.node").alias("a"), F.col("r.node").alias("b")).distinct()
    prefixes = postings.groupBy("node").agg(F.collect_set("token").alias("prefix"), F.first("shared").alias("shared"))
    pairs = met.join(prefixes.alias("p"), F.col("a") == F.col("p.node")).join(prefixes.alias("q"), F.col("b") == F.col("q.node"))
    pairs = pairs.where(F.size(F.array_intersect("p.prefix", "q.prefix")) >= F.least("p.shared", "q.shared"))
    return first.union(_verified(pairs.select("a", "b"), sets, percent))


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to, for every document.

    Documents link when the Jaccard similarity of their sets of ``words``-word
    runs (A-Z lower-cased) is at least ``percent`` in a hundred. A text of fewer
    words is one run; one without words, or null, links with nothing. Equal
    sets are one node, known by a 64-bit hash. Rows that share an id keep a row
    each. The result is exact: no candidate is capped or sampled.
    """
    ship_to_executors(docs.sparkSession)
    found = checkpointed(_shingle_sets(docs, words, percent))
    narrow = found.select("doc_id", "size", "node")
    nodes = found.where("size > 0").select("node", "need", "prefix", "doc_id").dropDuplicates(["node"])
    postings = nodes.select("node", "need", F.explode("prefix").alias("token"))
    shared = postings.groupBy("token").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1").select("token")
    live = postings.join(shared, "token").groupBy("node").agg(F.count(F.lit(1)).alias("live"), F.first("need").alias("need"))
    members = live.where("live >= need").join(nodes.select("node", "doc_id"), "node")
    members = lookup(members.select("node", F.col("doc_id").alias("member_id")), row_limit=200_000)
    texts = docs.select("doc_id", "text").join(members, docs["doc_id"].eqNullSafe(members["member_id"]))
    sets = checkpointed(_whole_sets(texts.select("node", "text"), words).dropDuplicates(["node"]))
    roots = connected_components(_links(sets, percent))
    rooted = narrow.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return rooted.join(smallest, "root", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id")
    )
