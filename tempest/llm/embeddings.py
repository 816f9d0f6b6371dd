"""Near-duplicate vectors by cross-polytope hashing after fast Hadamard rotations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.llm.common import checkpointed, lookup
from tempest.llm.graph import connected_components
from tempest.session import ship_to_executors

# Hash tables, and buckets that a vector is put into in each. Measured recall at a cosine of 0.95 is over 0.99.
TABLES = 6
PROBES = 2
# Rows of a bucket compared at a time; a larger one is cut into blocks, and pairs of blocks go to different tasks.
BLOCK = 2048
# Buckets of at most SMALL rows are compared several at a time, about BATCH rows together.
SMALL = 256
BATCH = 512


def rotate(rows: np.ndarray, seed: tuple[int, ...]) -> np.ndarray:
    """Three rounds of random signs and a fast Hadamard transform: close to a random rotation, in n log n steps."""
    size = rows.shape[1]
    draw = np.random.default_rng(seed)
    for _ in range(3):
        rows = rows * draw.choice([-1.0, 1.0], size)
        step = 1
        while step < size:
            halves = rows.reshape(len(rows), -1, 2, step)
            rows = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], 2)
            rows = rows.reshape(len(rows), size)
            step *= 2
        rows = rows / np.sqrt(size)
    return rows


def bucket_keys(units: np.ndarray) -> np.ndarray:
    """The buckets of unit vectors, ``PROBES`` for each table, as numbers that rise with the table.

    A bucket is the pair of signed axes nearest to the vector under two
    rotations. The second probe swaps the less certain axis for its runner-up.
    """
    length = units.shape[1]
    size = max(2, 1 << (length - 1).bit_length())
    padded = np.pad(units, ((0, 0), (0, size - length)))
    keys = []
    for table in range(TABLES):
        axes, leads = [], []
        for half in range(2):
            turned = rotate(padded, (length, table, half))
            best = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :2]
            values = np.take_along_axis(turned, best, 1)
            axes.append(best * 2 + (values > 0))
            leads.append(np.abs(values[:, 0]) - np.abs(values[:, 1]))
        unsure = leads[0] < leads[1]
        pairs = [(axes[0][:, 0], axes[1][:, 0])]
        pairs.append((np.where(unsure, axes[0][:, 1], axes[0][:, 0]), np.where(unsure, axes[1][:, 0], axes[1][:, 1])))
        keys += [((length * TABLES + table) * 2 * size + a) * 2 * size + b for a, b in pairs[:PROBES]]
    return np.stack(keys, axis=1).astype(np.int64)


def _hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column("vector").to_pylist()
        keys: list = [None] * len(vectors)
        lengths = [len(v) if v and None not in v else 0 for v in vectors]
        for length in sorted({*lengths} - {0}):
            at = np.array([k for k, size in enumerate(lengths) if size == length])
            rows = np.array([vectors[k] for k in at], dtype=np.float64)
            # Dividing by the largest component first keeps very long and very short vectors in range.
            largest = np.abs(rows).max(axis=1)
            usable = np.isfinite(largest) & (largest > 0)
            rows = rows[usable] / largest[usable, None]
            units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
            for k, own in zip(at[usable], bucket_keys(units).tolist() if len(units) else []):
                keys[k] = own
        columns = [*batch.columns, pa.array(keys, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "keys"])


def _compare(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links between the rows of each bucket among ``rows``, whose vectors have one length: (node, other, links).

    ``links`` counts the copies linked here and in no earlier bucket, so the
    buckets' counts add up. ``other`` is the smallest node reached in the bucket.
    """
    rows = rows.sort_values("node", ignore_index=True)
    key = rows["key"].to_numpy()
    vectors = np.array(rows["vector"].tolist(), dtype=np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (vectors @ vectors.T >= least) & (key[:, None] == key[None, :])
    np.fill_diagonal(near, False)
    if rows["low"].iloc[0] != rows["high"].iloc[0]:
        near &= rows["block"].to_numpy()[:, None] != rows["block"].to_numpy()[None, :]
    label = np.arange(len(rows))
    while True:
        lower = np.minimum(label, np.where(near, label[None, :], len(rows)).min(axis=1))
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    fresh, keys = near, np.array(rows["keys"].tolist())
    for one in range(keys.shape[1]):
        for two in range(one // PROBES * PROBES, (one // PROBES + 1) * PROBES):
            if near.any():
                fresh = fresh & ~((keys[:, one][:, None] == keys[:, two][None, :]) & (keys[:, one] < key)[:, None])
    links = fresh @ rows["copies"].to_numpy()
    node = rows["node"].to_numpy()
    found = pd.DataFrame({"node": node, "other": node[label], "links": links})
    return found[near.any(axis=1)]


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.95) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` (the smallest id that links lead to) for every row.

    Vectors link when they share a bucket and their cosine, in double
    precision, is at least ``least``. Vectors that are null, zero or hold a null
    or non-finite component link with nothing, nor do vectors of different
    lengths. Equal vectors are compared once and count as linked to each other.
    """
    ship_to_executors(vectors.sparkSession)
    kind, element = (vectors.schema[name].dataType.simpleString() for name in (key, vector))
    named = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    hashed = checkpointed(named.mapInArrow(_hash_vectors, f"id {kind}, vector {element}, keys array<long>"))
    hashed = hashed.withColumn("node", F.when(F.col("keys").isNotNull(), F.xxhash64("vector")))
    copies = hashed.where("node is not null").groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"), F.first("keys").alias("keys")
    )
    copies = checkpointed(copies)
    placed = copies.withColumn("key", F.explode(F.array_distinct("keys")))
    sizes = placed.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    sizes = lookup(sizes, row_limit=200_000)
    small = F.col("rows") <= SMALL
    batches = (sizes.where(small).agg(F.sum("rows")).first()[0] or 0) // BATCH + 1
    # Bucket keys are never negative, so batches of small buckets take the numbers below zero.
    batch = F.when(small, -1 - F.pmod(F.xxhash64("key"), F.lit(batches))).otherwise(F.col("key"))
    placed = placed.join(sizes, "key").withColumn("batch", batch)
    placed = placed.withColumn("blocks", F.ceil(F.col("rows") / BLOCK).cast("int"))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = placed.withColumn("other", other).select(
        "batch", "key", "node", "copies", "vector", "keys", "block", F.size("vector").alias("length"),
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
    )
    found = placed.groupBy("batch", "length", "low", "high").applyInPandas(
        lambda rows: _compare(rows, least), "node long, other long, links long"
    )
    found = checkpointed(found)
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = copies.select("node", "copies").join(links, "node", "left").join(roots, "node", "left")
    rooted = hashed.select("id", "node").join(nodes, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.where("root is not null").groupBy("root").agg(F.min("id").alias("smallest"))
    total = F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    return rooted.join(smallest, "root", "left").select(
        F.col("id").alias(key), total.alias("n_links"), F.coalesce("smallest", "id").alias("component_id")
    )
