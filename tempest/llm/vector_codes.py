"""Short codes for vectors: one codebook entry for each part, found by sums over dictionaries of component values.

Components are integers, so a part's squared distance to a codebook entry is a
sum over its dimensions, and in each dimension it depends only on the value
there. For every dimension the squared differences of its distinct values to all
entries are tabulated once; a part's distances are then rows of these tables,
gathered by the value's place in the dictionary and added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.llm.common import checkpointed, lookup
from tempest.session import ship_to_executors

# Vectors whose distances are held at a time: so many rows of one number for each codebook entry.
SLICE = 1024
# Components beyond this size could overflow 64-bit sums of squares.
LARGEST = 1 << 26


def nearest_entries(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every row of ``values`` the nearest of ``entries`` (the first of equally near ones) and the squared distance."""
    tables, codes = [], []
    for dimension in range(values.shape[1]):
        distinct, code = np.unique(values[:, dimension], return_inverse=True)
        tables.append((distinct[:, None] - entries[None, :, dimension]) ** 2)
        codes.append(code)
    if sum(int(table.max()) for table in tables if table.size) < 1 << 31:
        tables = [table.astype(np.int32) for table in tables]
    best = np.empty(len(values), np.int64)
    error = np.empty(len(values), np.int64)
    for start in range(0, len(values), SLICE):
        rows = slice(start, start + SLICE)
        total = tables[0][codes[0][rows]]
        for table, code in zip(tables[1:], codes[1:]):
            total += table[code[rows]]
        best[rows] = total.argmin(axis=1)
        error[rows] = total.min(axis=1)
    return best, error


@dataclass(frozen=True)
class Codebooks:
    """For each part of the vectors its entries, as an array of entries by components."""

    parts: tuple[np.ndarray, ...]

    def split(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The consecutive parts of each vector."""
        return np.split(vectors, np.cumsum([part.shape[1] for part in self.parts])[:-1], axis=1)

    def digest(self) -> str:
        """SHA-256 of all components in decimal, by part, entry and place, joined by commas."""
        return hashlib.sha256(",".join(str(v) for part in self.parts for v in part.ravel().tolist()).encode()).hexdigest()


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _sums(vectors: DataFrame, books: Codebooks, length: int) -> DataFrame:
    """For each part and entry, the number and componentwise sum of the parts nearest to it; summed up in every task first."""
    widest = max(part.shape[1] for part in books.parts)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(part), widest + 1), np.int64) for part in books.parts]
        for batch in batches:
            for own, part, values in zip(sums, books.parts, books.split(_matrix(batch.column("units"), length))):
                best, _ = nearest_entries(values, part)
                np.add.at(own[:, 0], best, 1)
                np.add.at(own[:, 1 : 1 + values.shape[1]], best, values)
        for number, own in enumerate(sums):
            used = np.flatnonzero(own[:, 0])
            columns = [pa.array(np.full(len(used), number), pa.int32()), pa.array(used, pa.int32())]
            columns += [pa.array(own[used, k], pa.int64()) for k in range(widest + 1)]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "entry", *(f"s{k}" for k in range(widest + 1))])

    names = [f"s{k}" for k in range(widest + 1)]
    kind = ", ".join(["part int", "entry int", *(f"{name} long" for name in names)])
    return vectors.select("units").mapInArrow(add, kind).groupBy("part", "entry").agg(
        *(F.sum(name).alias(name) for name in names)
    )


def _refined(vectors: DataFrame, books: Codebooks, length: int) -> Codebooks:
    """Each entry replaced by the rounded-down mean of its parts; entries without any stay."""
    parts = [part.copy() for part in books.parts]
    # At most one row for each codebook entry reaches the driver.
    for number, entry, count, *sums in _sums(vectors, books, length).collect():
        parts[number][entry] = [total // count for total in sums[: parts[number].shape[1]]]
    return Codebooks(tuple(parts))


def compress_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
) -> DataFrame:
    """``vec_id``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` for every vector that can be coded.

    Components are scaled and rounded down to integers. The codebooks begin with
    the vectors of the smallest keys and are refined ``rounds`` times over all
    vectors. ``code`` has two hex digits for each part, ``error`` is the squared
    distance to the coded vector, ``label_error`` its sum over equal labels
    (nulls together).

    Vectors that are null or hold a null or non-finite component are left out.
    Those with components beyond 2**26 after scaling, or of another length than
    the vector of the smallest key, keep a row without code or error. Repeated
    rows are coded alike and count each time.
    """
    spark = vectors.sparkSession
    ship_to_executors(spark)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    named = vectors.where(F.col(vector).isNotNull() & usable)
    small = F.forall(vector, lambda x: F.abs(x.cast("double") * scale) < LARGEST)
    kept = checkpointed(named.select(F.col(key).alias("id"), F.col(label).alias("label"), F.when(small, whole).alias("units")))
    first = kept.where("size(units) > 0").orderBy("id", "units").select(F.size("units")).first()
    length = first[0] if first else 0
    coded_rows = F.coalesce(F.size("units") == length, F.lit(False)) & F.lit(length > 0)
    start = kept.where(coded_rows).orderBy("id", "units").limit(entries).select("units").collect()
    start = np.array([row[0] for row in start], np.int64).reshape(-1, max(length, 1))
    books = Codebooks(tuple(np.array_split(start, min(parts, max(length, 1)), axis=1)))
    if length:
        for _ in range(rounds):
            books = _refined(kept.where(coded_rows), books, length)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [nearest_entries(*pair) for pair in zip(books.split(_matrix(batch.column("units"), length)), books.parts)]
            codes = ["".join(f"{entry:02x}" for entry in own) for own in zip(*(best.tolist() for best, _ in pairs))]
            columns = [batch.column("id"), batch.column("label"), pa.array(codes, pa.string())]
            columns.append(pa.array(sum(error for _, error in pairs), pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, names=["id", "label", "code", "error"])

    kinds = [kept.schema[name].dataType.simpleString() for name in ("id", "label")]
    coded = kept.where(coded_rows).mapInArrow(assign, f"id {kinds[0]}, label {kinds[1]}, code string, error long")
    bare = kept.where(~coded_rows).select("id", "label", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error"))
    coded = checkpointed(coded.union(bare))
    totals = lookup(coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same_label"))
    return coded.join(totals, coded["label"].eqNullSafe(totals["same_label"])).select(
        F.col("id").alias(key), "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )
