"""Ordered scans per key that stay parallel when one key holds a large share of the rows.

A window ``partitionBy(key).orderBy(seq)`` sends every row of a key to one task.
When one sensor, shard or the whole table (a global order) holds a third of the
rows, that task holds a third of the data. The operators here split each key
into ranges of the order column ("buckets"), run the window inside each
(key, bucket) partition, and stitch buckets together through a small boundary
table with one row per non-empty (key, bucket). Every scan below is associative
(previous row, next row, running count, running max, last non-null value), so
the stitched result equals the single-partition window exactly.

Only keys that hold many rows are split (see :func:`plan_buckets`); each
other key is a single group, as in a plain window. The boundary table has one
row per (key, bucket), so it stays small whatever the number of keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 2_000_000
BUCKET = "_bucket"


def _as_list(x: str | Sequence[str] | None) -> list[str]:
    if x is None:
        return []
    return [x] if isinstance(x, str) else list(x)


# Keys are looked for among about this many sampled rows.
SAMPLE_ROWS = 500_000
# More hot keys than this and every key is split instead of listing them.
MAX_HOT_KEYS = 10_000
# A task sorts about this many rows, so that its memory stays the same however large the table is.
ROWS_PER_TASK = 400_000


@dataclass(frozen=True)
class Buckets:
    """How rows are cut into (key, bucket) groups.

    Hot keys are split into ranges of the order column,
    ``bucket = value - pmod(value, width)``; every other key is one group
    (bucket 0). With ``key=None`` every key is split.
    """

    column: str
    width: int
    key: str | None = None
    hot: tuple = ()
    # True when some row has so many copies that they must collapse before the shuffle.
    heavy_copies: bool = False
    # Partitions that the rows are dealt over; None leaves it to adaptive execution, for tables of a few tasks.
    partitions: int | None = None

    def expr(self) -> Column:
        c = F.col(self.column)
        ranged = c - F.pmod(c, F.lit(self.width).cast("bigint"))
        # Bucket 0 for unsplit keys, written as an expression of the row rather
        # than a literal: a literal would be folded away by the optimizer, and
        # the (key, bucket) partitioning would no longer be recognised by the
        # dedupe, window and join steps that share it.
        zero = F.pmod(c, F.lit(1).cast("bigint"))
        if self.key is None:
            return ranged
        if not self.hot:
            return zero
        return F.when(F.col(self.key).isin(list(self.hot)), ranged).otherwise(zero)

    def whole_key(self) -> Column:
        """True for rows whose key is a single group (not split into buckets)."""
        if self.key is None:
            return F.lit(False)
        if not self.hot:
            return F.lit(True)
        return ~F.col(self.key).isin(list(self.hot))


def bucket_width(lo: int, hi: int, n: int, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> int:
    """Width of seq ranges holding about ``rows_per_bucket`` of ``n`` rows spread over [lo, hi]."""
    pieces = max(1, -(-n // max(1, rows_per_bucket)))
    return max(1, -(-(hi - lo + 1) // pieces))


def column_stats(df: DataFrame, column: str = "seq") -> tuple[int, int, int] | None:
    """(minimum, maximum, non-null count) of ``column``, or None when it has no values.

    Computed on a one-column projection, so a Parquet scan reads only that column.
    """
    row = df.select(column).agg(F.min(column).alias("lo"), F.max(column).alias("hi"), F.count(column).alias("n")).first()
    if row is None or not row["n"]:
        return None
    return int(row["lo"]), int(row["hi"]), int(row["n"])


def merge_stats(*stats: tuple[int, int, int] | None) -> tuple[int, int, int] | None:
    """Statistics of the union of several inputs."""
    known = [s for s in stats if s is not None]
    if not known:
        return None
    return min(s[0] for s in known), max(s[1] for s in known), sum(s[2] for s in known)


def plan_buckets(
    df: DataFrame,
    column: str = "seq",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    key: str | None = None,
    stats: tuple[int, int, int] | None = None,
) -> Buckets:
    """Choose how to split ``df`` for ordered scans keyed by ``key`` (None: a single global order).

    The bucket width makes a bucket hold about ``rows_per_bucket`` rows over
    the whole table, so even a key holding every row is split into groups of
    that size. Keys estimated from a sample of about ``SAMPLE_ROWS`` rows to
    hold more than half of ``rows_per_bucket`` are split that way; every
    other key stays one group, which keeps the boundary tables tiny. The
    sample only steers the layout: results are exact for any choice. Only a
    few numbers and the bounded list of hot keys reach the driver.

    ``stats`` (minimum, maximum, count of ``column``) may come from a cheaper
    source such as the unfiltered table's order column; a superset range and
    a larger count only make buckets a little wider.
    """
    stats = stats or column_stats(df, column)
    if stats is None:
        return Buckets(column, 1, key)
    lo, hi, n = stats
    width = bucket_width(lo, hi, n, rows_per_bucket)
    partitions = -(-n // ROWS_PER_TASK) if n > 8 * ROWS_PER_TASK else None
    if n <= rows_per_bucket // 2:
        # Too few rows for any key or any row's copies to need splitting.
        return Buckets(column, width, key, partitions=partitions)
    frac = min(1.0, SAMPLE_ROWS / n)
    cols = [column] if key is None else [column, key]
    sampled = df.select(*cols).sample(False, frac, seed=17) if frac < 1.0 else df.select(*cols)
    floor = F.lit(max(1.0, rows_per_bucket / 2 * frac))
    heavy = sampled.groupBy(column).count().filter(F.col("count") >= floor).count() > 0
    if key is None:
        return Buckets(column, width, heavy_copies=heavy, partitions=partitions)
    hot = sampled.groupBy(key).count().filter(F.col("count") >= floor)
    if hot.count() > MAX_HOT_KEYS:
        return Buckets(column, width, heavy_copies=heavy, partitions=partitions)
    return Buckets(column, width, key, tuple(r[0] for r in hot.collect()), heavy, partitions)


def _order_key(order: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])


def with_bucket(df: DataFrame, buckets: Buckets) -> DataFrame:
    """Add the bucket column without moving rows."""
    return df.withColumn(BUCKET, buckets.expr())


def boundary_rows(df: DataFrame, buckets: Buckets) -> DataFrame:
    """The rows the boundary tables need, for the ``raw`` argument of the scans below.

    Only split keys need boundaries: a key that is one group is complete in
    its own window. The rows keep their place (no shuffle) and the boundary
    tables are aggregated from them map-side - copies of a row do not change a
    last, first, largest or in-force value - so the boundary branch shuffles
    one row per (key, bucket) and task instead of the whole input. With no
    split keys the filter is false and the optimizer drops the branch and its join.
    """
    rows = with_bucket(df, buckets)
    if buckets.key is None:
        return rows
    if not buckets.hot:
        return rows.filter(F.lit(False))
    return rows.filter(F.col(buckets.key).isin(list(buckets.hot)))


def bucketed(
    df: DataFrame, keys: Sequence[str], buckets: Buckets, partitions: int | None = None
) -> DataFrame:
    """Add the bucket column and hash-partition by (keys, bucket), the layout every scan here uses.

    The number of partitions follows from the number of rows. Adaptive execution
    would merge partitions by their compressed size, and millions of narrow rows
    fit into that. Stages that run Python per row pass an explicit count so that
    the work stays spread over all task slots.
    """
    partitions = partitions or buckets.partitions
    df = with_bucket(df, buckets)
    if partitions:
        return df.repartition(partitions, *keys, BUCKET)
    return df.repartition(*keys, BUCKET)


def dedupe_bucketed(df: DataFrame, keys: Sequence[str], order: str | Sequence[str] = "seq") -> DataFrame:
    """Drop redelivered copies (same ``order`` values) of rows carrying the bucket column.

    Copies share every column, so grouping on (keys, bucket, order) keeps one
    of each. On rows already partitioned by (keys, bucket) this needs no
    further shuffle; on unpartitioned rows the partial aggregate collapses
    copies inside each input task before they move.
    """
    return df.dropDuplicates([*_as_list(keys), BUCKET, *_as_list(order)])


def prepare_scan(
    df: DataFrame,
    keys: Sequence[str],
    buckets: Buckets,
    order: str | Sequence[str] = "seq",
    partitions: int | None = None,
) -> DataFrame:
    """Bucket, partition by (keys, bucket) and drop redelivered copies: the input every scan expects.

    Normally the copies are dropped inside the (keys, bucket) partitioning, so
    deduplication and the window share one shuffle. When the planning sample
    found a row with very many copies, they are collapsed map-side first (the
    dedupe's partial aggregate runs before any shuffle), at the price of a
    second exchange.
    """
    keys = _as_list(keys)
    partitions = partitions or buckets.partitions
    if buckets.heavy_copies:
        deduped = dedupe_bucketed(with_bucket(df, buckets), keys, order)
        if partitions:
            return deduped.repartition(partitions, *keys, BUCKET)
        return deduped.repartition(*keys, BUCKET)
    return dedupe_bucketed(bucketed(df, keys, buckets, partitions), keys, order)


def _inner_window(keys: list[str], order: list[str]):
    return Window.partitionBy(*keys, BUCKET).orderBy(*order)


def _bucket_window(keys: list[str]):
    w = Window.orderBy(BUCKET)
    return Window.partitionBy(*keys).orderBy(BUCKET) if keys else w


def previous_row(
    df: DataFrame, keys: Sequence[str], order: str | Sequence[str], cols: Sequence[str], name: str = "prev",
    raw: DataFrame | None = None,
) -> DataFrame:
    """Add struct column ``name`` holding ``cols`` of the previous row in ``order`` within ``keys``.

    Null for the first row of a key. ``df`` must carry the bucket column.
    """
    keys, order = _as_list(keys), _as_list(order)
    rec = F.struct(*[F.col(c) for c in cols])
    local = df.withColumn(name, F.lag(rec).over(_inner_window(keys, order)))
    # One max_by per column keeps the partial aggregate in fixed-width hash buffers.
    last = (df if raw is None else raw).groupBy(*keys, BUCKET).agg(
        *[F.max_by(F.col(c), _order_key(order)).alias(c) for c in cols]
    )
    last = last.select(*keys, BUCKET, F.struct(*[F.col(c) for c in cols]).alias("_last"))
    carry = last.select(*keys, BUCKET, F.lag("_last").over(_bucket_window(keys)).alias("_carry"))
    return (
        local.join(carry, [*keys, BUCKET], "left")
        .withColumn(name, F.coalesce(F.col(name), F.col("_carry")))
        .drop("_carry")
    )


def next_row(
    df: DataFrame, keys: Sequence[str], order: str | Sequence[str], cols: Sequence[str], name: str = "next",
    raw: DataFrame | None = None,
) -> DataFrame:
    """Add struct column ``name`` holding ``cols`` of the next row in ``order`` within ``keys``."""
    keys, order = _as_list(keys), _as_list(order)
    rec = F.struct(*[F.col(c) for c in cols])
    local = df.withColumn(name, F.lead(rec).over(_inner_window(keys, order)))
    first = (df if raw is None else raw).groupBy(*keys, BUCKET).agg(
        *[F.min_by(F.col(c), _order_key(order)).alias(c) for c in cols]
    )
    first = first.select(*keys, BUCKET, F.struct(*[F.col(c) for c in cols]).alias("_first"))
    carry = first.select(*keys, BUCKET, F.lead("_first").over(_bucket_window(keys)).alias("_carry"))
    return (
        local.join(carry, [*keys, BUCKET], "left")
        .withColumn(name, F.coalesce(F.col(name), F.col("_carry")))
        .drop("_carry")
    )


def running_count(
    df: DataFrame, keys: Sequence[str], order: str | Sequence[str], name: str, raw: DataFrame | None = None
) -> DataFrame:
    """Add ``name``, the 1-based position of each row in ``order`` within ``keys``.

    With ``raw`` the bucket sizes are exact distinct counts of ``order`` over
    the un-deduplicated rows, which shuffles only the key, bucket and order columns.
    """
    keys, order = _as_list(keys), _as_list(order)
    local = df.withColumn(name, F.row_number().over(_inner_window(keys, order)).cast("bigint"))
    if raw is None:
        sizes = df.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    else:
        sizes = raw.groupBy(*keys, BUCKET).agg(F.count_distinct(*[F.col(c) for c in order]).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(BUCKET) if keys else Window.orderBy(BUCKET)
    carry = sizes.select(
        *keys,
        BUCKET,
        F.coalesce(F.sum("_n").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    return (
        local.join(carry, [*keys, BUCKET], "left")
        .withColumn(name, (F.col(name) + F.coalesce(F.col("_off"), F.lit(0))).cast("bigint"))
        .drop("_off")
    )


def running_max_before(
    df: DataFrame, keys: Sequence[str], order: str | Sequence[str], col: str, name: str,
    raw: DataFrame | None = None,
) -> DataFrame:
    """Add ``name``, the largest ``col`` over earlier rows in ``order`` within ``keys`` (null for the first)."""
    keys, order = _as_list(keys), _as_list(order)
    w = _inner_window(keys, order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn(name, F.max(col).over(w))
    tops = (df if raw is None else raw).groupBy(*keys, BUCKET).agg(F.max(col).alias("_top"))
    before = (Window.partitionBy(*keys).orderBy(BUCKET) if keys else Window.orderBy(BUCKET)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = tops.select(*keys, BUCKET, F.max("_top").over(before).alias("_carry"))
    return (
        local.join(carry, [*keys, BUCKET], "left")
        .withColumn(name, F.greatest(F.col(name), F.col("_carry")))
        .drop("_carry")
    )


def last_value_so_far(
    df: DataFrame, keys: Sequence[str], order: str | Sequence[str], col: str, name: str,
    raw: DataFrame | None = None,
) -> DataFrame:
    """Add ``name``, the last non-null ``col`` at or before each row in ``order`` within ``keys``.

    This is the as-of lookup: interleave control rows (carrying ``col``) with
    data rows (``col`` null) and each data row sees the control value in force.
    """
    keys, order = _as_list(keys), _as_list(order)
    w = _inner_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumn(name, F.last(col, ignorenulls=True).over(w))
    # One row per (key, bucket) present in ``df``, holding the bucket's last
    # non-null value or null; max_by skips rows whose ordering value is null.
    lasts = (df if raw is None else raw).groupBy(*keys, BUCKET).agg(
        F.max_by(F.col(col), F.when(F.col(col).isNotNull(), _order_key(order))).alias("_last")
    )
    before = (Window.partitionBy(*keys).orderBy(BUCKET) if keys else Window.orderBy(BUCKET)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = lasts.select(*keys, BUCKET, F.last("_last", ignorenulls=True).over(before).alias("_carry"))
    return (
        local.join(carry, [*keys, BUCKET], "left")
        .withColumn(name, F.coalesce(F.col(name), F.col("_carry")))
        .drop("_carry")
    )
