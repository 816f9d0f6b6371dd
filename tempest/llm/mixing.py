"""A training order whose source mix changes over time: weight schedules, token demand and positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempest.llm.common import WORD, add_running_total, lookup

# A schedule is a list of (time, weight) knots from time 0 to 1, linear in between.
Schedule = Sequence[tuple[float, float]]

# One schedule for each weight of WEIGHTS: heavy sources fade, light ones stay, middling ones grow.
WEIGHTS = (3.0, 1.0, 2.0)
SCHEDULES: tuple[Schedule, ...] = (
    ((0.0, 1.5), (1.0, 0.5)),
    ((0.0, 1.0), (1.0, 1.0)),
    ((0.0, 0.5), (0.5, 0.75), (1.0, 2.0)),
)


def word_count(text: str = "text") -> Column:
    """Words of a text; 0 where it is null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def demand_time(share: Column, schedule: Schedule) -> Column:
    """The time at which a source that follows ``schedule`` has been asked for ``share`` (0 to 1) of its words.

    The area under the schedule up to a time is the demand up to then. Within
    two knots it is a quadratic of the time, solved here for the time.
    """
    if len(schedule) < 2 or schedule[0][0] != 0 or schedule[-1][0] != 1:
        raise ValueError("a schedule runs from time 0 to time 1")
    areas = [(t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:])]
    if min(w for _, w in schedule) < 0 or min(t1 - t0 for (t0, _), (t1, _) in zip(schedule, schedule[1:])) <= 0:
        raise ValueError("times must rise and weights must not be negative")
    if sum(areas) <= 0:
        raise ValueError("a schedule needs some weight")
    wanted = share * sum(areas)
    time, start = None, 0.0
    for ((t0, w0), (t1, w1)), area in zip(zip(schedule, schedule[1:]), areas):
        if area == 0:
            continue
        into = F.greatest(wanted - start, F.lit(0.0))
        slope = (w1 - w0) / (t1 - t0)
        root = F.sqrt(F.greatest(F.lit(w0 * w0) + 2 * slope * into, F.lit(0.0)))
        at = F.when(into <= 0, F.lit(t0)).otherwise(F.least(F.lit(t0) + 2 * into / (root + w0), F.lit(t1)))
        start += area
        time = F.when(wanted < start, at) if time is None else time.when(wanted < start, at)
    return time.otherwise(F.lit(1.0))


def source_targets(docs: DataFrame, weights: Sequence[float], total: float, repeats: float) -> DataFrame:
    """Words to take from each source: (source, source_size, target, place).

    Sources in code-point order, null last, take the ``weights`` in turn and
    share ``total`` times all words by them. No source gives more than
    ``repeats`` times its words; what that leaves is shared again among the
    others until none is above its limit. That end is found in one step: with
    sources in order of limit over weight, the first ones are full and the rest
    share what remains. One row for each source goes through one task here.
    """
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (
        sizes.withColumn("place", place)
        .withColumn("weight", F.get(cycle, F.col("place") % len(weights)))
        .withColumn("limit", F.col("source_size") * float(repeats))
        .withColumn("wanted", F.sum("source_size").over(every) * float(total))
    )
    fullest = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    full_before = F.coalesce(F.sum("limit").over(fullest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(fullest.rowsBetween(0, Window.unboundedFollowing))
    levelled = ranked.withColumn("level", (F.col("wanted") - full_before) / open_weight)
    open_from = F.when(
        F.col("level") * F.col("weight") <= F.col("limit"),
        F.struct((F.col("limit") / F.col("weight")).alias("fill"), "level"),
    )
    open_level = F.min(open_from).over(every)["level"]
    share = F.coalesce(open_level * F.col("weight"), F.col("limit"))
    return levelled.select("source", "source_size", F.least(share, F.col("limit")).alias("target"), "place")


def curriculum_positions(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    schedules: Sequence[Schedule] = SCHEDULES,
    total: float = 1.5,
    repeats: int = 2,
) -> DataFrame:
    """Add ``source_size``, ``target``, ``taken`` and ``positions`` to documents with ``doc_id, source, size``.

    A source reads its documents in hash order, over again when its target asks
    for more than it has, and stops at the document that brings it nearest to
    the target. ``positions`` holds the training time (0 to 1) of every reading:
    the time at which the source's schedule has asked for the words before it.
    ``taken`` counts the words of all readings. Documents without words, and
    those past the target, have no position. Equal rows are interchangeable.
    """
    targets = lookup(source_targets(docs, weights, total, repeats).withColumnRenamed("source", "plan_source"))
    planned = docs.join(targets, docs["source"].eqNullSafe(targets["plan_source"])).drop("plan_source")
    placed = add_running_total(planned, "place", F.xxhash64("doc_id", "size"), F.col("size"), "words_before")
    size, target = F.col("size"), F.col("target")

    def reading(number: int) -> Column:
        start = F.col("words_before") + F.col("source_size") * number
        share = start / F.nullif(target, F.lit(0.0))
        time = F.lit(None).cast("double")
        for k, schedule in enumerate(schedules):
            time = F.when(F.col("place") % len(schedules) == k, demand_time(share, schedule)).otherwise(time)
        return F.when((size > 0) & (start + size / 2 < target), time)

    positions = F.array_compact(F.array(*[reading(k) for k in range(repeats)]))
    return (
        placed.withColumn("positions", positions)
        .withColumn("taken", F.size("positions") * size)
        .drop("words_before", "place")
    )


def in_training_order(mixed: DataFrame) -> DataFrame:
    """One row for each reading, sorted over the whole table by its ``position``."""
    return mixed.withColumn("position", F.explode("positions")).drop("positions").orderBy("position", "doc_id")
