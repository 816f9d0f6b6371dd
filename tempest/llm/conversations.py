"""Repair of conversations whose turns are blank, repeated, cut off or out of turn, at the least cost.

A repaired conversation is an optional system turn and then pairs of a user's
and an assistant's turn. Dynamic programming finds what each place of a
conversation costs from there on; all cheapest edits together form a graph. Its
nodes are ranked by the letters of the edits ahead, over one letter, then two,
four and so on, each rank made from two of half the length. The ranks tell which
of several cheapest repairs comes first in the alphabet, and pointers that are
doubled in the same way spell it out.

Conversations are worked on in pieces of at most 4,096 turns, so a very long one
is spread over the cluster; only a few numbers for each piece meet in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempest.llm.common import checkpointed, lookup
from tempest.session import ship_to_executors

# Two to this power are the turns of a piece, at most.
PIECE_BITS = 12
# Edits in the order of their letters: delete, insert an empty turn, keep, change the role. The last closes a conversation.
LETTERS = "DIKR$"
DELETE_COST, INSERT_COST, ROLE_COST, CUT_COST = 3, 2, 2, 1
NEVER = 1 << 40

# States between turns: nothing yet, after a system, a user's or an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
SPEAKER = np.array([USER, USER, ASSISTANT, USER])
# A turn's symbol is its role's initial (s, u, a, another) times three, plus 1 if it must go or 2 if it is cut off.
CLOSE, END = 12, 13


def _edit_table() -> tuple[np.ndarray, np.ndarray]:
    """Next state and cost by symbol, state and letter; inserting is left to the search."""
    after = np.zeros((14, 4, 5), np.int64)
    cost = np.full((14, 4, 5), NEVER)
    for initial in range(4):
        for fault in range(3):
            for state in range(4):
                own, extra = initial * 3 + fault, CUT_COST * (fault == 2)
                after[own, state, 0], cost[own, state, 0] = state, DELETE_COST
                if fault != 1:
                    after[own, state, 3], cost[own, state, 3] = SPEAKER[state], ROLE_COST + extra
                    if initial + 1 == SPEAKER[state] or (initial == 0 and state == START):
                        after[own, state, 2], cost[own, state, 2] = initial + 1, extra
    for state in (START, ASSISTANT):
        after[CLOSE, state, 4], cost[CLOSE, state, 4] = state, 0
    return after, cost


AFTER, COST = _edit_table()
_ARCS = [
    [[(int(AFTER[own, state, k]), int(COST[own, state, k])) for k in range(5) if COST[own, state, k] < NEVER] for state in range(4)]
    for own in range(14)
]


def costs_ahead(symbols: list[int], end: list[int]) -> tuple[list[list[int]], list[list[int]]]:
    """For each turn and state the least cost from there to the end: with, and without, an insertion before the turn."""
    free, bound = [end], [end]
    for symbol in reversed(symbols):
        ahead = free[-1]
        own = [min([cost + ahead[state] for state, cost in arcs], default=NEVER) for arcs in _ARCS[symbol]]
        bound.append(own)
        free.append([min(own[state], INSERT_COST + own[SPEAKER[state]]) for state in range(4)])
    return free[::-1], bound[::-1]


def least_paths(symbols: np.ndarray, free: np.ndarray, bound: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the node at each of ``starts``, the letters of its least cheapest path (by step), and the nodes it ends in.

    Node 8 * turn + 2 * state + 1 is one that has an insertion behind it.
    """
    turns, states = np.arange(len(symbols))[:, None], np.arange(4)[None, :]
    target = np.minimum(turns + 1, len(symbols) - 1)[:, :, None]
    after, cost = AFTER[symbols], COST[symbols]
    least = (cost + free[target, after] == bound[:, :, None]) & (cost < NEVER) & (bound < NEVER)[:, :, None]
    best = np.zeros((len(symbols), 4, 2, 5), bool)
    leads = np.zeros((len(symbols), 4, 2, 5), np.int64)
    best[:, :, 1], leads[:, :, 1] = least, 8 * target + 2 * after
    best[:, :, 0], leads[:, :, 0] = least & (bound == free)[:, :, None], leads[:, :, 1]
    inserted = INSERT_COST + bound[turns, SPEAKER[states]]
    best[:, :, 0, 1] = (inserted == free) & (free < NEVER) & (symbols != END)[:, None]
    leads[:, :, 0, 1] = 8 * turns + 2 * SPEAKER[states] + 1
    best, leads = best.reshape(-1, 5), leads.reshape(-1, 5)
    ends = ~best.any(axis=1)
    nodes = np.arange(len(best))
    # Rank nodes by the next letter, then by twice as many letters each time, until nothing is left to tell apart.
    first = best.argmax(axis=1)
    rank, jump = np.where(ends, 0, first + 1), np.where(ends, nodes, leads[nodes, first])
    while not ends[jump].all():
        rank = np.unique(rank * len(nodes) + rank[jump], return_inverse=True)[1]
        jump = jump[jump]
    # The letter of an edit decides first, then the rank of the node it leads to.
    order = np.where(best, np.arange(5) * (len(nodes) + 1) + rank[leads], 6 * (len(nodes) + 1))
    chosen = order.argmin(axis=1)
    step = np.where(ends, nodes, leads[nodes, chosen])
    path = starts[:, None]
    while not ends[path[:, -1]].all():
        path = np.concatenate([path, step[path]], axis=1)
        step = step[step]
    return np.where(ends[path], -1, chosen[path]), path[:, -1]


def _costs_between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each piece the least cost from every state before it to every state after it."""
    for batch in batches:
        tables = []
        for symbols in batch.column("symbols").to_pylist():
            ends = ([NEVER * (state != end) for state in range(4)] for end in range(4))
            tables.append([min(cost, NEVER) for end in ends for cost in costs_ahead(symbols, end)[0][0]])
        columns = [batch.column("conv_id"), batch.column("piece"), pa.array(tables, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "piece", "between"])


def _ends_of_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each state at the end of a piece costs from there on, from the tables of the pieces behind it."""
    for batch in batches:
        ends = []
        for pieces in batch.column("pieces").to_pylist():
            end, own = [0] * 4, []
            for piece in reversed(pieces):
                own.append({"piece": piece["piece"], "end": end})
                rows = [piece["between"][4 * k : 4 * k + 4] for k in range(4)]
                end = [min(NEVER, *(rows[k][state] + end[k] for k in range(4))) for state in range(4)]
            ends.append(own)
        kind = pa.list_(pa.struct([("piece", pa.int64()), ("end", pa.list_(pa.int64()))]))
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(ends, kind)], names=["conv_id", "ends"])


def _paths_of_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each piece its edits and last state after every state that can precede it, and the cost from state 0."""
    for batch in batches:
        pieces, ends = batch.column("symbols").to_pylist(), batch.column("end").to_pylist()
        found = [costs_ahead(symbols, end or [0] * 4) for symbols, end in zip(pieces, ends)]
        symbols = np.array([symbol for own in pieces for symbol in [*own, END]], np.int64)
        firsts = np.cumsum([0] + [len(own) + 1 for own in pieces[:-1]])
        free, bound = (np.array([row for own in found for row in own[k]], np.int64) for k in (0, 1))
        starts = (8 * firsts[:, None] + 2 * np.arange(4)).ravel()
        letters, last = least_paths(symbols, free, bound, starts)
        texts = ["".join(LETTERS[k] for k in row[row >= 0]) for row in letters]
        states = (last % 8 // 2).tolist()
        columns = [batch.column("conv_id"), batch.column("piece"), batch.column("places")]
        columns.append(pa.array([texts[k : k + 4] for k in range(0, len(texts), 4)], pa.list_(pa.string())))
        columns.append(pa.array([states[k : k + 4] for k in range(0, len(states), 4)], pa.list_(pa.int32())))
        columns.append(pa.array([own[0][0][START] for own in found], pa.int64()))
        yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "piece", "places", "edits", "last", "cost"])


def _states_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state before each piece, from the last states of the pieces in front of it."""
    for batch in batches:
        states = []
        for pieces in batch.column("pieces").to_pylist():
            state, own = START, []
            for piece in pieces:
                own.append({"piece": piece["piece"], "state": state})
                state = piece["last"][state]
            states.append(own)
        kind = pa.list_(pa.struct([("piece", pa.int64()), ("state", pa.int32())]))
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(states, kind)], names=["conv_id", "states"])


def _edited_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each turn that stays or comes in: its place, its number there, and its new role (null: its own)."""
    for batch in batches:
        rows = []
        columns = (batch.column(name).to_pylist() for name in ("conv_id", "places", "edits", "state", "roles"))
        for conversation, places, edits, state, roles in zip(*columns):
            turn = 0
            for letter in edits:
                place = places[min(turn, len(places) - 1)]
                if letter in "IR":
                    state = int(SPEAKER[state])
                    role = "user" if state == USER else "assistant"
                    rows.append((conversation, place, (0 if turn < len(places) else 2) if letter == "I" else 1, role))
                elif letter == "K":
                    state = roles[turn] + 1
                    rows.append((conversation, place, 1, None))
                turn += letter != "I"
        kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.int32(), pa.string()]
        values = zip(*rows) if rows else ([],) * 4
        yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], names=["conv_id", "place", "step", "role"])


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with ``place``, which rises by conversation and turn, and ``fault``.

    Turns without a number come first; those with the same are ordered by role
    and text. A fault is ``blank``, ``duplicate`` (role and text came before),
    ``truncated`` (no full stop, exclamation or question mark at the end) or null.
    """
    text = F.coalesce("text", F.lit(" "))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"))
    rows = rows.withColumn("hash", F.xxhash64("text"))
    # Equal rows may change places, so a number of their own spreads even a third of all rows.
    rows = rows.withColumn("spread", F.monotonically_increasing_id() % 1024)
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", F.substring("text", 1, 200), "hash", "spread"]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("spread")
    placed = checkpointed(placed.withColumn("place", F.monotonically_increasing_id()))
    same = placed.groupBy("conv_id", "role", "hash").agg(F.min("place").alias("first_place"), F.count(F.lit(1)).alias("copies"))
    placed = placed.join(lookup(same.where("copies > 1").drop("copies")), ["conv_id", "role", "hash"], "left")
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("place") > F.col("first_place"), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return placed.select("conv_id", "place", "turn", "role", "text", fault.alias("fault"))


def _initial(role: Column) -> Column:
    place = F.instr(F.lit("sua"), F.substring(role, 1, 1))
    return F.when((place == 0) | (role == ""), 3).otherwise(place - 1)


def repair_edits(ordered: DataFrame) -> DataFrame:
    """Pieces (conv_id, piece, places, roles, edits, state, cost) with the cheapest edits of ordered turns.

    The first piece of a conversation has the cost of all. ``state`` is the one before the piece.
    """
    fault = F.when(F.col("fault").isin("blank", "duplicate"), 1).when(F.col("fault") == "truncated", 2).otherwise(0)
    marked = ordered.select("conv_id", "place", _initial(F.col("role")).alias("initial"), fault.alias("kind"))
    rows = F.array_sort(F.collect_list(F.struct("place", "initial", "kind")))
    pieces = marked.groupBy("conv_id", F.shiftright("place", PIECE_BITS).alias("piece")).agg(rows.alias("rows"))
    spans = pieces.groupBy("conv_id").agg(F.max("piece").alias("final"), F.count(F.lit(1)).alias("number"))
    symbols = F.transform("rows", lambda row: row["initial"] * 3 + row["kind"])
    closed = F.when(F.col("piece") == F.col("final"), F.concat(symbols, F.array(F.lit(CLOSE)))).otherwise(symbols)
    pieces = checkpointed(
        pieces.join(spans, "conv_id").select(
            "conv_id", "piece", "number", closed.alias("symbols"), F.col("rows.place").alias("places"), F.col("rows.initial").alias("roles")
        )
    )
    key = ordered.schema["conv_id"].dataType.simpleString()

    def together(table: DataFrame, column: str) -> DataFrame:
        return table.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("piece", column))).alias("pieces"))

    between = pieces.where("number > 1").mapInArrow(_costs_between, f"conv_id {key}, piece long, between array<long>")
    ends = together(between, "between").mapInArrow(_ends_of_pieces, f"conv_id {key}, ends array<struct<piece: long, end: array<long>>>")
    solved = pieces.join(ends.select("conv_id", F.inline("ends")), ["conv_id", "piece"], "left").mapInArrow(
        _paths_of_pieces, f"conv_id {key}, piece long, places array<long>, edits array<string>, last array<int>, cost long"
    )
    solved = checkpointed(solved)
    several = solved.join(pieces.where("number > 1").select("conv_id", "piece"), ["conv_id", "piece"], "left_semi")
    states = together(several, "last").mapInArrow(_states_before, f"conv_id {key}, states array<struct<piece: long, state: int>>")
    joined = solved.join(states.select("conv_id", F.inline("states")), ["conv_id", "piece"], "left")
    joined = joined.withColumn("state", F.coalesce("state", F.lit(START))).withColumn("edits", F.get("edits", F.col("state")))
    return joined.join(pieces.select("conv_id", "piece", "roles"), ["conv_id", "piece"])


def repaired_turns(ordered: DataFrame, edits: DataFrame) -> DataFrame:
    """``conv_id, place, step, role, text`` of the turns of all repaired conversations, in order of place and step."""
    key = ordered.schema["conv_id"].dataType.simpleString()
    changed = edits.select("conv_id", "places", "edits", "state", "roles").mapInArrow(
        _edited_turns, f"conv_id {key}, place long, step int, role string"
    )
    own = ordered.select("place", F.col("role").alias("own_role"), "text")
    text = F.when(F.col("step") == 1, F.col("text")).otherwise("")
    return changed.join(own, "place").select(
        "conv_id", "place", "step", F.coalesce("role", "own_role").alias("role"), text.alias("text")
    )


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines; a hash is fed line by line, so no conversation is held as a whole."""
    current, digest = None, None
    for batch in batches:
        done = []
        for conversation, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
            if digest is not None and conversation == current:
                digest.update(b"\n")
            else:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conversation, hashlib.sha256()
            digest.update(line.encode())
        yield _digests(done, batch.schema.field("conv_id").type)
        kind = batch.schema.field("conv_id").type
    if digest is not None:
        yield _digests([(current, digest.hexdigest())], kind)


def _digests(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    ids, digests = zip(*rows) if rows else ([], [])
    return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(digests, pa.string())], names=["conv_id", "sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its ``role:text`` lines. A conversation is hashed in one task, as the hash asks."""
    key = repaired.schema["conv_id"].dataType.simpleString()
    lines = repaired.select("conv_id", "place", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select("conv_id", "line")
    return lines.mapInArrow(_hash_lines, f"conv_id {key}, sha256 string")


def _roles_out_of_turn(edits: DataFrame) -> DataFrame:
    """Neighbouring turns of each conversation that are not system-user, user-assistant or assistant-user."""

    def wrong(one: Column, two: Column) -> Column:
        return (~(one * 4 + two).isin(1, 6, 9)).cast("long")

    pairs = F.zip_with(F.slice("roles", 1, F.size("roles") - 1), F.slice("roles", 2, F.size("roles")), wrong)
    inner = F.aggregate(pairs, F.lit(0).cast("long"), lambda total, own: total + own)
    ends = F.struct("piece", inner.alias("inner"), F.get("roles", F.lit(0)).alias("head"), F.element_at("roles", -1).alias("tail"))
    pieces = F.array_sort(F.collect_list(ends))
    first = F.struct(F.lit(0).cast("long").alias("total"), F.lit(-1).alias("tail"))

    def add(state: Column, piece: Column) -> Column:
        seam = F.when(state["tail"] < 0, F.lit(0).cast("long")).otherwise(wrong(state["tail"], piece["head"]))
        return F.struct((state["total"] + piece["inner"] + seam).alias("total"), piece["tail"].alias("tail"))

    return edits.groupBy("conv_id").agg(F.aggregate(pieces, first, add)["total"].alias("illegal"))


def conversation_audit(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cheapest repair and a digest of the result.

    ``gaps`` counts turn numbers that are missing between the smallest and the
    largest; ``blank``, ``duplicate`` and ``truncated`` each turn's first fault;
    ``illegal`` neighbours whose roles cannot follow each other. ``cost`` and
    ``audit`` (D delete, I insert, K keep, R change the role) are those of the
    cheapest repair that comes first in the alphabet. Null roles and texts count
    as a space. Other columns are left out; an empty table gives none.
    """
    ship_to_executors(turns.sparkSession)
    ordered = checkpointed(ordered_turns(turns))
    edits = checkpointed(repair_edits(ordered))
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = ordered.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"))
    kinds = ("blank", "duplicate", "truncated")
    faults = ordered.groupBy("conv_id").agg(*(F.count_if(F.col("fault") == kind).alias(kind) for kind in kinds))
    in_order = F.array_sort(F.collect_list(F.struct("piece", "edits")))
    audits = edits.groupBy("conv_id").agg(
        F.min_by("cost", "piece").alias("cost"), F.translate(F.array_join(in_order["edits"], ""), "$", "").alias("audit")
    )
    digests = conversation_digests(repaired_turns(ordered, edits))
    joined = counts.join(faults, "conv_id").join(_roles_out_of_turn(edits), "conv_id").join(audits, "conv_id")
    joined = joined.join(digests, "conv_id", "left")
    empty = F.lit(hashlib.sha256().hexdigest())
    return joined.select(
        "conv_id", "gaps", *kinds, "illegal", "cost", "audit", F.coalesce("sha256", empty).alias("repaired_sha256")
    )
