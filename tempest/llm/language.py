"""Language identification by interpolated Kneser-Ney models of characters, one for each language.

The counts are those of all training documents: Spark adds up their runs of four
characters and derives the shorter ones. The model is a set of sorted hash
arrays. A hash has a fixed range, which bounds the model whatever the corpus
and however many languages there are; runs that share a hash share their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempest.llm.common import checkpointed
from tempest.session import ship_to_executors

ORDER = 4
# Hashes of one order, over all languages: at most so many entries of 12 bytes each.
SLOTS = 1 << 22
FACTOR = 1_000_003
# The share of right texts that calibration lets a model reject.
REJECTED_SHARE = 0.005
# Log chances that a model remembers, over all languages.
REMEMBERED = 1 << 22
# Characters worked on at a time.
PIECE = 1 << 20
SPACE = 32
# The model that counts all texts; 0 and 1 each leave out the half that they are to read.
WHOLE = 2
# Keys of the models' tables: hashes of runs and of their contexts, low counts of runs, and letters.
RUN, CONTEXT, RARE, LETTER = range(4)


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For each code point its small letter, or a space for anything but letters."""
    table = np.full(0x110000, SPACE, np.int32)
    for code in range(0x33480):
        if chr(code).isalpha():
            small = chr(code).lower()
            table[code] = ord(small) if len(small) == 1 else code
    return table


def letter_runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``ORDER`` characters of all texts as rows of code points, and the index of the text that each is from.

    Texts become small letters with one space between words, before the first
    and after the last. A run ends at every letter and every space after one.
    """
    # The character added to each text ends its last word.
    codes = np.frombuffer("".join((text or "") + " " for text in texts).encode("utf-32-le", "replace"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(text or "") + 1 for text in texts])
    letters = letter_table()[codes]
    kept = np.ones(len(letters), bool)
    kept[1:] = (letters[1:] != SPACE) | (letters[:-1] != SPACE)
    kept[:1] = letters[:1] != SPACE
    letters, owner = letters[kept], owner[kept]
    padded = np.concatenate([np.full(ORDER - 1, SPACE, np.int32), letters])
    runs = np.lib.stride_tricks.sliding_window_view(padded, ORDER)[: len(letters)].copy()
    # Nothing before a text's own first letter belongs to it.
    sizes = np.bincount(owner, minlength=len(texts))
    firsts = np.cumsum(sizes) - sizes
    for place in range(ORDER - 1):
        runs[firsts[sizes > place] + place, : ORDER - 1 - place] = SPACE
    return runs, owner


def _hashes(runs: np.ndarray, language: int) -> np.ndarray:
    value = np.full(len(runs), language + 1, np.int64)
    for k in range(runs.shape[1]):
        value = (value * FACTOR + runs[:, k]) % (2**31 - 1)
    return value % SLOTS


def _hash_column(run: Column, length: int, language: Column) -> Column:
    value = (language + 1).cast("long")
    for k in range(1, length + 1):
        value = (value * FACTOR + F.ascii(F.substring(run, k, 1))) % (2**31 - 1)
    return value % SLOTS


def in_pieces(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """All texts, about ``PIECE`` characters at a time, as indexes and texts; a longer one is cut and comes in several."""
    numbers, parts, size = [], [], 0
    for number, text in enumerate(texts):
        for start in range(0, len(text or ""), PIECE):
            part = text[start : start + PIECE]
            if parts and size + len(part) > PIECE:
                yield numbers, parts
                numbers, parts, size = [], [], 0
            numbers.append(number)
            parts.append(part)
            size += len(part)
    if parts:
        yield numbers, parts


@dataclass
class Counts:
    """Sorted hashes with a count for each."""

    keys: np.ndarray
    values: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(hashes))
        place = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[place] == hashes, self.values[place], 0).astype(np.float64)


class RememberedChances:
    """Log chances of runs met before, one run for each place of a table of fixed size; a new run takes the place of an old one."""

    def __init__(self, languages: int):
        self.bits = max(REMEMBERED // max(languages, 1), 2).bit_length() - 1
        self.keys = np.zeros(1 << self.bits, np.uint64)
        # 0 marks an empty place, except where key 0 itself belongs. This one belongs elsewhere.
        self.keys[0] = 1 << 63
        self.logs = np.zeros((languages, 1 << self.bits))

    def places(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def keep(self, keys: np.ndarray, logs: np.ndarray) -> None:
        places, chosen = np.unique(self.places(keys), return_index=True)
        self.keys[places] = keys[chosen]
        self.logs[:, places] = logs[:, chosen]


@dataclass
class LanguageModels:
    """Counts of runs, of what follows each context, and of the different letters that follow it, by order."""

    languages: list[str]
    runs: list[Counts]
    totals: list[Counts]
    kinds: list[Counts]
    discounts: list[float]
    letters: int
    limits: dict[str, float] = field(default_factory=dict)

    def log_chances(self, runs: np.ndarray, language: int) -> np.ndarray:
        """Log2 chance of each run's last character after the ones before it."""
        chance = np.full(len(runs), 1.0 / (self.letters + 1))
        for order in range(1, ORDER + 1):
            seen = self.runs[order - 1].of(_hashes(runs[:, ORDER - order :], language))
            context = _hashes(runs[:, ORDER - order : ORDER - 1], language)
            total, kinds = self.totals[order - 1].of(context), self.kinds[order - 1].of(context)
            discount = self.discounts[order - 1]
            own = (np.maximum(seen - discount, 0) + discount * kinds * chance) / np.maximum(total, 1)
            chance = np.where(total > 0, own, chance)
        return np.log2(np.clip(chance, 1e-12, 1.0))

    def bits_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits of every text under every model (texts by languages), and the number of its characters."""
        runs, owner = letter_runs(texts)
        sizes = np.bincount(owner, minlength=len(texts))
        packed = np.zeros(len(runs), np.uint64)
        for k in range(ORDER):
            packed = packed * np.uint64(0x9E3779B97F4A7C15) + runs[:, k].astype(np.uint64) + np.uint64(1)
        # Texts repeat their runs often, so most are remembered, and each different new one is looked up once.
        known = self.remembered
        places = known.places(packed)
        new = np.flatnonzero(known.keys[places] != packed)
        keys, first, again = np.unique(packed[new], return_index=True, return_inverse=True)
        logs = np.empty((len(self.languages), len(keys)))
        bits = np.empty((len(texts), len(self.languages)))
        for language in range(len(self.languages)):
            logs[language] = self.log_chances(runs[new[first]], language)
            chances = known.logs[language][places]
            chances[new] = logs[language][again]
            bits[:, language] = -np.bincount(owner, chances, len(texts))
        known.keep(keys, logs)
        return bits, sizes

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Bits for each character under every model (texts by languages), and the number of characters."""
        bits, sizes = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        for numbers, parts in in_pieces(texts):
            own, own_sizes = self.bits_of(parts)
            np.add.at(bits, numbers, own)
            np.add.at(sizes, numbers, own_sizes)
        return bits / np.maximum(sizes, 1)[:, None], sizes

    @cached_property
    def remembered(self) -> RememberedChances:
        return RememberedChances(len(self.languages))

    @cached_property
    def accepted_bits(self) -> np.ndarray:
        return np.array([self.limits.get(name, np.inf) for name in self.languages])


def _different_runs(runs: np.ndarray) -> tuple[str, np.ndarray]:
    """The different runs, one after the other as text, and how often each occurs."""
    if runs.size and runs.max() < 1 << 16:
        # Four such characters fit into one number, which sorts much faster than bytes.
        packed, number = np.unique(_packed(runs, 16), return_counts=True)
        codes = (packed[:, None] >> np.arange(16 * (ORDER - 1), -1, -16, dtype=np.uint64)) & np.uint64(0xFFFF)
        return codes.astype("<u4").tobytes().decode("utf-32-le"), number
    unique, number = np.unique(runs.view(f"V{4 * ORDER}").ravel(), return_counts=True)
    return unique.tobytes().decode("utf-32-le"), number


def _packed(runs: np.ndarray, bits: int) -> np.ndarray:
    packed = np.zeros(len(runs), np.uint64)
    for k in range(ORDER):
        packed = (packed << np.uint64(bits)) | runs[:, k].astype(np.uint64)
    return packed


def _count_runs(docs: DataFrame) -> DataFrame:
    """(language, run, first, second) over whole texts: the run's count in either half, added up within every batch before anything is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Each half of a language's texts is counted apart.
            groups = np.array(batch.column("language").to_pylist(), np.int64) * 2 + np.array(batch.column("half").to_pylist(), np.int64)
            for numbers, texts in in_pieces(batch.column("text").to_pylist()):
                all_runs, owner = letter_runs(texts)
                spoken = groups[numbers][owner]
                for group in np.unique(spoken).tolist():
                    data, number = _different_runs(all_runs[spoken == group])
                    names = [data[k : k + ORDER] for k in range(0, len(data), ORDER)]
                    half, language = (pa.array([value] * len(names), pa.int32()) for value in (group % 2, group // 2))
                    columns = [half, language, pa.array(names), pa.array(number, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, names=["half", "language", "run", "n"])

    counted = docs.select("half", "language", "text").mapInArrow(count, "half int, language int, run string, n long")
    halves = [F.sum(F.when(F.col("half") == half, F.col("n")).otherwise(0)).alias(name) for half, name in enumerate(("first", "second"))]
    return counted.groupBy("language", "run").agg(*halves)


def _model_tables(counts: DataFrame) -> DataFrame:
    """(model, order, kind, key, n, runs): what three models need, of every order, in one table.

    Models 0 and 1 are to read the first and the second half of the texts and
    count the other one; ``WHOLE`` counts both. The last order counts runs as
    they occur, the others the different letters before them. ``n`` adds up
    these counts by ``key``, and ``runs`` tells how many runs share it. All
    models and orders are added up together, as each shuffle leaves a file for
    every task, however little there is in it.
    """
    by_model = F.posexplode(F.array("second", "first", F.col("first") + F.col("second"))).alias("model", "n")
    counts = counts.select("language", "run", by_model).where("n > 0")
    parts = []
    for order in range(ORDER, 0, -1):
        if order < ORDER:
            shorter = F.substring("run", 2, order).alias("run")
            counts = counts.groupBy("model", "language", shorter).agg(F.count(F.lit(1)).alias("n"))
        keys = {
            RUN: _hash_column(F.col("run"), order, F.col("language")),
            CONTEXT: _hash_column(F.col("run"), order - 1, F.col("language")),
            RARE: F.least("n", F.lit(3)),
        }
        if order == 1:
            keys[LETTER] = F.ascii("run")
        entries = F.array(*[F.struct(F.lit(kind).alias("kind"), key.cast("int").alias("key")) for kind, key in keys.items()])
        parts.append(counts.select("model", F.lit(order).alias("order"), F.explode(entries).alias("entry"), "n"))
    together = reduce(DataFrame.unionByName, parts).select("model", "order", "entry.*", "n")
    return together.groupBy("model", "order", "kind", "key").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("runs"))


def _arrays_of(table: DataFrame) -> tuple[Counts, Counts]:
    """``n`` and ``runs`` by hash as sorted arrays; ``SLOTS`` bounds their length."""
    rows = table.select("key", "n", "runs").toArrow()
    keys, n, runs = (rows.column(name).to_numpy() for name in ("key", "n", "runs"))
    order = np.argsort(keys)
    return Counts(keys[order], n[order]), Counts(keys[order], runs[order])


def _models(languages: list[str], tables: DataFrame) -> list[LanguageModels]:
    """The three models of :func:`_model_tables`. Discounts follow from how many runs are seen once and twice."""
    rare = F.when(F.col("kind") == RARE, F.col("key")).alias("seen")
    few = tables.where(F.col("kind").isin(RARE, LETTER)).groupBy("model", "order", "kind", rare)
    numbers = {tuple(row[:4]): row[4:] for row in few.agg(F.sum("runs"), F.count(F.lit(1))).collect()}
    models = []
    for model in range(WHOLE + 1):
        runs, totals, kinds, discounts = [], [], [], []
        for order in range(1, ORDER + 1):
            once, twice = (numbers.get((model, order, RARE, seen), (0, 0))[0] for seen in (1, 2))
            discounts.append(min(max(once / (once + 2 * twice), 0.1), 0.95) if once else 0.5)
            own = tables.where((F.col("model") == model) & (F.col("order") == order))
            runs.append(_arrays_of(own.where(F.col("kind") == RUN))[0])
            total, different = _arrays_of(own.where(F.col("kind") == CONTEXT))
            totals.append(total)
            kinds.append(different)
        letters = numbers.get((model, 1, LETTER, None), (0, 0))[1]
        models.append(LanguageModels(languages, runs, totals, kinds, discounts, letters))
    return models


def learn_languages(docs: DataFrame) -> LanguageModels:
    """Models of every non-null ``lang`` of ``docs`` (text, lang), from all of its texts.

    All texts also set the limits of rejection. For that each half of them is
    read with models of the other half, as a text that a model has learned from
    needs fewer bits than a new one.
    """
    ship_to_executors(docs.sparkSession)
    labelled = docs.where("lang is not null").select("text", "lang")
    languages = [row[0] for row in labelled.select("lang").distinct().orderBy("lang").collect()]
    names = F.array(*[F.lit(name) for name in languages]) if languages else F.array().cast("array<string>")
    labelled = labelled.withColumn("language", (F.array_position(names, F.col("lang")) - 1).cast("int"))
    labelled = labelled.withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int"))
    *halves, models = _models(languages, checkpointed(_model_tables(checkpointed(_count_runs(labelled)))))
    read = [
        identify_languages(labelled.where(F.col("half") == half).select("text", "lang"), own) for half, own in enumerate(halves)
    ]
    limit = F.percentile_approx("bits", 1 - REJECTED_SHARE, 10_000) * 1.1
    models.limits = dict(read[0].unionByName(read[1]).where("language = lang").groupBy("lang").agg(limit).collect())
    return models


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """``docs`` without ``text``, with ``language``, ``score``, ``bits`` and ``rejected``.

    ``language`` is the model that needs the fewest ``bits`` for each character
    of the whole text. Null texts, texts without a letter, and all texts where
    nothing was learned have none. ``score`` (0 to 1) is the model's share
    against the others after 50 characters, or all of a shorter text.
    ``rejected`` tells that even the best model needs more bits than it does for
    nearly all texts of its language, as for a language that none has learned.
    """
    ship_to_executors(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            names, scores, least, rejected = [], [], [], []
            bits, sizes = own.entropies(batch.column("text").to_pylist())
            for row, size in zip(bits, sizes.tolist()):
                best = int(row.argmin()) if size and len(row) else None
                names.append(None if best is None else own.languages[best])
                scores.append(0.0 if best is None else float(1 / np.exp2((row[best] - row) * min(size, 50)).sum()))
                least.append(None if best is None else float(row[best]))
                rejected.append(best is None or bool(row[best] > own.accepted_bits[best]))
            columns = [batch.column("document"), pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            columns += [pa.array(least, pa.float64()), pa.array(rejected, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=["document", "language", "score", "bits", "rejected"])

    rest = [name for name in docs.columns if name != "text"]
    packed = docs.select(F.struct(*rest).alias("document"), "text")
    kind = packed.schema["document"].dataType.simpleString()
    found = packed.mapInArrow(identify, f"document {kind}, language string, score double, bits double, rejected boolean")
    return found.select("document.*", "language", "score", "bits", "rejected")
