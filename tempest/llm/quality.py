"""Compression bands: how well a text compresses, held against limits for its length."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.llm.words import text_bytes, window_hashes, word_hashes
from tempest.session import ship_to_executors

# (bytes, lowest ratio, highest ratio) of compressed to plain size, read off
# labelled documents in Latin script; between two lengths the limits are
# interpolated over the logarithm of the length. Longer texts compress better,
# so one limit for all would reject long prose or let short junk through.
BANDS = (
    (64, 0.62, 1.40),
    (128, 0.60, 1.15),
    (256, 0.585, 0.95),
    (362, 0.565, 0.90),
    (512, 0.535, 0.85),
    (724, 0.510, 0.80),
    (1024, 0.493, 0.76),
    (1448, 0.477, 0.74),
    (2048, 0.462, 0.72),
    (2896, 0.444, 0.70),
    (4096, 0.430, 0.70),
    (8192, 0.408, 0.70),
    (16384, 0.398, 0.70),
    (32768, 0.384, 0.70),
    (65536, 0.370, 0.70),
)


@dataclass(frozen=True)
class CompressionLimits:
    """Limits of the compression rule: whole texts by length, and the mean over chunks of fixed size."""

    bands: tuple[tuple[int, float, float], ...] = BANDS
    chunk_bytes: int = 1024
    chunk_lowest: float = 0.510
    chunk_highest: float = 0.80
    level: int = 3


    def passes(self, size: int, whole: float, chunk: float | None) -> bool:
        """Whether both ratios lie within their limits; a text shorter than a chunk has no second ratio."""
        sizes, lowest, highest = zip(*self.bands)
        place = np.log([max(size, 1), *sizes])
        within = np.interp(place[0], place[1:], lowest) <= whole <= np.interp(place[0], place[1:], highest)
        return bool(within and (chunk is None or self.chunk_lowest <= chunk <= self.chunk_highest))


SPACES = np.isin(np.arange(256), np.frombuffer(b" \t\n\v\f\r", np.uint8))
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: np.ndarray, size: int = 5) -> int:
    """Words that lie in a window of ``size`` words found twice or more in the text."""
    if len(words) <= size:
        return 0
    _, place, count = np.unique(window_hashes(words, size), return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, np.int64)
    repeated = count[place] > 1
    edges[: len(repeated)] += repeated
    edges[size:] -= repeated[: len(edges) - size]
    return int((np.cumsum(edges) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def _measure(batch: pa.RecordBatch, limits: CompressionLimits, packer: zstandard.ZstdCompressor) -> pa.RecordBatch:
    texts = batch.column("text")
    data, offsets = text_bytes(texts)
    words, firsts = word_hashes(texts)
    spaces, symbols = (np.concatenate([[0], np.cumsum(kind[data])]) for kind in (SPACES, SYMBOLS))
    points = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)
    counts = [
        np.diff(firsts),
        points - np.diff(spaces[offsets]),
        np.diff(symbols[offsets]),
        [repeated_lines(text or "") for text in texts.to_pylist()],
        [repeated_words(words[a:b]) for a, b in zip(firsts[:-1], firsts[1:])],
    ]
    wholes, chunks, passed, step = [], [], [], limits.chunk_bytes
    for a, b in zip(offsets[:-1], offsets[1:]):
        text = data[a:b]
        packed = [len(packer.compress(text[k : k + step])) for k in range(0, len(text) - step + 1, step)]
        chunks.append(sum(packed) / (step * len(packed)) if packed else None)
        wholes.append(len(packer.compress(text)) / len(text) if len(text) else None)
        passed.append(bool(len(text)) and limits.passes(len(text), wholes[-1], chunks[-1]))
    columns = [batch.column("doc_id"), *(pa.array(values, pa.int64()) for values in counts)]
    columns += [pa.array(wholes, pa.float64()), pa.array(chunks, pa.float64()), pa.array(passed, pa.bool_())]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", *COUNTS, "whole_ratio", "chunk_ratio", "in_band"])


def compression_verdicts(docs: DataFrame, limits: CompressionLimits = CompressionLimits()) -> DataFrame:
    """``doc_id``, counts and compression ratios of every whole text, with ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 10 words, or more than a fifth of them in
    repeated windows. ``kept``: not so, and the text compresses neither too
    well (repetition, markup, word lists) nor too badly (noise, encoded data)
    for its length, as a whole and over its chunks. A null text counts as
    empty and is not kept. One row comes back for each row, equal ones included.
    """
    ship_to_executors(docs.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=limits.level)
        for batch in batches:
            # A few texts at a time keep the arrays over their bytes small.
            for start in range(0, batch.num_rows, 500):
                yield _measure(batch.slice(start, 500), limits, packer)

    key = docs.schema["doc_id"].dataType.simpleString()
    columns = ", ".join([f"doc_id {key}", *(f"{name} long" for name in COUNTS)])
    measured = docs.select("doc_id", "text").mapInArrow(
        measure, f"{columns}, whole_ratio double, chunk_ratio double, in_band boolean"
    )
    repetitive = 100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    return measured.withColumn("base_failed", (F.col("n_words") < 10) | repetitive).withColumn(
        "kept", ~F.col("base_failed") & F.col("in_band")
    ).drop("in_band")
