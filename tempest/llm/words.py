"""Hashes of the words and word sequences of many texts at once, with numpy over their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Rows whose words are hashed together; the arrays for that take some ten times the memory of their texts.
ROWS_AT_ONCE = 256

# Bytes hashed at a time; a longer word is taken whole.
SLICE = 1 << 16

_SPACES = np.frombuffer(b" \t\n\v\f\r", np.uint8)
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that powers have inverses modulo 2**64


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range; different values stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_values(fold_case: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[65:91] += np.uint64(32)
    return mix(codes * _BASE + np.uint64(1))


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}
_UNDO = np.uint64(pow(int(_BASE), -1, 1 << 64))
_POWERS = {base: np.cumprod(np.full(SLICE + 256, base)) for base in (_BASE, _UNDO)}
_IS_WORD = ~np.isin(np.arange(256, dtype=np.uint8), _SPACES)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    known = _POWERS[base]
    return known[:count] if count <= len(known) else np.cumprod(np.full(count, base))


def small_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``ROWS_AT_ONCE``."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins (one more entry closes the last); null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word, and the index of each text's first word (one more entry closes the last).

    A word is a run of bytes other than the six ASCII white-space characters.
    ``fold_case`` takes A to Z as a to z.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    in_word = _IS_WORD[data]
    opens = np.zeros(len(data) + 1, bool)
    opens[offsets] = True
    starts, hashes, begin = [], [], 0
    while begin < len(data):
        end = min(begin + SLICE, len(data))
        while end < len(data) and in_word[end] and not opens[end]:
            end += 1
        inside = np.zeros(end - begin + 2, bool)
        inside[1:-1] = in_word[begin:end]
        first = np.flatnonzero(inside[1:-1] & (~inside[:-2] | opens[begin:end]))
        last = np.flatnonzero(inside[1:-1] & (~inside[2:] | opens[begin + 1 : end + 1])) + 1
        sums = np.zeros(end - begin + 1, np.uint64)
        np.cumsum(_VALUES[fold_case][data[begin:end]] * _powers(_BASE, end - begin), out=sums[1:])
        # Taking off the power of its place makes a word's hash the same wherever it stands.
        hashes.append(mix((sums[last] - sums[first]) * _powers(_UNDO, end - begin)[first]))
        starts.append(first + begin)
        begin = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; a shorter text that has words is one run."""
    size = min(size, len(words))
    if not size:
        return np.empty(0, np.uint64)
    count = len(words) - size + 1
    value = np.full(count, size, np.uint64)
    for k in range(size):
        value = mix(value * _BASE + words[k : k + count])
    return value
