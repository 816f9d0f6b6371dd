"""Byte-pair encoding and decoding as streaming transducers with bounded lookahead.

A merge can only be changed by text to its right through a chain of merges of
rising priority, each touching the next. The longest such chain in the merge
list bounds how many symbols must follow a token before it is final. A word of
any length is therefore encoded in a buffer of fixed size, and texts piece by
piece. Words that return are looked up in a bounded table; the short words that a
group of texts brings anew are merged side by side, one merge of each at a time.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tempest.llm.common import Remembered
from tempest.session import ship_to_executors

# Characters taken from a text at a time.
PIECE = 1 << 16
# Bytes of a group of texts whose new words are encoded together, at most; words merged side by side, and their longest.
GROUP, WORDS_AT_ONCE, SHORT_WORD = 1 << 22, 4096, 24

# Unicode's white space. Python's own split() also cuts at four control characters, which are text here.
SPACE = "\t-\r \x85\xa0  -     　"
_NEXT_SPACE = re.compile(f"[{SPACE}]")
_RUNS = re.compile(f"[^{SPACE}]+")
_CONTROLS = re.compile("[\x1c-\x1f]")
# Runs, and texts, of these characters are in normal form already.
_LATIN = re.compile("[!-~¡-ɏ]+").fullmatch
_LATIN_TEXT = re.compile("[\t-\r -~¡-ɏ]+").fullmatch


def byte_symbols() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: itself if it prints, else the next from 256."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in shown]
    return {byte: chr(byte) for byte in shown} | {byte: chr(256 + k) for k, byte in enumerate(hidden)}


def sufficient_lookahead(merges: Iterable[tuple[str, str]], length=len) -> int:
    """Symbols after a token that decide whether it stays: the longest chain of overlapping merges of rising priority.

    Merges come in order of priority. ``reach`` holds, for each piece, how far
    to its right the merges seen so far can look when the piece is their left
    side; ``inner``, how far the right edge within a merged piece could look.
    """
    reach: dict[str, int] = {}
    inner: dict[str, int] = {}
    for left, right in merges:
        beyond = max(reach.get(right, 0), inner.get(right, 0))
        reach[left] = max(reach.get(left, 0), length(right) + beyond)
        inner[left + right] = max(inner.get(left + right, 0), beyond)
    return max(reach.values(), default=0)


class PairTable:
    """The merges of a vocabulary as sorted arrays, which look up many pairs of ids at a time."""

    def __init__(self, ids: dict[str, int], merges: list[tuple[str, str]], suffix: str):
        # ``none`` is the rank of a pair that does not merge, ``blank`` an id that no merge has.
        self.none, self.blank = len(merges), max(ids.values(), default=0) + 1
        keys = np.array([ids[left] * (self.blank + 1) + ids[right] for left, right in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = np.append(keys[order], np.iinfo(np.int64).max), np.append(order, self.none)
        self.merged = np.array([ids[left + right] for left, right in merges], np.int64)
        # Ids of single symbols, within a word and at its end.
        symbols = list(byte_symbols().values())
        self.inner, self.last = (np.full(max(map(ord, symbols)) + 1, self.blank) for _ in range(2))
        for symbol in symbols:
            self.inner[ord(symbol)] = ids.get(symbol, self.blank)
            self.last[ord(symbol)] = ids.get(symbol + suffix, self.blank)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The priority of merging each pair."""
        pairs = left * (self.blank + 1) + right
        place = np.searchsorted(self.keys, pairs)
        return np.where(self.keys[place] == pairs, self.ranks[place], self.none)

    def encode(self, words: list[str]) -> list[list[int] | None]:
        """Ids of each word, given in symbols; None for a word with a symbol that the vocabulary lacks."""
        # One column more than the longest word has, so that something follows every pair.
        letters = np.array(words, f"U{max(map(len, words)) + 1}").view(np.uint32).reshape(len(words), -1)
        sizes, live = np.count_nonzero(letters, axis=1), np.arange(len(words))
        tokens = self.inner[letters]
        tokens[live, sizes - 1] = self.last[letters[live, sizes - 1]]
        known = np.count_nonzero(tokens != self.blank, axis=1) == sizes
        done, ranks = np.full(tokens.shape, self.blank), self.rank(tokens[:, :-1], tokens[:, 1:])
        while len(live):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(live)), at]
            going = best < self.none
            done[live[~going], : tokens.shape[1]] = tokens[~going]
            live, tokens, ranks, at, best = live[going], tokens[going], ranks[going], at[going], best[going]
            # Every word loses one symbol and one pair; only the pairs beside the merged one are new.
            rows = np.arange(len(live))
            tokens[rows, at] = self.merged[best]
            kept = np.ones(tokens.shape, bool)
            kept[rows, at + 1] = False
            tokens = tokens[kept].reshape(len(live), tokens.shape[1] - 1)
            kept = np.ones(ranks.shape, bool)
            kept[rows, at] = False
            ranks = ranks[kept].reshape(len(live), ranks.shape[1] - 1)
            ranks[rows, at] = self.rank(tokens[rows, at], tokens[rows, at + 1])
            inside = np.flatnonzero(at)
            ranks[inside, at[inside] - 1] = self.rank(tokens[inside, at[inside] - 1], tokens[inside, at[inside]])
        counts = np.count_nonzero(done != self.blank, axis=1)
        found = zip(done.tolist(), counts.tolist(), known.tolist())
        return [row[:count] if whole else None for row, count, whole in found]


class BpeCodec:
    """Encoder and decoder for a tokenizer file whose words end at white space and carry a word-end mark."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        self.suffix = model["end_of_word_suffix"]
        if model["type"] != "BPE" or not self.suffix or content["decoder"] is not None:
            raise ValueError(f"{path} is not a byte-pair vocabulary with word ends and plain pieces")
        self.ids = dict(model["vocab"])
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.pairs = PairTable(self.ids, merges, self.suffix)
        self.lookahead = sufficient_lookahead(merges, lambda piece: len(piece.removesuffix(self.suffix)))
        added = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.added = added
        longest_first = sorted(added, key=len, reverse=True)
        self.added_pattern = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if added else None
        library = Tokenizer.from_file(path)
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        pattern = content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.symbols = str.maketrans({chr(byte): symbol for byte, symbol in byte_symbols().items()})
        self.find_words = regex.compile(pattern).findall
        # In lower-case ASCII text the classes of letters and numbers are short, and the search is faster.
        plain = pattern.replace(r"[\p{L}]", "[a-z]").replace(r"[\p{N}]", "[0-9]").replace(r"\s\p{L}\p{N}]", r"\sa-z0-9]")
        self.find_ascii_words = self.find_words if r"\p" in plain else re.compile(plain, re.ASCII).findall
        self.texts = {number: piece for piece, number in (self.ids | added).items()}
        self.pieces = {number: f" {piece}".encode() for number, piece in self.texts.items()}
        self.words, self.others = Remembered(self._encode_key), Remembered(self._encode_word)
        self.digested = Remembered(lambda key: self._digest(self._encode_key(key)))

    def _merge(self, symbols: list[str]) -> list[str]:
        """Apply the merge of highest priority, leftmost first, until none applies."""
        ranks, none = self.ranks, len(self.ranks)
        order = [ranks.get(pair, none) for pair in zip(symbols, symbols[1:])]
        while order and (best := min(order)) < none:
            at = order.index(best)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            del order[at]
            if at:
                order[at - 1] = ranks.get((symbols[at - 1], symbols[at]), none)
            if at < len(order):
                order[at] = ranks.get((symbols[at], symbols[at + 1]), none)
        return symbols

    def _encode_word(self, word: str) -> tuple[int, ...]:
        if len(word) > self.lookahead:
            return tuple(self.encode_symbols(word))
        return tuple([self.ids[piece] for piece in self._merge([*word[:-1], word[-1] + self.suffix])])

    def encode_symbols(self, word: Iterable[str]) -> Iterator[int]:
        """Ids of one word given symbol by symbol; a token leaves the buffer once no later symbol can change it."""
        buffer: list[str] = []
        limit = 2 * self.lookahead + 64
        last = None
        for symbol in word:
            if last is not None:
                buffer.append(last)
            last = symbol
            if len(buffer) >= limit:
                final, done = len(buffer) - self.lookahead, 0
                for piece in self._merge(buffer.copy()):
                    if done + len(piece) > final:
                        break
                    done += len(piece)
                    yield self.ids[piece]
                del buffer[:done]
        if last is not None:
            yield from map(self.ids.__getitem__, self._merge([*buffer, last + self.suffix]))

    def _symbols(self, word: str) -> str:
        return word if word.isascii() else word.encode().decode("latin-1").translate(self.symbols)

    def _encode_key(self, key: str) -> tuple[int, ...]:
        """Ids of a word, or of what stands after a space: an added token, or a run of text in another script."""
        if key[0] != " ":
            return self._encode_word(self._symbols(key))
        if key[1:] in self.added:
            return (self.added[key[1:]],)
        return tuple(chain.from_iterable(self.others[word] for word, _ in self.split(self.normalize(key[1:]))))

    def _digest(self, ids: Sequence[int]) -> tuple[int, str, str]:
        """Number of ids, the ids as text, and the text decoded from them."""
        return len(ids), " ".join(map(str, ids)), " ".join([self.texts[number] for number in ids])

    def _keys(self, piece: str) -> list[str]:
        """The keys of a piece of text: lower-case words, and whole runs of other scripts after a space."""
        if _LATIN_TEXT(piece):
            return self.find_ascii_words(piece.lower()) if piece.isascii() else self.find_words(piece.lower())
        keys: list[str] = []
        runs = _RUNS.findall(piece) if _CONTROLS.search(piece) else piece.split()
        for latin, some in groupby(runs, lambda run: _LATIN(run) is not None):
            keys += self.find_words(" ".join(some).lower()) if latin else [f" {run}" for run in some]
        return keys

    def split_keys(self, text: str) -> Iterator[list[str]]:
        """The text's keys in lists of bounded length."""
        parts = self.added_pattern.split(text) if self.added_pattern else [text]
        for k, part in enumerate(parts):
            begin = 0
            while begin < len(part):
                space = None if k % 2 else _NEXT_SPACE.search(part, begin + PIECE)
                piece = part[begin : space.start() if space else len(part)]
                begin += len(piece)
                yield [f" {piece}"] if k % 2 else self._keys(piece)

    def learn(self, blocks: Iterable[list[str]], table: Remembered) -> None:
        """Add the short words among ``blocks`` of keys to ``table``, the new ones encoded side by side."""
        new = [key for key in set(chain.from_iterable(blocks)) if key not in table and key not in table.older]
        words = sorted((key for key in new if key[0] != " " and len(key) <= SHORT_WORD), key=len)
        for start in range(0, len(words), WORDS_AT_ONCE):
            some = words[start : start + WORDS_AT_ONCE]
            for word, ids in zip(some, self.pairs.encode(list(map(self._symbols, some)))):
                if ids is not None:
                    table.keep(word, self._digest(ids) if table is self.digested else tuple(ids))

    def encode(self, text: str, blocks: Iterable[list[str]] | None = None) -> Iterator[list[int]]:
        """Ids of a text, whose keys may be known, in lists of bounded length unless a run without white space is longer."""
        for keys in self.split_keys(text) if blocks is None else blocks:
            yield list(chain.from_iterable(map(self.words.__getitem__, keys)))

    def decode(self, blocks: Iterable[Iterable[int]]) -> Iterator[str]:
        """Text of a stream of ids: pieces set apart by spaces, their bytes turned to text as they complete characters."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        first = True
        for block in blocks:
            data = b"".join(map(self.pieces.__getitem__, block))
            if data:
                yield state.decode(data[1:] if first else data)
                first = False
        yield state.decode(b"", final=True)


@lru_cache(maxsize=2)
def load_codec(path: str) -> BpeCodec:
    """The codec of a tokenizer file, built once for each Python process."""
    return BpeCodec(path)


_ARROW_TYPES = {"long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}


def _with_keys(codec: BpeCodec, column: pa.Array, table: str) -> Iterator[tuple[str, Iterable[list[str]]]]:
    """Each text with its blocks of keys; the new words of all texts, or of a block if they are long, are learned first."""
    remembered = getattr(codec, table)
    texts = (text.as_py() or "" for text in column)
    if column.nbytes <= GROUP:
        split = [(text, list(codec.split_keys(text))) for text in texts]
        codec.learn(chain.from_iterable(blocks for _, blocks in split), remembered)
        yield from split
        return

    def learned(text: str) -> Iterator[list[str]]:
        for keys in codec.split_keys(text):
            codec.learn([keys], remembered)
            yield keys

    for text in texts:
        yield text, learned(text)


def _per_text(docs: DataFrame, tokenizer: str, columns: str, measure, table: str = "words") -> DataFrame:
    """The columns of ``docs`` without the text, and what ``measure`` returns for each text with its keys."""
    ship_to_executors(docs.sparkSession)
    others = [field for field in docs.schema if field.name != "text"]
    kept = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in others)
    added = {name: _ARROW_TYPES[kind] for name, kind in (column.split() for column in columns.split(", "))}
    name = os.path.basename(tokenizer)
    docs.sparkSession.sparkContext.addFile(tokenizer)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import SparkFiles

        codec = load_codec(SparkFiles.get(name))
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                results = [measure(codec, text, keys) for text, keys in _with_keys(codec, batch.column("text"), table)]
                arrays = [pa.array(values, kind) for values, kind in zip(zip(*results), added.values())]
                names = [*(field.name for field in others), *added]
                yield pa.RecordBatch.from_arrays([*(batch.column(field.name) for field in others), *arrays], names=names)

    return docs.mapInArrow(apply, f"{kept}, {columns}")


def _ids(codec: BpeCodec, text: str, blocks: Iterable[list[str]] | None = None) -> tuple[int, pa.Array]:
    ids = pa.array(chain.from_iterable(codec.encode(text, blocks)), pa.int32())
    return len(ids), ids.to_pylist()


def _count(codec: BpeCodec, text: str, blocks: Iterable[list[str]] | None = None) -> tuple[int]:
    return (sum(map(len, codec.encode(text, blocks))),)


def _round_trip(codec: BpeCodec, text: str, blocks: Iterable[list[str]] | None = None) -> tuple[int, str, str]:
    count, ids_hash, text_hash = 0, hashlib.sha256(), hashlib.sha256()
    for keys in codec.split_keys(text) if blocks is None else blocks:
        # A run can encode to nothing, such as one of characters that normalization removes.
        found = [digest for digest in map(codec.digested.__getitem__, keys) if digest[0]]
        if found:
            counts, ids, texts = zip(*found)
            gap = " " if count else ""
            ids_hash.update(f"{gap}{' '.join(ids)}".encode())
            text_hash.update(f"{gap}{' '.join(texts)}".encode())
            count += sum(counts)
    return count, ids_hash.hexdigest(), text_hash.hexdigest()


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``n_tokens`` and ``ids`` of every whole text in place of it; a null text counts as empty and has no ids.

    One row comes back for each row. ``tokenizer`` is a file that the driver
    can read; executors get it from there.
    """
    return _per_text(docs, tokenizer, "n_tokens long, ids array<int>", _ids)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``n_tokens`` of every whole text in place of it."""
    return _per_text(docs, tokenizer, "n_tokens long", _count)


def encoding_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``n_tokens``, and SHA-256 of the ids and of the text decoded from them, in place of every whole text."""
    return _per_text(docs, tokenizer, "n_tokens long, ids_sha256 string, decoded_sha256 string", _round_trip, "digested")
