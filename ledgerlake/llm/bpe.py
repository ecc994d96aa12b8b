"""Byte-pair encoding by segment trees, and decoding.

A word starts as one symbol per byte. Over its adjacent pairs stands a segment
tree whose leaves hold (merge rank, position): the root is the leftmost pair of
the lowest rank. Merging it changes three leaves, each updated on its path to
the root, until no pair can be merged. Trees of many words are the rows of one
array, so every step works on all unfinished words at once.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgerlake.llm.tables import blocks, texts
from ledgerlake.llm.token_text import TextEncoder, byte_letters

_NONE = np.int64(1) << 62
#: Leaves in the trees that are worked on together, which bounds their memory.
_LEAVES = 1 << 19


class PairMerges:
    """The merges of a vocabulary, applied to words by segment trees."""

    def __init__(self, vocab: dict[str, int], merges: list[list[str]], end_of_word: str = ""):
        self._base = max(vocab.values()) + 1
        letters = byte_letters()
        self._inner = np.array([vocab[letters[b]] for b in range(256)])
        self._last = np.array([vocab[letters[b] + end_of_word] for b in range(256)])
        pairs = np.array([vocab[a] * self._base + vocab[b] for a, b in merges])
        order = np.argsort(pairs, kind="stable")
        self._pairs, self._ranks = pairs[order], order
        self._merged = np.array([vocab[a + b] for a, b in merges])

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of each non-empty word, as little-endian unsigned 32-bit integers."""
        out: list[bytes] = [b""] * len(words)
        sizes = np.array([len(w) for w in words])
        widths = 1 << np.ceil(np.log2(np.maximum(sizes, 2))).astype(int)
        for width in np.unique(widths):
            rows, step = np.flatnonzero(widths == width), max(1, _LEAVES // int(width))
            for i in range(0, len(rows), step):
                part = rows[i:i + step]
                for row, ids in zip(part, self._merge([words[r] for r in part], int(width)), strict=True):
                    out[row] = ids
        return out

    def _leaf(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """The leaf for a pair at a position; ids below 0 stand for no symbol."""
        pair = left * self._base + right
        found = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        fits = (self._pairs[found] == pair) & (left >= 0) & (right >= 0)
        return np.where(fits, self._ranks[found] * width + at, _NONE)

    def _merge(self, words: list[bytes], width: int) -> Iterator[bytes]:
        n, sizes = len(words), np.array([len(w) for w in words])
        held = np.arange(width) < sizes[:, None]
        ids = np.full((n, width + 1), -1)  # the last column is "no symbol"
        ids[:, :width][held] = self._inner[np.frombuffer(b"".join(words), np.uint8)]
        ids[np.arange(n), sizes - 1] = self._last[[w[-1] for w in words]]
        after = np.tile(np.arange(1, width + 2), (n, 1))
        after[np.arange(n), sizes - 1] = width
        before = np.tile(np.arange(-1, width), (n, 1))
        before[:, 0] = width

        tree = np.full((n, 2 * width), _NONE)
        tree[:, width:2 * width - 1] = self._leaf(ids[:, :width - 1], ids[:, 1:width], np.arange(width - 1), width)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2

        rows = np.flatnonzero(tree[:, 1] < _NONE)
        while len(rows):
            rank, at = np.divmod(tree[rows, 1], width)
            gone = after[rows, at]
            ids[rows, at] = self._merged[rank]
            ids[rows, gone] = -1
            right = after[rows, gone]
            after[rows, at] = right
            before[rows, right] = at
            left = before[rows, at]
            self._set(tree, rows, gone, np.full(len(rows), _NONE), width)
            self._set(tree, rows, at, self._leaf(ids[rows, at], ids[rows, right], at, width), width)
            inner = left < width
            self._set(tree, rows[inner], left[inner],
                      self._leaf(ids[rows, left], ids[rows, at], left, width)[inner], width)
            rows = rows[tree[rows, 1] < _NONE]
        kept = ids >= 0
        flat, ends = ids[kept].astype("<u4").tobytes(), np.cumsum(kept.sum(1)) * 4
        return (flat[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True))

    @staticmethod
    def _set(tree: np.ndarray, rows: np.ndarray, at: np.ndarray, value: np.ndarray, width: int) -> None:
        """Point updates: one leaf of each row, then its path to the root."""
        node = at + width
        tree[rows, node] = value
        while width > 1:
            value = np.minimum(value, tree[rows, node ^ 1])
            node, width = node >> 1, width >> 1
            tree[rows, node] = value


class Codec:
    """Encodes texts to ids and decodes ids to text by a tokenizer's JSON."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model, tokenizer = spec["model"], Tokenizer.from_str(tokenizer_json)
        merges = PairMerges(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._texts = TextEncoder(tokenizer, pattern, lambda pieces: merges.encode([p.encode() for p in pieces]))
        size = tokenizer.get_vocab_size(with_added_tokens=True)
        self._tokens = [tokenizer.id_to_token(i) for i in range(size)]

    def encode(self, texts: list[str]) -> list[bytes]:
        return self._texts.encode(texts)

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids, separated by spaces, as the tokenizer gives them."""
        return " ".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def codec(tokenizer_json: str) -> Codec:
    """One codec, with its caches, for each vocabulary in a Python worker."""
    return Codec(tokenizer_json)


def encode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """(doc_id, n_tokens, ids) for every document; a null text has no ids.

    ``tokenizer_json`` is the content of a word-level BPE tokenizer's file: a
    vocabulary over byte letters whose merges stay within words. Rows are
    independent, so repeated ids and texts are encoded each on their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches):
        for block in blocks(batches):
            ids = codec(shared.value).encode(block.column("text").to_pylist())
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(np.diff(ends).astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), values)], ["doc_id", "n_tokens", "ids"])

    source = texts(docs)
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, "
                                  "n_tokens bigint, ids array<int>")


def decode(tokens: DataFrame, tokenizer_json: str) -> DataFrame:
    """(doc_id, text) for rows of (doc_id, ids); null ids give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches):
        for batch in batches:
            ids = [np.array(i or [], "<u4").tobytes() for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([codec(shared.value).decode(i) for i in ids], pa.string())],
                ["doc_id", "text"])

    source = tokens.select("doc_id", "ids")
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, text string")


def round_trip_digests(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Checksums of every document's ids and of the text decoded from them:
    (doc_id, n_tokens, ids_sha256, decoded_sha256). Two runs, machines or
    versions agree on a corpus exactly if these rows do; the ids themselves
    need not be kept for it."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches):
        for block in blocks(batches):
            own = codec(shared.value)
            ids = own.encode(block.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array([len(i) // 4 for i in ids], pa.int64()),
                 pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string()),
                 pa.array([hashlib.sha256(own.decode(i).encode()).hexdigest() for i in ids], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    source = texts(docs)
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, "
                                  "n_tokens bigint, ids_sha256 string, decoded_sha256 string")
