"""Training sequences of one length, packed from whole documents.

Documents fall into classes by how many of their size fit a sequence: class k
holds those longer than a (k+1)-th of it and at most a k-th. A sequence takes
exactly k documents of class k, so no search for a fitting one is needed and
every task packs its own documents alone. The room that is left is filled with a
piece cut from a document that is longer than a sequence, or from the next one if
too many sequences wait for such a piece.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgerlake.llm.tables import blocks, texts
from ledgerlake.llm.token_text import byte_letters

#: Ids in a sequence.
CAPACITY = 2048
#: Sequences with room that a task holds back for pieces of long documents.
WAITING = 64
#: The split pattern of byte-level tokenizers that name none of their own.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: (doc_id, start, ids, ids of the whole document)
Piece = tuple[int | None, int, np.ndarray, int]


@lru_cache(maxsize=2)
def byte_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of a tokenizers file. Its merges are sorted
    by the ids that they make, so ids serve as ranks."""
    letters = {letter: byte for byte, letter in byte_letters().items()}
    vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
    added = Tokenizer.from_str(tokenizer_json).get_added_tokens_decoder()
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN,
                             mergeable_ranks={bytes(map(letters.__getitem__, t)): i for t, i in vocabulary.items()},
                             special_tokens={token.content: i for i, token in added.items()})


def _size(pieces) -> int:
    return sum(len(ids) for _, _, ids, _ in pieces)


def _take(pieces: deque[Piece], size: int) -> list[Piece]:
    """The first ``size`` ids of the pieces, which lose them."""
    taken = []
    while size:
        doc, start, ids, total = pieces.popleft()
        if len(ids) > size:
            pieces.appendleft((doc, start + size, ids[size:], total))
            ids = ids[:size]
        taken.append((doc, start, ids, total))
        size -= len(ids)
    return taken


class Packer:
    """Packs documents, one after the other, into sequences of ``capacity`` ids."""

    def __init__(self, capacity: int = CAPACITY, waiting: int = WAITING):
        self._capacity, self._waiting = capacity, waiting
        self._open: dict[int, list[Piece]] = {}  # by class, with fewer documents than it needs
        self._roomy: list[list[Piece]] = []      # with all their documents and room left

    def add(self, doc: int | None, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Takes a document in and gives the sequences that became full."""
        rest = deque([(doc, 0, ids, len(ids))])
        left = len(ids)
        while self._roomy and left and (left > self._capacity or len(self._roomy) > self._waiting):
            sequence = self._roomy.pop()
            piece = min(left, self._capacity - _size(sequence))
            sequence += _take(rest, piece)
            left -= piece
            if _size(sequence) == self._capacity:
                yield sequence
            else:
                self._roomy.append(sequence)
        while left >= self._capacity:
            yield _take(rest, self._capacity)
            left -= self._capacity
        if left:
            count = self._capacity // left
            sequence = self._open.setdefault(count, [])
            sequence += rest
            if len(sequence) == count:
                del self._open[count]
                if _size(sequence) == self._capacity:
                    yield sequence
                else:
                    self._roomy.append(sequence)

    def finish(self) -> Iterator[list[Piece]]:
        """The last sequences: the fullest are filled up from the others. What is
        left at the very end is cut at powers of two, which need no padding."""
        held = sorted([*self._open.values(), *self._roomy], key=_size, reverse=True)
        full = sum(map(_size, held)) // self._capacity
        spare = deque(piece for sequence in held[full:] for piece in sequence)
        for sequence in held[:full]:
            yield sequence + _take(spare, self._capacity - _size(sequence))
        while left := _size(spare):
            yield _take(spare, 1 << left.bit_length() - 1)


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, start, ids, doc_tokens, sequence_id, offset) for every piece of a
    document in a training sequence.

    A document is its ids and ``end_id``. ``start`` counts its ids before the
    piece, ``doc_tokens`` all of them, and ``offset`` the ids before the piece in
    its sequence; ``ids`` are little-endian unsigned 32-bit integers. Each id is
    in exactly one piece. Every sequence has ``capacity`` ids, but for at most
    one a task for each power of two below it.

    A null or empty text is its end id alone. Rows that repeat a doc_id are
    packed each on its own, and so are those with a null one. No documents give
    no sequences. A task packs what it reads, so nothing is moved, and one that
    runs again replaces all of its sequences.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches):
        encoding, packer = byte_encoding(shared.value), Packer(capacity)
        number = TaskContext.get().partitionId() << 33

        def rows(sequences):
            nonlocal number
            columns = [[] for _ in range(6)]
            for sequence in sequences:
                offset = 0
                for doc, start, ids, total in sequence:
                    for column, value in zip(columns, (doc, start, ids.tobytes(), total, number, offset)):
                        column.append(value)
                    offset += len(ids)
                number += 1
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for block in blocks(batches):
            keys = block.column("doc_id").to_pylist()
            ids = (np.append(encoding.encode_to_numpy(t, allowed_special="all"), np.uint32(end_id)).astype("<u4")
                   for t in block.column("text").to_pylist())
            yield rows(full for key, own in zip(keys, ids) for full in packer.add(key, own))
        yield rows(packer.finish())

    source = texts(docs).selectExpr("CAST(doc_id AS bigint) AS doc_id", "text")
    names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return source.mapInArrow(
        run, "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
