"""Finds and removes passages of benchmark texts in training documents.

Each shard of documents becomes a full-text index over word numbers, and all
windows of the benchmark are searched in it at once. Only words of the benchmark
get numbers; any other word ends a run, since no window can span it, and runs
shorter than the shortest window are left out of the index.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.fm_index import FmIndex
from ledgerlake.llm.tables import blocks, texts

#: Consecutive words of a benchmark item that count as a passage of it.
WINDOW = 10
#: Bytes of benchmark text searched in one pass over the documents; a larger
#: benchmark takes more passes. This bounds what the executors receive.
BENCHMARK_BYTES = 32 << 20
#: Text bytes in one index.
SHARD_BYTES = 4 << 20
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words(text: str) -> list[bytes]:
    """The words of a text, A-Z in lower case."""
    return text.encode().translate(_LETTERS).split()


class Windows:
    """The windows of some benchmark items, as rows of word numbers by length."""

    def __init__(self, items: list[tuple[str | None, str]]):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str | None]] = defaultdict(set)
        for item, text in items:
            ids = tuple(self.numbers.setdefault(w, len(self.numbers) + 2) for w in words(text))
            for i in range(max(1, len(ids) - WINDOW + 1) if ids else 0):
                owners[ids[i:i + WINDOW]].add(item)
        lengths = sorted({len(w) for w in owners})
        self.shortest = lengths[0] if lengths else 0
        self.phrases = [(np.array(own := [w for w in owners if len(w) == n]), [owners[w] for w in own]) for n in lengths]

    def hits(self, documents: list[list[bytes]]) -> Iterator[tuple[int, int, int, set[str | None]]]:
        """(document, first word, end, items) of every occurrence of a window."""
        sizes = np.array([len(d) for d in documents], np.int64)
        starts = np.concatenate([[0], np.cumsum(sizes + 1)])
        ids = np.ones(starts[-1], np.int64)  # 1 stands for other words and between documents
        for start, size, own in zip(starts, sizes, documents):
            ids[start:start + size] = np.fromiter(map(self.numbers.get, own, repeat(1)), np.int64, size)
        # Runs of known words: from after a 1 up to and with the next one.
        breaks = np.flatnonzero(ids == 1)
        long_enough = np.diff(breaks, prepend=-1) > max(1, self.shortest)
        at = np.flatnonzero(np.repeat(long_enough, np.diff(breaks, prepend=-1)))
        if not self.phrases or not len(at):
            return
        index = FmIndex(ids[at])
        for phrases, owners in self.phrases:
            found, low, high = index.search(phrases)
            rows = np.repeat(low - np.concatenate([[0], np.cumsum(high - low)[:-1]]), high - low) + np.arange((high - low).sum())
            places = at[index.locate(rows)]
            documents_of = np.searchsorted(starts, places, side="right") - 1
            first = places - starts[documents_of]
            for d, a, w in zip(documents_of.tolist(), first.tolist(), np.repeat(found, high - low).tolist()):
                yield d, a, a + phrases.shape[1], owners[w]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans joined where they overlap or touch, in order."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def _passes(benchmark: DataFrame) -> Iterator[Windows]:
    """The benchmark's windows in parts of ``BENCHMARK_BYTES`` of text."""
    items, held = [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")))
    for item, text in rows.toLocalIterator():
        items.append((item, text))
        held += len(text.encode())
        if held >= BENCHMARK_BYTES:
            yield Windows(items)
            items, held = [], 0
    yield Windows(items)


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, spans, items) for every document.

    ``spans`` are the merged ranges of words that lie in an occurrence of a
    window of ``benchmark`` (item_id, text): ten consecutive words of an item, or
    all words of a shorter one. ``items`` are the ids of those items as sorted
    text. Null and empty texts have no words, and an item without words matches
    nothing. Items that repeat an id count as one; those with a null id give
    spans but aren't listed. Repeated documents are each searched.
    """
    source = texts(docs)
    schema = (f"doc_id {source.schema['doc_id'].dataType.simpleString()}, text string, n_words bigint, "
              "spans array<struct<start: bigint, stop: bigint>>, items array<string>")
    out = source.selectExpr("doc_id", "text", "0L AS n_words",
                            "CAST(array() AS array<struct<start: bigint, stop: bigint>>) AS spans",
                            "CAST(array() AS array<string>) AS items")
    for windows in _passes(benchmark):
        out = out.mapInArrow(_search(docs.sparkSession.sparkContext.broadcast(windows)), schema)
    return out.drop("text")


def _search(shared):
    def run(batches):
        for block in blocks(batches, limit=SHARD_BYTES):
            documents = [words(t) for t in block.column("text").to_pylist()]
            spans = [[(s["start"], s["stop"]) for s in own] for own in block.column("spans").to_pylist()]
            items = [set(own) for own in block.column("items").to_pylist()]
            for d, start, stop, owners in shared.value.hits(documents):
                spans[d].append((start, stop))
                items[d] |= owners
            spans = [[{"start": a, "stop": b} for a, b in merged(own)] for own in spans]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("text"), pa.array([len(d) for d in documents], pa.int64()),
                 pa.array(spans, block.schema.field("spans").type),
                 pa.array([sorted(i - {None}) for i in items], pa.list_(pa.string()))],
                ["doc_id", "text", "n_words", "spans", "items"])
    return run


def remove_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the benchmark's passages: each merged span of words is
    cut out of the text, and all other columns and texts stay as they are.
    Documents of which no word is left go. All passages are looked for in the
    whole text, so what one cut brings together is never taken for another."""
    out = docs.withColumn("_spans", F.expr("CAST(array() AS array<struct<start: bigint, stop: bigint>>)"))
    broadcast, passes = docs.sparkSession.sparkContext.broadcast, _passes(benchmark)
    windows = next(passes)
    for following in passes:
        out = out.mapInArrow(_cut(broadcast(windows), text_col, last=False), out.schema)
        windows = following
    return out.mapInArrow(_cut(broadcast(windows), text_col, last=True), docs.schema)


def _cut(shared, text_col: str, last: bool):
    """Adds the spans of one pass, and in the last one cuts them all out."""
    def run(batches):
        for block in blocks(batches, text_col, SHARD_BYTES):
            whole = block.column(text_col).to_pylist()
            at, place = block.schema.get_field_index(text_col), block.schema.get_field_index("_spans")
            spans = [[(s["start"], s["stop"]) for s in own] for own in block.column("_spans").to_pylist()]
            for d, start, stop, _ in shared.value.hits([words(t or "") for t in whole]):
                spans[d].append((start, stop))
            if not last:
                found = pa.array([[{"start": a, "stop": b} for a, b in merged(own)] for own in spans], block.schema.field(place).type)
                yield block.set_column(place, block.schema.field(place), found)
                continue
            for d, own in enumerate(spans):
                if own:
                    whole[d] = _without(whole[d], merged(own))
            left = [not own or bool(WORD.search(t)) for own, t in zip(spans, whole)]
            yield (block.set_column(at, block.schema.field(at), pa.array(whole, pa.string()))
                   .drop_columns("_spans").filter(pa.array(left, pa.bool_())))
    return run


def _without(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the given ranges of words and what stands between these."""
    places = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for start, stop in spans:
        kept.append(text[at:places[start][0]])
        at = places[stop - 1][1]
    return "".join([*kept, text[at:]])
