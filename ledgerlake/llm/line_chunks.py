"""Removes passages of several lines that other documents hold too.

A rolling hash over the hashes of two lines chooses where chunks begin, so the
same lines are cut alike wherever they stand. Chunks that an earlier document holds
are settled whole; the others are cut again, into their pairs of lines, which finds
short passages and the ends of long ones. Chunks with equal hashes are compared by
their bytes. Runs of repeated lines with enough words are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import blocks, texts, written

#: One in so many pairs of lines begins a chunk.
SPACING = 8
#: Words in a passage at least. Shorter runs of lines recur in unrelated documents:
#: closing brackets, menus, headings.
MIN_WORDS = 10
#: A line break before a line that isn't blank.
_BREAK = re.compile(r"\n(?=[^\S\n]*+\S)")


def split_lines(text: str) -> list[str]:
    """The text's lines, each with the blank ones after it; joined by line
    breaks they give the text. Only the first may be all blank."""
    return _BREAK.split(text)


def chunks(lines: list[str], spacing: int | None = None) -> Iterator[tuple[int, int, str]]:
    """(first line, end, text) of each chunk, the text without the blank lines at
    its end. A chunk ends with the line that begins the next one, so each pair of
    lines is in exactly one; with a spacing of 1 the chunks are these pairs."""
    spacing = spacing or SPACING
    first = 1 if lines and not lines[0].strip() else 0
    begins = range(first, len(lines) - 1)
    if spacing > 1:
        hashes = [xxhash.xxh3_64_intdigest(line.rstrip()) for line in lines]
        begins = [i for i in begins if i == first or (3 * hashes[i] + hashes[i + 1] >> 7) % spacing == 0]
    for i, last in zip(begins, [*begins[1:], len(lines) - 1]):
        yield i, last + 1, "\n".join([*lines[i:last], lines[last].partition("\n")[0]])


def _key(chunk: str) -> int:
    """A chunk's hash as a signed 64-bit number."""
    return int.from_bytes(xxhash.xxh3_64_digest(chunk), "big", signed=True)


def _chunk_rows(docs: DataFrame) -> DataFrame:
    """One row for each different chunk of a document: (doc_id, chunk, pairs),
    the hashes of the chunk and of its pairs of lines."""
    def run(batches):
        for block in blocks(batches):
            ids, found, pairs = [], [], []
            for doc, text in zip(block.column("doc_id").to_pylist(), block.column("text").to_pylist(), strict=True):
                lines = split_lines(text)
                fine = {i: _key(pair) for i, _, pair in chunks(lines, 1)}
                own = {_key(chunk): {fine[at] for at in range(i, stop - 1)} for i, stop, chunk in chunks(lines)}
                ids += [doc] * len(own)
                found += own
                pairs += map(list, own.values())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.int64()),
                                              pa.array(pairs, pa.list_(pa.int64()))], ["doc_id", "chunk", "pairs"])

    return texts(docs).where("doc_id IS NOT NULL").mapInArrow(run, "doc_id bigint, chunk bigint, pairs array<bigint>")


def _in_several(rows: DataFrame) -> DataFrame:
    """(chunk, first_doc) for every hash that several documents hold."""
    return written(rows.groupBy("chunk").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
                   .where("first_doc < last_doc").select("chunk", "first_doc"), "shared-hashes")


def _candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, chunk) for every chunk whose hash other documents hold too.

    Pairs of lines are looked up only in chunks that no earlier document holds:
    a pair's first document never has it in another chunk.
    """
    cut = written(_chunk_rows(docs), "line-chunks")
    placed = cut.join(_in_several(cut), "chunk", "left")
    pairs = placed.where("first_doc IS NULL OR doc_id = first_doc").select("doc_id", F.explode("pairs").alias("chunk"))
    return written(placed.where("first_doc IS NOT NULL").select("doc_id", "chunk")
                   .union(pairs.join(_in_several(pairs), "chunk").select("doc_id", "chunk")), "shared-chunks")


def _chunk_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """(doc_id, chunk, text) for the candidates among the documents' chunks."""
    wanted = candidates.groupBy("doc_id").agg(F.collect_set("chunk").alias("_wanted"))

    def run(batches):
        for block in blocks(batches):
            ids, keys, found = [], [], []
            for doc, text, wanted in zip(*(block.column(c).to_pylist() for c in ("doc_id", "text", "_wanted")), strict=True):
                lines, wanted = split_lines(text), set(wanted)
                own = {chunk: key for spacing in (SPACING, 1) for *_, chunk in chunks(lines, spacing)
                       if (key := _key(chunk)) in wanted}
                ids += [doc] * len(own)
                keys += own.values()
                found += own
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.int64()),
                                              pa.array(found, pa.string())], ["doc_id", "chunk", "text"])

    return texts(docs).join(wanted, "doc_id").mapInArrow(run, "doc_id bigint, chunk bigint, text string")


def repeated_chunks(held: DataFrame) -> DataFrame:
    """(chunk, first_doc) for every chunk that several documents hold, from rows of
    (doc_id, chunk, text). Chunks are grouped by their bytes; where different ones
    share a hash, none of them is listed, so no text goes that isn't elsewhere."""
    same = held.groupBy("chunk", "text").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    return (same.groupBy("chunk").agg(F.count("*").alias("texts"), F.min("first_doc").alias("first_doc"),
                                      F.max("last_doc").alias("last_doc"))
            .where("texts = 1 AND first_doc < last_doc").select("chunk", "first_doc"))


def drop_repeated_chunks(docs: DataFrame, text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with every repeated passage of at least two lines and ``min_words``
    words kept only where it first occurs: in the document with the smallest
    doc_id, and there once.

    Blank lines don't count as lines; those inside and after a passage go with
    it. Each line that goes is still in an earlier document or further up in its
    own. All other columns and texts stay as they are. Rows that repeat a doc_id
    count as one document and so keep their passages; rows with a null doc_id or
    text stay unchanged. A text may become empty.
    """
    candidates = _candidates(docs)
    repeated = written(repeated_chunks(_chunk_texts(docs, candidates)), "repeated-lines")
    spare = (candidates.join(repeated, "chunk").where("doc_id > first_doc")
             .groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("chunk").alias("_spare")))
    paired = docs.join(spare, docs["doc_id"] == spare["_doc"], "left").drop("_doc")
    names = docs.columns

    def run(batches):
        for block in blocks(batches, text_col):
            whole = block.column(text_col).to_pylist()
            ids = block.column("doc_id").to_pylist()
            for i, drop in enumerate(block.column("_spare").to_pylist()):
                if whole[i] is not None and ids[i] is not None:
                    whole[i] = _without(whole[i], set(drop or ()), min_words)
            at = block.schema.get_field_index(text_col)
            yield block.set_column(at, block.schema.field(at), pa.array(whole, pa.string())).select(names)

    return paired.mapInArrow(run, docs.schema)


def _without(text: str, drop: set[int], min_words: int) -> str:
    """The text without the lines of the given chunks and without its own repeats."""
    lines = split_lines(text)
    first: dict[str, int] = {}
    marked = bytearray(len(lines))
    for i, stop, chunk in chunks(lines) if drop else ():
        if _key(chunk) in drop:
            marked[i:stop] = b"\1" * (stop - i)
    for i, stop, pair in chunks(lines, 1):
        # A pair that overlaps its first occurrence is a line said three times, no passage.
        if first.setdefault(pair, stop) <= i or drop and _key(pair) in drop:
            marked[i:stop] = b"\1\1"
    for run in re.finditer(b"\1+", marked):
        if sum(len(line.split()) for line in lines[run.start():run.end()]) < min_words:
            marked[run.start():run.end()] = bytes(run.end() - run.start())
    return "\n".join(line for line, gone in zip(lines, marked) if not gone) if any(marked) else text


def line_report(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_lines, n_removed) for every document: its text after
    the removal, the lines it had and those that went."""
    def n_lines(text: str) -> Column:
        return F.when(F.coalesce(text, F.lit("")) == "", 0).otherwise(F.size(F.split(text, "\n"))).cast("bigint")

    own = docs.select("doc_id", "text", n_lines("text").alias("n_lines"))
    return drop_repeated_chunks(own).withColumn("n_removed", F.col("n_lines") - n_lines("text"))
