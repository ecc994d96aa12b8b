"""Finds passages that several documents share, exactly or nearly.

Every window of ``MIN_WORDS`` words is a paragraph. A band of its signature is the
MinHash of its runs of ``RUN_WORDS`` words; neighbouring windows mostly agree, so
only one value in about nine words is stored for each band. Paragraphs that collide
in a band are laid over the first document that holds the same run, compared word
by word, and kept if enough of their five-word shingles agree. Components of
passages found this way get one id; the first copy stays, the others are repeats.

Two passages of 49 words or more with a similarity of 0.8 have at least 24 words in
a row in common, so each window inside these has the same signature in both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.components import components
from ledgerlake.llm.tables import blocks, texts, written

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Words in a paragraph, and in a passage at least: single sentences, headings and
#: licence lines recur in unrelated documents.
MIN_WORDS = 24
#: Words in the runs that signatures are made of. Shorter runs collide more often
#: by chance, longer ones need more values for the same recall.
RUN_WORDS = 8
#: Each band orders the runs differently. The paragraphs of a passage overlap, so one
#: of 51 words has about five values in one band. More bands help where an earlier
#: document holds just these runs, and take as much disk again each.
BANDS = 1
#: Words compared beyond the outermost runs in common: a changed word and the rest
#: of the passage behind it, if that is too short for a run of its own.
MARGIN = 32

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * _ODD[0]
    return x ^ x >> np.uint64(29)


_SEEDS = _mix(np.arange(1, BANDS + 1, dtype=np.uint64) * _ODD[3])


def _word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each lower-cased word."""
    digest = xxhash.xxh3_64_digest
    return np.frombuffer(b"".join([digest(w) for w in text.encode().lower().split()]), ">u8").astype(np.uint64)


def _sliding(reduce: np.ufunc, x: np.ndarray, size: int) -> np.ndarray:
    """The least or greatest of every ``size`` neighbours."""
    have = 1
    while have < size:
        step = min(have, size - have)
        x = reduce(x[:-step], x[step:])
        have += step
    return x


def signatures(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, value) of the MinHashes of all windows, each once for the windows
    that share it. Texts shorter than a window have none."""
    if len(words) < MIN_WORDS:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    run, size = words, 1
    while size < RUN_WORDS:  # hashes of runs, each made of two overlapping or adjacent shorter ones
        step = min(size, RUN_WORDS - size)
        run = _mix(run[:-step] * _ODD[1] + run[step:] * _ODD[2])
        size += step
    width = MIN_WORDS - RUN_WORDS + 1
    places, values = [], []
    for seed in _SEEDS:
        order = _mix(run ^ seed)
        least = np.pad(_sliding(np.minimum, order, width), width - 1)
        at = np.flatnonzero(_sliding(np.maximum, least, width) == order)
        value = order[at]
        # A text that says the same few words again and again has the same run everywhere.
        fresh = np.append(True, (value[1:] != value[:-1]) | (at[1:] // RUN_WORDS != at[:-1] // RUN_WORDS))
        places.append(at[fresh])
        values.append(value[fresh].view(np.int64))
    return np.concatenate(places), np.concatenate(values)


def _signature_rows(docs: DataFrame) -> DataFrame:
    """(value, doc_id, place, lead) for all signatures; ``lead`` marks a value's first place in its document."""
    def run(batches):
        for block in blocks(batches):
            found = [signatures(_word_hashes(text)) for text in block.column("text").to_pylist()]
            doc = np.repeat(block.column("doc_id").to_numpy(), [len(place) for place, _ in found])
            place, value = (np.concatenate(c) for c in zip(*found, strict=True))
            order = np.lexsort((place, value, doc))
            doc, place, value = doc[order], place[order], value[order]
            lead = np.append(True, (value[1:] != value[:-1]) | (doc[1:] != doc[:-1]))[:len(doc)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (value, doc, place, lead)],
                                             ["value", "doc_id", "place", "lead"])

    return docs.mapInArrow(run, "value bigint, doc_id bigint, place bigint, lead boolean")


def _overlays(docs: DataFrame) -> DataFrame:
    """(doc_id, start, stop, first_doc, shift): words of a document that have runs
    in common with the first one that holds these, ``shift`` words further on."""
    rows = written(_signature_rows(docs), "signatures")
    # Written first, so the join reads both sides through a shuffle whose large partitions
    # Spark splits: a run that very many documents hold doesn't land in one task.
    first = written(rows.where("lead").groupBy("value")
                    .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"),
                         F.min_by("place", "doc_id").alias("first_place"))
                    .where("first_doc < last_doc").drop("last_doc"), "first-places")
    laid = (rows.join(first, "value").where("doc_id > first_doc")
            .select("doc_id", "first_doc", (F.col("first_place") - F.col("place")).alias("shift"), "place"))
    in_order = Window.partitionBy("doc_id", "first_doc", "shift").orderBy("place")
    apart = F.coalesce((F.col("place") - F.lag("place").over(in_order) > MARGIN).cast("int"), F.lit(0))
    return (laid.withColumn("apart", apart).withColumn("part", F.sum("apart").over(in_order))
            .groupBy("doc_id", "first_doc", "shift", "part")
            .agg(F.min("place").alias("start"), (F.max("place") + RUN_WORDS).alias("stop")).drop("part"))


def _excerpts(docs: DataFrame, overlays: DataFrame) -> DataFrame:
    """The words to compare, as 32-bit hashes from the word ``at`` on: one row for
    each overlay's copy and one for each different range of a first document."""
    home = ["first_doc", "first_start", "first_stop"]
    copies = overlays.selectExpr("doc_id", "start", "stop", "first_doc", "start + shift AS first_start",
                                 "stop + shift AS first_stop", "true AS is_copy")
    firsts = copies.select(*home).distinct().selectExpr(
        "first_doc AS doc_id", "first_start AS start", "first_stop AS stop", *home, "false AS is_copy")
    fields = ["start", "stop", *home, "is_copy"]
    asked = copies.union(firsts).groupBy("doc_id").agg(F.collect_list(F.struct(*fields)).alias("asked"))

    def run(batches):
        for block in blocks(batches):
            found = []
            for i, text in enumerate(block.column("text").to_pylist()):
                asked = pa.RecordBatch.from_struct_array(block.column("asked")[i].values)
                words = _word_hashes(text).astype("<u4")
                at = np.maximum(asked["start"].to_numpy() - MARGIN, 0)
                ends = asked["stop"].to_numpy() + MARGIN
                cut = [words[a:b].tobytes() for a, b in zip(at.tolist(), ends.tolist())]
                found.append(pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), block.column("doc_id")[i].as_py())), *asked.columns, pa.array(at),
                     pa.array(cut, pa.binary())], ["doc_id", *fields, "at", "words"]))
            if found:
                yield pa.concat_batches(found)

    return docs.join(asked, "doc_id").mapInArrow(
        run, "doc_id bigint, start bigint, stop bigint, first_doc bigint, first_start bigint, first_stop bigint, "
             "is_copy boolean, at bigint, words binary")


def similar_ranges(ours: np.ndarray, theirs: np.ndarray) -> Iterator[tuple[int, int]]:
    """The ranges in which two texts laid over each other are similar.

    Runs of equal words are joined across the words between them as long as the
    whole range keeps the similarity: the shingles inside the runs are those in
    common. Ranges shorter than a passage are left out.
    """
    edges = np.flatnonzero(np.diff(np.concatenate([[False], ours == theirs, [False]])))
    start = stop = common = 0
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if b - a < SHINGLE_WORDS:
            continue
        more = b - a - SHINGLE_WORDS + 1
        either = 2 * (b - start - SHINGLE_WORDS + 1) - common - more
        if stop and common + more >= MIN_SIMILARITY * either:
            stop, common = b, common + more
            continue
        if stop - start >= MIN_WORDS:
            yield start, stop
        start, stop, common = a, b, more
    if stop - start >= MIN_WORDS:
        yield start, stop


def _verified(excerpts: DataFrame) -> DataFrame:
    """(doc_id, start, stop, first_doc, first_start, first_stop) of every similar range."""
    home = ["first_doc", "first_start", "first_stop"]
    firsts = excerpts.where("NOT is_copy").select(*home, F.col("at").alias("first_at"), F.col("words").alias("first_words"))
    pairs = (excerpts.where("is_copy").join(firsts, home)
             .select("doc_id", "first_doc", (F.col("first_start") - F.col("start")).alias("shift"),
                     "at", "words", "first_at", "first_words"))

    def run(batches):
        for block in batches:
            found = []
            for doc, first, shift, at, words, first_at, first_words in zip(*(c.to_pylist() for c in block.columns), strict=True):
                ours, theirs = np.frombuffer(words, "<u4"), np.frombuffer(first_words, "<u4")
                low = max(at, first_at - shift)
                high = min(at + len(ours), first_at + len(theirs) - shift)
                if low < high:  # else a row that repeats the doc_id with a shorter text
                    found += [(doc, low + a, low + b, first, low + a + shift, low + b + shift) for a, b in similar_ranges(
                        ours[low - at:high - at], theirs[low + shift - first_at:high + shift - first_at])]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names)

    names = ["doc_id", "start", "stop", *home]
    return pairs.mapInArrow(run, ", ".join(f"{n} bigint" for n in names))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, start, stop, component_id, removed) for every passage of at least
    ``MIN_WORDS`` words that other documents hold too.

    ``start`` and ``stop`` count white-space separated words. ``removed`` is
    true where an earlier document, one with a smaller doc_id, holds the passage;
    removing these leaves one copy of everything. Where a document repeats one
    passage and is the first to hold another, the two may overlap.
    ``component_id`` is a number that repeats of one passage have in common, and
    with them all passages that overlap them, directly or through others. Case and
    white space make no difference. Documents without repeats, with null or empty
    texts or with a null doc_id have no rows; rows that repeat a doc_id count as
    one document.
    """
    known = texts(docs).where("doc_id IS NOT NULL")
    matches = written(_verified(written(_excerpts(known, _overlays(known)), "excerpts")), "matches")

    # Both sides of a match refer to the range in the first document, which so joins them.
    shared = F.xxhash64("first_doc", "first_start", "first_stop").alias("shared")
    sides = (matches.select("doc_id", "start", "stop", shared, F.lit(True).alias("removed"))
             .union(matches.select("first_doc", "first_start", "first_stop", shared, F.lit(False))).distinct())

    # Overlapping and adjacent ranges are one passage; those of both kinds have one id.
    for name, keys in (("place", ["doc_id"]), ("passage", ["doc_id", "removed"])):
        in_order = Window.partitionBy(*keys).orderBy("start", "stop", "shared")
        before = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        sides = (sides.withColumn(name, F.when(before.isNull() | (F.col("start") > before), F.col("start")))
                 .withColumn(name, F.last(name, ignorenulls=True).over(in_order)))
    placed = written(sides.withColumn("node", F.xxhash64("doc_id", "place")), "passages")
    ids = components(placed.select(F.col("node").alias("a"), F.col("shared").alias("b")))
    return (placed.groupBy("doc_id", "removed", "passage", "node").agg(F.max("stop").alias("stop"))
            .join(ids, "node").select("doc_id", F.col("passage").alias("start"), "stop",
                                      F.col("component").alias("component_id"), "removed"))
