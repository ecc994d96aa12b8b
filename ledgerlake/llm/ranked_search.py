"""Ranked search for many queries at once, by owners of terms in turn.

The index has the postings of the queries' terms, in buckets of documents. Its
terms are dealt to owners from rare to common. The queries travel past the owners
in bundles, one for each bucket: a bundle carries the scores so far of the
documents that it has met, and each owner adds what its terms are worth. Rare
terms give most of a score and have few postings. So after each owner it is known
what the last document of the result scores at least, and documents that can't
reach that any more are left behind. The result is exact.

All scores are whole numbers, so the order of additions makes no difference.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.decontaminate import words
from ledgerlake.llm.tables import blocks, texts, written

#: Documents that a query finds at most.
TOP = 20
#: Text bytes in a bucket of documents.
BUCKET_BYTES = 4 << 20
#: Each owner's terms, from the rarest on, have up to this share of all postings.
OWNERS = (0.03, 0.2, 1.0)
#: Queries in a bundle. It bounds the scores that a task holds; further ones take another round.
BUNDLE = 1000

_POSTINGS = "bucket bigint, term int, places array<int>, counts array<int>, doc_ids array<bigint>"
_SCORES = "bucket bigint, item int, places array<int>, scores array<bigint>"


def index_terms(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """The postings of numbered terms, as one row for each term of a bucket:
    the documents that hold it, by their places in the bucket, and how often. A row
    without a term lists the bucket's documents and how many terms each has."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches):
        bucket = TaskContext.get().partitionId() << 33
        for block in blocks(batches, limit=BUCKET_BYTES):
            docs_of, whole = block.column("doc_id").to_pylist(), block.column("text").to_pylist()
            order = sorted(range(len(whole)), key=lambda i: (docs_of[i] is not None, docs_of[i] or 0))
            ids, sizes = [], []
            for i in order:  # so the places of equally good documents are in the right order
                own = words(whole[i])
                sizes.append(len(own))
                own = np.fromiter(map(shared.value.get, own, repeat(-1)), np.int64, len(own))
                ids.append(own[own >= 0])
            place = np.repeat(np.arange(len(ids)), [len(i) for i in ids])
            found, counts = np.unique(np.concatenate(ids) * len(ids) + place, return_counts=True)
            term, place = np.divmod(found, len(ids))
            starts = np.flatnonzero(np.diff(term, prepend=-1))
            ends = pa.array([0, *np.append(starts[1:], len(term))[:len(starts)], len(term) + len(sizes)], pa.int32())
            yield pa.RecordBatch.from_arrays([
                pa.array([bucket] * (len(starts) + 1)), pa.array([*term[starts].tolist(), None], pa.int32()),
                pa.ListArray.from_arrays(ends, pa.array(np.concatenate([place, np.arange(len(sizes))]), pa.int32())),
                pa.ListArray.from_arrays(ends, pa.array(np.concatenate([counts, sizes]), pa.int32())),
                pa.array([None] * len(starts) + [[docs_of[i] for i in order]], pa.list_(pa.int64()))],
                ["bucket", "term", "places", "counts", "doc_ids"])
            bucket += 1

    return texts(docs).mapInArrow(run, _POSTINGS)


@dataclass
class Collection:
    """What a score needs to know of all documents, and of each query term."""

    documents: int
    words: int
    weights: dict[int, int]
    #: The most that one use of the term in a query can add to a document's score.
    most: dict[int, int]
    owner: dict[int, int]

    @classmethod
    def of(cls, index: DataFrame) -> Collection:
        sizes = index.where("term IS NULL").select(F.explode("counts").alias("n")).where("n > 0")
        documents, total = sizes.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        terms = (index.where("term IS NOT NULL").groupBy("term")
                 .agg(F.sum(F.size("places")).alias("df"), F.max(F.array_max("counts")).alias("tf")).orderBy("df", "term").collect())
        weights = {r.term: math.floor(1000 * math.log((2 * documents + 2) / (2 * r.df + 1))) for r in terms}
        # A document of no length at all would get the most.
        most = {r.term: weights[r.term] * int(saturation(r.tf, np.int64(75))) for r in terms}
        ends = np.cumsum([r.df for r in terms]) / max(1, sum(r.df for r in terms))
        owner = np.searchsorted(OWNERS[:-1], ends, side="left").tolist()
        return cls(documents, total, weights, most, dict(zip(weights, owner)))

    def length_norm(self, sizes: np.ndarray) -> np.ndarray:
        """100 for a document of average length, less for shorter ones."""
        return 75 + 25 * sizes.astype(np.int64) * self.documents // max(1, self.words)


def saturation(count, norm):
    """What a term that occurs ``count`` times adds, in millionths of its weight."""
    return 1_000_000_000 * count // (1000 * count + 12 * norm)


def _owner_stage(owner: int, items: list[Counter], stats: Collection, bar: list[int], top: int | None):
    """One owner's work on a bundle: (scores so far, postings) to new scores.

    ``bar`` is the least score in each query's result as far as known. With
    ``top``, only so many of the best documents of each query go on."""
    own_terms = [[(t, n) for t, n in item.items() if stats.owner.get(t) == owner] for item in items]
    later = [sum(n * stats.most[t] for t, n in item.items() if stats.owner.get(t, -1) > owner) for item in items]
    now = [sum(n * stats.most[t] for t, n in own) for own in own_terms]

    def run(scores: pa.Table, postings: pa.Table) -> pa.Table:
        held = {r["item"]: r for r in scores.select(["item", "places", "scores"]).to_pylist()} if scores.num_rows else {}
        terms = postings["term"].to_pylist()
        places = {t: postings["places"][i].values.to_numpy() for i, t in enumerate(terms)}
        counts = {t: postings["counts"][i].values.to_numpy().astype(np.int64) for i, t in enumerate(terms)}
        norm = stats.length_norm(counts[None])
        worth = {t: stats.weights[t] * saturation(counts[t], norm[places[t]]) for t in terms if t is not None}
        rows = []
        for i, own in enumerate(own_terms):
            met = held.get(i)
            own = [(t, n) for t, n in own if t in worth]
            if not own and not met:
                continue
            total = np.zeros(len(norm), np.int64)
            for t, n in own:
                total[places[t]] += n * worth[t]
            if met:
                total[met["places"]] += np.array(met["scores"], np.int64)
            if bar[i] > now[i] + later[i]:  # only documents that the bundle carries can still get there
                carried = np.zeros(len(norm), bool)
                carried[met["places"] if met else []] = True
                total[~carried] = 0
            left = np.flatnonzero((total > 0) & (total + later[i] >= bar[i]))
            if top is not None:
                left = left[np.argsort(-total[left], kind="stable")[:top]]
            if len(left):
                rows.append((i, left, total[left]))
        return pa.table({"bucket": pa.array([postings["bucket"][0].as_py()] * len(rows), pa.int64()),
                         "item": pa.array([r[0] for r in rows], pa.int32()),
                         "places": pa.array([r[1] for r in rows], pa.list_(pa.int32())),
                         "scores": pa.array([r[2] for r in rows], pa.list_(pa.int64()))})

    return run


def _rank(index: DataFrame, stats: Collection, items: list[Counter], top: int) -> DataFrame:
    """(item, rank, doc_id, score) for one bundle of queries, numbered from 0."""
    spark = index.sparkSession
    listing = index.where("term IS NULL")
    owners = spark.createDataFrame(list(stats.owner.items()), "term int, owner int")
    scores, bar = spark.createDataFrame([], _SCORES), [0] * len(items)
    for owner in range(len(OWNERS)):
        last = owner == len(OWNERS) - 1
        postings = index.join(owners.where(F.col("owner") == owner).select("term"), "term").select(index.columns)
        scores = (scores.groupBy("bucket").cogroup(postings.union(listing).groupBy("bucket"))
                  .applyInArrow(_owner_stage(owner, items, stats, bar, top if last else None), _SCORES))
        if not last:
            scores = written(scores, "bundles")
            best = scores.select("item", F.explode(F.slice(F.sort_array("scores", asc=False), 1, top)).alias("score"))
            place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score")))
            for r in best.withColumn("place", place).where(F.col("place") <= top).where(F.col("place") == top).collect():
                bar[r.item] = r.score
    found = (scores.withColumn("at", F.explode(F.arrays_zip("places", "scores"))).select("bucket", "item", "at.*")
             .join(listing.select("bucket", "doc_ids"), "bucket")
             .select("item", F.get("doc_ids", F.col("places")).alias("doc_id"), F.col("scores").alias("score")))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("item", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` best documents with a score
    above 0 for each row of ``queries`` (item_id, text).

    Terms are runs of ASCII letters and digits and of all non-ASCII characters,
    A-Z in lower case. A document scores for each term of the query, repeats
    included: more for terms that few documents hold and that it holds often, less
    if it is long. Equal scores are in the order of doc_id, null first.

    Null and empty texts have no terms: such documents aren't found and such
    queries find nothing. Repeated rows count each on their own, in ``docs`` as in
    ``queries``. The queries and their terms pass through the driver, documents
    never do.
    """
    spark = docs.sparkSession
    asked = queries.select("item_id", F.coalesce("text", F.lit("")).alias("text")).collect()
    terms: dict[bytes, int] = {}
    items = [Counter(terms.setdefault(w, len(terms)) for w in words(r.text)) for r in asked]
    names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(asked)],
                                  f"item int, item_id {queries.schema['item_id'].dataType.simpleString()}")
    index = written(index_terms(docs, terms), "term-index")
    stats = Collection.of(index)
    found = spark.createDataFrame([], "item int, rank int, doc_id bigint, score bigint")
    for start in range(0, len(items), BUNDLE):
        found = found.union(_rank(index, stats, items[start:start + BUNDLE], top).withColumn("item", F.col("item") + start))
    return found.join(names, "item").select("item_id", "rank", "doc_id", "score")
