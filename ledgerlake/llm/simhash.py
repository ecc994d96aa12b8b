"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A vantage-point tree halves a set of fingerprints by their Hamming distance to
one of them. A fingerprint within ``reach`` bits of another lies on the same
side, or both lie near the boundary: by the triangle inequality their distances
to the vantage point differ by at most ``reach``.

Distances between 64-bit fingerprints lie so close together that most would be
near some boundary. So the bits are split into parts, and each part has a small
tree that deals the fingerprints to shards by their distance in that part alone.
Two fingerprints within ``reach`` bits differ by at most ``reach / parts`` in one
of the parts; there they share a shard, or one lies that near the boundary and
is asked for in the other's shard. Each shard holds a tree over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import components
from ledgerlake.llm.tables import blocks, texts, written

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
#: Fingerprints at home in one shard, about.
SHARD_POINTS = 16_384
#: Fingerprints for each shard in the sample that the dealing trees are fitted on.
#: The sample decides only how even the shards are, never which links are found.
SAMPLE_POINTS = 64
#: The whole sample has about this many at most; beyond it there are fewer for each shard.
SAMPLE_LIMIT = 1 << 20
#: Parts that the bits are split into. With more parts than ``reach`` no
#: boundaries overlap, and each fingerprint is in exactly one shard for each part.
PARTS = 5
#: Fingerprints that a leaf of a shard's tree compares one by one.
LEAF_POINTS = 256


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> bytes:
    """The SimHash of a text, most significant bit first: each bit that over
    half of the shingles' hashes have. All zero without words."""
    words = text.encode().lower().split()  # A-Z only, and ASCII white space
    if not words:
        return bytes(8)
    joined, n = b" ".join(words), max(1, len(words) - shingle_words + 1)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words])[:n].tolist()
    stops = (ends - 1)[-n:].tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts, stops)])
    ones = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(n, 8), axis=1).sum(0, dtype=np.int64)
    return np.packbits(2 * ones > n).tobytes()


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits) with the fingerprint as a signed 64-bit number."""
    def run(batches):
        for block in blocks(batches):
            bits = b"".join(fingerprint(t, shingle_words) for t in block.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(np.frombuffer(bits, ">i8").astype(np.int64))], ["doc_id", "bits"])

    return texts(docs).mapInArrow(run, "doc_id bigint, bits bigint")


class VantageTree:
    """A tree over fingerprints (unsigned 64-bit). Its leaves are numbered from 0."""

    def __init__(self, points: np.ndarray, leaf_points: int):
        self.leaves: list[np.ndarray] = []
        self._points = points
        self._root = self._build(np.arange(len(points)), leaf_points)

    def _build(self, own: np.ndarray, leaf_points: int):
        if len(own) > leaf_points:
            vantage = self._points[own[len(own) // 2]]
            distance = np.bitwise_count(self._points[own] ^ vantage)
            radius = int(np.median(distance))
            inner = distance <= radius
            if inner.all():  # many at the same distance: split below it
                radius -= 1
                inner = distance <= radius
            if inner.any():
                return (vantage, radius, self._build(own[inner], leaf_points), self._build(own[~inner], leaf_points))
        self.leaves.append(own)
        return len(self.leaves) - 1

    def without_points(self) -> VantageTree:
        """Only the vantage points and radii, which is all that ``visits`` needs."""
        self._points, self.leaves = self._points[:0], [own[:0] for own in self.leaves]
        return self

    def visits(self, queries: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
        """(leaf, numbers of the queries) for all leaves that can hold a point
        within ``reach`` of a query."""
        todo = [(self._root, np.arange(len(queries)))]
        while todo:
            node, own = todo.pop()
            if not len(own):
                continue
            if isinstance(node, int):
                yield node, own
                continue
            vantage, radius, inner, outer = node
            distance = np.bitwise_count(queries[own] ^ vantage).astype(np.int16)
            todo += [(inner, own[distance <= radius + reach]), (outer, own[distance > radius - reach])]

    def near(self, queries: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of (query, point) within ``reach`` bits, some at a time."""
        for leaf, own in self.visits(queries, reach):
            points = self.leaves[leaf]
            step = max(1, (1 << 20) // max(1, len(points)))
            for i in range(0, len(own), step):
                some = own[i:i + step]
                q, p = np.nonzero(np.bitwise_count(queries[some, None] ^ self._points[points]) <= reach)
                if len(q):
                    yield some[q], points[p]


def _join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of ``a[i]`` and ``b[i]``; a group's label is its smallest number."""
    while True:
        x, y = label[a], label[b]
        differ = x != y
        if not differ.any():
            return label
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]


def _links(reach: int):
    """Within a shard: joins its own fingerprints to groups, then links each
    asking fingerprint once to every group that it touches. So a dense group
    gives as many links as it has members, not as it has pairs."""
    def run(batches):
        home: list[pa.RecordBatch] = []
        tree = None
        for batch in batches:  # a shard's own rows come first
            is_home = batch.column("home").to_numpy(zero_copy_only=False)
            if is_home.any():
                home.append(batch.filter(batch.column("home")))
            if tree is None and not is_home.all():
                tree, nodes, label, own = start(home)
                yield own
            if tree is not None:
                asking = batch.filter(pa.array(~is_home))
                bits = asking.column("bits").to_numpy().view(np.uint64)
                found = [np.stack([q, label[p]], 1) for q, p in tree.near(bits, reach)]
                if found:
                    q, group = np.unique(np.concatenate(found), axis=0).T
                    yield links(asking.column("node").to_numpy()[q], nodes[group])
        if tree is None and home:
            yield start(home)[-1]

    def start(home):
        rows = pa.Table.from_batches(home) if home else None
        bits = rows["bits"].to_numpy().view(np.uint64) if home else np.empty(0, np.uint64)
        nodes = rows["node"].to_numpy() if home else np.empty(0, np.int64)
        tree, label = VantageTree(bits, LEAF_POINTS), np.arange(len(bits))
        for q, p in tree.near(bits, reach):
            label = _join_labels(label, q, p)
        other = label != np.arange(len(label))
        return tree, nodes, label, links(nodes[other], nodes[label[other]])

    def links(a, b):
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def near_links(points: DataFrame, reach: int = MAX_DISTANCE, parts: int = PARTS) -> DataFrame:
    """Links (a, b) between nodes that connect all fingerprints within
    ``reach`` bits: groups are linked along a tree, not pair by pair.
    ``points`` (node, bits) must not repeat bits; read it from storage."""
    spark = points.sparkSession
    every = max(SHARD_POINTS // SAMPLE_POINTS, -(-points.count() // SAMPLE_LIMIT))
    sample = (points.where(F.pmod(F.xxhash64("bits"), F.lit(every)) == 0).select("bits").toArrow()
              .column("bits").to_numpy().view(np.uint64))
    masks = [np.uint64(sum(1 << bit for bit in range(part, 64, parts))) for part in range(parts)]
    trees = [VantageTree(sample & mask, max(1, SHARD_POINTS // every)).without_points() for mask in masks]
    firsts = np.cumsum([0] + [len(tree.leaves) for tree in trees]).tolist()
    shared = spark.sparkContext.broadcast(trees)

    def deal(batches):
        for batch in batches:
            bits, nodes = batch.column("bits").to_numpy().view(np.uint64), batch.column("node").to_numpy()
            for first, mask, tree in zip(firsts, masks, shared.value):
                home = np.empty(len(bits), np.int32)
                for leaf, own in tree.visits(bits & mask, 0):
                    home[own] = leaf
                dealt = [(leaf, own[home[own] <= leaf])  # of two shards, the later one is asked
                         for leaf, own in tree.visits(bits & mask, reach // parts)]
                if dealt:
                    leaves = np.repeat([leaf for leaf, _ in dealt], [len(own) for _, own in dealt])
                    own = np.concatenate([own for _, own in dealt])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(first + leaves, pa.int32()), pa.array(home[own] == leaves), pa.array(nodes[own]),
                         pa.array(bits[own].view(np.int64))], ["shard", "home", "node", "bits"])

    return (points.select("node", "bits").mapInArrow(deal, "shard int, home boolean, node bigint, bits bigint")
            .repartitionById(firsts[-1], F.col("shard")).sortWithinPartitions(F.desc("home"))
            .mapInArrow(_links(reach), "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, reach: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    Fingerprints that differ in at most ``reach`` bits are linked, and a
    component's id is its smallest doc_id. Null and empty texts have fingerprint
    zero and are linked like any other. Rows that repeat a doc_id are one node;
    a null doc_id gets its fingerprint's component, null if it has no other.
    """
    marked = written(fingerprints(docs, shingle_words), "fingerprints")
    points = written(marked.groupBy("bits").agg(F.min("doc_id").alias("node")), "points")
    groups = components(near_links(points.where("node IS NOT NULL"), reach))
    named = points.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return (marked.join(named, "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, reach: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` without those whose component has a smaller doc_id. Rows that
    repeat the doc_id that stays all stay; so do rows with a null doc_id."""
    spare = near_duplicates(docs, shingle_words, reach).where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(spare, "doc_id", "left_anti").select(docs.columns)
