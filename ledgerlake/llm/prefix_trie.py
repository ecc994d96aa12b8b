"""Conversations as a trie of their turns, and what sharing prefixes saves.

Conversations are sorted by their turns, so those with a common beginning are
neighbours. Each task builds the tries of its shards, runs of that order, as
balanced parentheses: the end of a subtree follows from them, and totals over a
subtree are differences of running sums. Only the nodes on a shard's first and
last path, its spines, can go on in another shard. They are few, and one last
task merges them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.parentheses import Parentheses
from ledgerlake.llm.tables import written

#: Bytes that stand for a turn in a path: the checksum of role and text, and the
#: length of the text.
TURN = 20
#: A shard is closed once its paths have this many turns, which bounds a task's memory.
SHARD_TURNS = 1 << 18

_NODE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
         "saved_chars bigint, ends string")
#: What only spines and their children have: keys of the node and of its parent,
#: the length of its text, and its shard's place in the order.
_SPINE = "key binary, parent_key binary, chars bigint, shard bigint"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path) with ``TURN`` bytes for each turn, in order of number and
    checksum, null first. ``conversations`` (conv_id) may name some without turns."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.concat(F.md5(F.encode(F.concat(F.length(role), F.lit(":"), role, text), "UTF-8")),
                   F.lpad(F.hex(F.length(text)), 8, "0"))
    said = turns.select("conv_id", F.struct(F.col("turn").isNotNull(), "turn", key.alias("key")).alias("said"))
    if conversations is not None:
        said = said.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    return (said.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("bigint").alias("conv_id"))
            .agg(F.array_sort(F.collect_list("said")).alias("said"))
            .select("conv_id", F.unhex(F.array_join("said.key", "")).alias("path")))


def _common(a: bytes, b: bytes) -> int:
    """Turns that two paths have in common at their start."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // TURN
    differ = np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)
    return int(differ.argmax()) // TURN


def _keys(path: bytes) -> list[bytes]:
    """A key for each prefix of a path, from the empty one on."""
    digest, keys = hashlib.blake2b(digest_size=16), []
    for i in range(0, len(path) + 1, TURN):
        keys.append(digest.digest())
        digest.update(path[i:i + TURN])
    return keys


def _joined(convs: list[int]) -> str:
    return ",".join(map(str, convs))


def shard_nodes(paths: list[bytes], convs: list[int], shard: int) -> pa.RecordBatch:
    """The nodes of the trie of sorted paths, as rows of ``_NODE`` and ``_SPINE``.

    On a spine, totals leave out what the spine's nodes add themselves, since
    that depends on other shards, and ``ends`` has the ids instead of their hash.
    """
    rows = []              # (closing, opening) parentheses before each path's end
    parent, depth, chars = [-1], [0], [0]
    stack, before = [0], b""
    end_of = []
    for path in paths:
        if path != before:
            common = _common(before, path)
            opened = len(path) // TURN - common
            rows.append((len(stack) - 1 - common, opened))
            first = len(parent)
            parent += [stack[common], *range(first, first + opened - 1)][:opened]
            depth += range(common + 1, common + opened + 1)
            chars += [int.from_bytes(path[i + 16:i + TURN], "big") for i in range(common * TURN, len(path), TURN)]
            stack[common + 1:] = range(first, first + opened)
            before = path
        end_of.append(stack[-1])
    counts = np.array([(0, 1), *rows, (len(stack), 0)]).ravel()
    tree = Parentheses(np.repeat(np.arange(len(counts)) % 2 == 1, counts))
    n, stop = len(parent), tree.subtree_ends()

    def below(own: np.ndarray) -> np.ndarray:
        """The sum over each subtree."""
        total = np.concatenate([[0], np.cumsum(own)])
        return total[stop] - total[:-1]

    spine = np.zeros(n, bool)
    spine[stack] = True
    spine[:len(paths[0]) // TURN + 1] = True
    parents = np.array(parent)
    ended = np.bincount(end_of, minlength=n)
    n_convs = below(ended)
    children = np.bincount(parents[~spine], minlength=n)
    leaves = below(tree.is_leaf & ~spine)
    saved = below(np.where(spine, 0, (n_convs - 1) * np.array(chars)))

    least: list[int] = [1 << 63] * n
    for node, conv in zip(end_of, convs):
        least[node] = min(least[node], conv)
    for node in range(n - 1, 0, -1):
        least[parent[node]] = min(least[parent[node]], least[node])

    places = np.concatenate([[0], np.cumsum(ended)])  # paths are sorted, so a node's conversations stand together
    ends = [_joined(convs[places[i]:places[i + 1]]) for i in range(n)]
    keys: dict[int, bytes] = dict(enumerate(_keys(paths[0]))) | dict(zip(stack, _keys(paths[-1])))
    ends = [own if i in keys else hashlib.sha256(own.encode()).hexdigest() for i, own in enumerate(ends)]
    up = [None if p < 0 or p in keys else least[p] for p in parent]
    return pa.RecordBatch.from_pydict({
        "conv_id": pa.array(least, pa.int64()), "depth": depth, "parent_conv_id": pa.array(up, pa.int64()),
        "n_convs": n_convs, "n_children": children, "n_leaves": leaves, "saved_chars": saved, "ends": ends,
        "key": pa.array([keys.get(i) for i in range(n)], pa.binary()),
        "parent_key": pa.array([keys.get(p) for p in parent], pa.binary()), "chars": chars, "shard": [shard] * n})


def _shards(batches) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 33
    paths, convs, held = [], [], 0
    for batch in batches:
        for path, conv in zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist()):
            paths.append(path)
            convs.append(conv)
            held += len(path) // TURN + 1
            if held >= SHARD_TURNS:
                yield shard_nodes(paths, convs, number)
                number, paths, convs, held = number + 1, [], [], 0
    if paths:
        yield shard_nodes(paths, convs, number)


def _merge(batches) -> Iterator[pa.RecordBatch]:
    """Merges the parts of each spine node, which come in the order of their shards."""
    nodes: dict[bytes, dict] = {}
    for batch in batches:
        for part in batch.to_pylist():
            node = nodes.setdefault(part["key"], part)
            if node is part:
                node |= {"hash": hashlib.sha256(), "separator": "", "more_leaves": 0, "more_saved": 0}
            else:
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                for total in ("n_convs", "n_children", "n_leaves", "saved_chars"):
                    node[total] += part[total]
            if part["ends"]:
                node["hash"].update((node["separator"] + part["ends"]).encode())
                node["separator"] = ","
                node["ends"] = None
    for node in sorted(nodes.values(), key=lambda n: -n["depth"]):  # children before their parents
        node["more_leaves"] += node["n_children"] == 0
        node["more_saved"] += (node["n_convs"] - 1) * node["chars"]
        node["n_leaves"] += node["more_leaves"]
        node["saved_chars"] += node["more_saved"]
        if parent := nodes.get(node["parent_key"]):
            node["parent_conv_id"] = parent["conv_id"]
            parent["n_children"] += 1
            parent["more_leaves"] += node["more_leaves"]
            parent["more_saved"] += node["more_saved"]
        node["ends"] = node.pop("hash").hexdigest()
    names = [c.split()[0] for c in _NODE.split(", ")] + ["key"]
    merged = list(nodes.values())
    for i in range(0, len(merged), 10_000):
        some = merged[i:i + 10_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array([n[c] for n in some], pa.binary() if c == "key" else pa.string() if c == "ends" else pa.int64())
             for c in names], names)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the trie of all conversations.

    ``turns`` has (conv_id, turn, role, text). A node is a sequence of first
    turns that at least one conversation has, from the empty one at depth 0 on:

    - conv_id: the smallest conversation that starts so; parent_conv_id: the one
      of the node above, null at the top;
    - depth: the number of turns; n_convs: conversations that start so;
    - n_children, n_leaves: nodes right below; nodes in the subtree, itself
      included, with none below;
    - saved_chars: characters that need not be stored or computed again below and
      at this node when each turn is kept once;
    - ends_sha256: checksum of the sorted, comma-joined ids of the conversations
      that have no further turns.

    Turns are equal if role and text are; null ones count as empty. Turns are
    sorted by number, null first, then in an arbitrary but fixed order; repeated
    rows are turns of their own. Turns with a null conv_id belong to no
    conversation. ``conversations`` (conv_id) may add some without turns. No
    conversations give no nodes. A path takes 20 bytes a turn, and equal
    conversations are spread over tasks like any others.
    """
    paths = written(conversation_paths(turns, conversations), "conversation-paths")
    nodes = written(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                    .mapInArrow(_shards, f"{_NODE}, {_SPINE}"), "trie-shards")
    spines = written(nodes.where("key IS NOT NULL").repartition(1).sortWithinPartitions("shard", "depth")
                     .mapInArrow(_merge, f"{_NODE}, key binary"), "trie-spines")
    names = [F.col(c.split()[0]) for c in _NODE.split(", ")]
    names[-1] = F.col("ends").alias("ends_sha256")
    above = spines.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_above"))
    inner = (nodes.where("key IS NULL").join(above, "parent_key", "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above")))
    return inner.select(names).unionByName(spines.select(names))
