"""Token-id files for training runs.

A file holds the ids of consecutive documents. Ids are ranked by how often they
occur in the file, so frequent ones have small ranks, and each rank takes one to
four bytes. The lengths stand apart from the data: two bits for each id, four
ids to a control byte. A reader therefore finds all positions by a table lookup
over the control bytes and a running sum, with no branch for each id.

Layout, all integers little-endian: ``HEADER`` as unsigned 64-bit integers
(magic, documents, ids, ranked ids, data bytes), the ranked ids (4 bytes each),
the number of ids of each document (8 bytes each), control bytes, data bytes.
Document ids stand in the manifest, the table that lists the files' documents.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm.tables import blocks, texts, written
from ledgerlake.llm.token_text import TextEncoder, byte_letters
from ledgerlake.session import workspace

MAGIC = 0x314B4F54  # "TOK1"
HEADER = ("magic", "documents", "ids", "ranked", "data_bytes")
#: A file is closed once it holds this many ids, which bounds a writer's memory.
FILE_IDS = 2_000_000
#: For each control byte, the byte lengths of its four ids.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def pack(documents: list[np.ndarray]) -> bytes:
    """A file's content for the ids of its documents."""
    ids = np.concatenate([*documents, np.empty(0, np.uint32)]).astype(np.uint32)
    counts = np.bincount(ids)
    ranked = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank_of = np.zeros(len(counts), np.uint32)
    rank_of[ranked] = np.arange(len(ranked), dtype=np.uint32)
    ranks = rank_of[ids]
    codes = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    four = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    four[:len(ids)] = codes
    control = (four.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    used = np.arange(4) <= codes[:, None]
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[used]
    head = np.array([MAGIC, len(documents), len(ids), len(ranked), len(data)], "<u8")
    sizes = np.array([len(d) for d in documents], "<u8")
    return b"".join(a.tobytes() for a in (head, ranked.astype("<u4"), sizes, control, data))


def unpack(content: bytes) -> list[np.ndarray]:
    """The ids of each document of a file, as ``pack`` was given them."""
    magic, documents, n, ranked, size = np.frombuffer(content, "<u8", len(HEADER)).tolist()
    if magic != MAGIC:
        raise ValueError("not a token-id file")
    at = 8 * len(HEADER)
    table = np.frombuffer(content, "<u4", ranked, at)
    sizes = np.frombuffer(content, "<u8", documents, at := at + 4 * ranked)
    control = np.frombuffer(content, np.uint8, -(-n // 4), at := at + 8 * documents)
    data = np.frombuffer(content, np.uint8, size, at + len(control))
    lengths = LENGTHS[control].reshape(-1)[:n]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    ranks = np.zeros(n, np.uint32)
    for byte in range(4):
        more = lengths > byte
        ranks[more] |= data[starts[more] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return np.split(table[ranks], np.cumsum(sizes[:-1].astype(np.int64))) if documents else []


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> TextEncoder:
    """The tokenizers library's model behind a cache of words."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker for each core
    tokenizer = Tokenizer.from_str(tokenizer_json)
    letters = byte_letters()
    packed = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size(with_added_tokens=True))]
    model, pattern = tokenizer.model, json.loads(tokenizer_json)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]

    def encode_pieces(pieces: list[str]) -> list[bytes]:
        spelled = (p if p.isascii() and p.isalnum() else p.encode().decode("latin-1").translate(letters)
                   for p in pieces)
        return [b"".join([packed[t.id] for t in model.tokenize(p)]) for p in spelled]

    return TextEncoder(tokenizer, pattern, encode_pieces)


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)


def write_token_files(docs: DataFrame, tokenizer_json: str, folder: str, end_id: int,
                      partitions: int | None = None) -> DataFrame:
    """Writes the ids of all documents, each followed by ``end_id``, into files
    in ``folder`` and returns the manifest: (path, place, doc_ids, n_ids), one
    row for each file; ``place`` sorts the files so that doc_id ascends.

    A null text has only the end id; repeated doc_ids stay side by side; a null
    doc_id sorts first. No documents: no files. Files are named anew by each
    attempt of a task and only those of finished tasks are in the manifest, so
    a lost executor or a repeated task leaves nothing wrong behind, at most a
    file that nothing lists. ``folder`` is a URI or path that all executors
    reach.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from the id column alone, so no text is read or encoded for them.
    shares = [i / partitions for i in range(1, partitions)]
    bounds = (docs.agg(F.percentile_approx("doc_id", shares, 20 * partitions)).first()[0] if shares else None) or []
    end = end_id.to_bytes(4, "little")

    def encode(batches):
        for block in blocks(batches):
            ids = [np.frombuffer(i + end, "<u4") for i in _encoder(shared.value).encode(block.column("text").to_pylist())]
            small = [i.astype("<u2").tobytes() if not len(i) or i.max() < 1 << 16 else i.tobytes() for i in ids]
            keys = block.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(np.searchsorted(bounds, keys, side="left").astype(np.int32)),
                 pa.array([len(i) for i in ids], pa.int64()), pa.array(small, pa.binary())],
                ["doc_id", "range", "n_ids", "ids"])

    def write(batches):
        store, root = _store(folder)
        part = TaskContext.get().partitionId()
        for number, (keys, documents) in enumerate(_files(batches)):
            path = f"{root}/part-{part:05d}-{number:05d}-{uuid.uuid4().hex}.tok"
            with store.open_output_stream(path) as out:
                out.write(pack(documents))
            yield pa.RecordBatch.from_pydict(
                {"path": [path], "place": [(part << 32) + number], "doc_ids": pa.array([keys], pa.list_(pa.int64())),
                 "n_ids": pa.array([sum(map(len, documents))], pa.int64())})

    store, root = _store(folder)
    store.create_dir(root, recursive=True)
    tokens = texts(docs).mapInArrow(encode, "doc_id bigint, range int, n_ids bigint, ids binary")
    return written(tokens.repartitionById(partitions, F.col("range")).sortWithinPartitions("doc_id")
                   .mapInArrow(write, "path string, place bigint, doc_ids array<bigint>, n_ids bigint"), "manifest")


def _files(batches) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Document ids and ids of tokens, cut after every ``FILE_IDS`` tokens."""
    keys, documents, held = [], [], 0
    for batch in batches:
        for key, n, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n_ids", "ids")), strict=True):
            keys.append(key)
            documents.append(np.frombuffer(ids, "<u2" if len(ids) == 2 * n else "<u4"))
            held += n
            if held >= FILE_IDS:
                yield keys, documents
                keys, documents, held = [], [], 0
    if keys:
        yield keys, documents


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, ids) from the files of a manifest: ``start`` counts the
    ids of all documents before it."""
    def read(batches):
        store = _store(folder)[0]
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(row["path"]) as file:
                    documents = unpack(file.read())
                ends = np.cumsum([0, *map(len, documents)]) + row["start"]
                for i in range(0, len(documents), 500):
                    some = documents[i:i + 500]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["doc_ids"][i:i + 500], pa.int64()), pa.array(ends[i:i + len(some)], pa.int64()),
                         pa.array([d.astype("<u4").tobytes() for d in some], pa.binary())], ["doc_id", "start", "ids"])

    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    starts = manifest.select("place", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    return (manifest.join(starts, "place").select("path", "doc_ids", "start")
            .repartition(manifest.sparkSession.sparkContext.defaultParallelism * 4, "path")
            .mapInArrow(read, "doc_id bigint, start bigint, ids binary"))


def token_file_index(docs: DataFrame, tokenizer_json: str, end_id: int = 1) -> DataFrame:
    """Writes the documents' token files into the shared folder, reads them
    back, and describes what they hold: (doc_id, start, n_tokens, ids_crc32)."""
    folder = workspace(docs.sparkSession, "token-files")
    manifest = write_token_files(docs, tokenizer_json, folder, end_id)
    return read_token_files(manifest, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
