"""Quality rules by compression: repetitive text shrinks too much, random or
encoded text too little."""

from __future__ import annotations

from bisect import bisect_left
from math import inf
from statistics import fmean

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from ledgerlake.llm.tables import blocks, texts

#: (up to this many bytes, lowest, highest ratio of compressed to plain bytes) at
#: zstandard's level 3. The longer a text, the more of it the compressor has seen
#: before; the frame itself weighs on short ones. The lowest ratios lie a few
#: percent below those of prose labelled as good; tables, symbol noise and text in
#: capitals repeat more and fall short of them.
DOCUMENT_BANDS = (
    (250, 0.48, 1.25), (400, 0.49, 1.0), (800, 0.49, 0.88), (1600, 0.46, 0.80),
    (3200, 0.44, 0.75), (6400, 0.42, 0.72), (12800, 0.405, 0.70), (25600, 0.38, 0.70), (102400, 0.36, 0.70),
    (409600, 0.345, 0.70), (inf, 0.335, 0.70),
)
#: The mean ratio of a longer text's blocks of this size has to fit their band too.
#: Those see repeats within a block, the whole text's ratio also those across blocks.
BLOCK = 12800
#: Fixed chunks are as long as this, and one is odd outside these ratios.
CHUNK_BYTES = 2048
CHUNK_BAND = (0.42, 0.75)
#: A document may have this share of odd chunks.
ODD_CHUNKS = 0.5
MIN_WORDS = 50
#: Percent of the words that may stand in repeated three-word windows.
MAX_REPEATED = 50
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"

SCHEMA = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
          "base_failed boolean, ratio double, odd_chunks bigint, kept boolean")


def repeated_words(words: list[bytes]) -> int:
    """Words in three-word windows that occur at least twice."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words])
    pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
    _, window, counts = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    again = counts[window] > 1
    hit = np.zeros(len(words), bool)
    for i in range(3):
        hit[i:len(words) - 2 + i] |= again
    return int(hit.sum())


def _block_ratio(raw: bytes, compressor: zstandard.ZstdCompressor) -> float:
    """The mean ratio of a long text's blocks; the last one reaches back to be whole."""
    starts = [*range(0, len(raw) - BLOCK, BLOCK), len(raw) - BLOCK]
    return fmean(len(compressor.compress(raw[i:i + BLOCK])) / BLOCK for i in starts)


def _fits(ratio: float, size: int) -> bool:
    """Whether a text of so many bytes may have this ratio."""
    _, low, high = DOCUMENT_BANDS[bisect_left(DOCUMENT_BANDS, (size,))]
    return low <= ratio <= high


def judge(text: str, compressor: zstandard.ZstdCompressor) -> tuple:
    """The row of ``SCHEMA`` for a text."""
    raw = text.encode()
    words = raw.split()  # bytes split at the six ASCII white-space characters
    lines = [line for line in raw.split(b"\n") if line.strip()]
    again = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * again > MAX_REPEATED * len(words)
    ratio = len(compressor.compress(raw)) / max(1, len(raw))
    fits = _fits(ratio, len(raw)) and (len(raw) <= BLOCK or _fits(_block_ratio(raw, compressor), BLOCK))
    # The rest of a text after its last whole chunk is judged with the document only.
    chunks = [raw[i:i + CHUNK_BYTES] for i in range(0, len(raw) - CHUNK_BYTES + 1, CHUNK_BYTES)]
    odd = sum(not CHUNK_BAND[0] <= len(compressor.compress(c)) / CHUNK_BYTES <= CHUNK_BAND[1] for c in chunks)
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), again, failed, ratio, odd,
            not failed and fits and odd <= ODD_CHUNKS * len(chunks))


def quality(docs: DataFrame) -> DataFrame:
    """One row for each document: doc_id and ``SCHEMA``.

    ``base_failed`` marks texts of under 50 words or with over half their words
    in repeated three-word windows. ``kept`` also needs the compression ratios of
    the whole text, and of a long one's blocks, to lie in the bands for their
    lengths, and at most half of its fixed chunks outside theirs. A null or empty text has no words, so it
    fails; repeated rows are judged each on their own.
    """
    def run(batches):
        compressor = zstandard.ZstdCompressor(level=3)
        for block in blocks(batches):
            rows = [judge(t, compressor) for t in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), *(pa.array(c) for c in zip(*rows, strict=True))], names)

    source = texts(docs)
    names = ["doc_id", *(c.split()[0] for c in SCHEMA.split(", "))]
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, {SCHEMA}")


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text ``quality`` keeps, with all their columns."""
    def run(batches):
        compressor = zstandard.ZstdCompressor(level=3)
        for block in blocks(batches, text_col):
            kept = [t is not None and judge(t, compressor)[-1] for t in block.column(text_col).to_pylist()]
            yield block.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
