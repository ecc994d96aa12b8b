"""Sharding along a Hilbert curve over several columns.

Neighbours on the curve are neighbours in every column, so a shard, a run of the
curve, spans a small range of each column. A reader that filters on any of them
skips most shards by their minima and maxima.
"""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import numbered

#: Each column is cut into 2 ** BITS cells.
BITS = 6


def curve_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place on the Hilbert curve of each row of ``cells``, whose columns
    are coordinates of ``bits`` bits.

    Follows the curve from the largest cube to the smallest: at each level the
    coordinates' top bits choose a sub-cube, and what lies below is reflected or
    has axes exchanged as the curve enters that sub-cube.
    """
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for level in reversed(range(1, bits)):
        low = (1 << level) - 1
        for axis in range(n):
            flip = (x[axis] >> level & 1).astype(bool)
            swap = np.where(flip, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[axis] ^= swap
    for axis in range(1, n):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for level in range(1, bits):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    index = np.zeros_like(x[0])
    for level in reversed(range(bits)):
        for axis in range(n):
            index = index << 1 | (x[axis] >> level & 1)
    return index


def _number(df: DataFrame, name: str) -> Column:
    """A column as numbers in the same order. For text these are the seven bytes
    after what all values have in common at their start."""
    kind = df.schema[name].dataType.simpleString()
    if kind.startswith(("tinyint", "smallint", "int", "bigint", "float", "double", "decimal")):
        return F.col(name).cast("double")
    text = F.col(name).cast("string")
    low, high = (t or "" for t in df.agg(F.min(text), F.max(text)).first())
    common = len(commonprefix([low.encode(), high.encode()]))
    start = F.substring(F.hex(F.encode(text, "UTF-8")), 2 * common + 1, 14)
    return F.conv(F.rpad(start, 14, "0"), 16, 10).cast("double")


def _bounds(df: DataFrame, number: Column, bits: int = BITS) -> np.ndarray:
    """What separates the quantiles of a column, one less than there are cells."""
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    return np.array(df.agg(F.percentile_approx(number, shares, 50 << bits)).first()[0] or [])


def cells(numbers: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The quantile of each number, so that cells are in the order of the values and
    hold about equally many rows. A frequent value takes up several; it lies in the
    middle one, so that chance doesn't move it across an edge."""
    return (np.searchsorted(bounds, numbers, side="left") + np.searchsorted(bounds, numbers, side="right")) // 2


def assign_shards(df: DataFrame, columns: list[str], shards: int, unique: str) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the gapless
    place in the shard.

    Rows are sorted by their place on the curve over ``columns``, then by
    ``unique``, and cut into runs whose lengths differ by at most one. Equal
    rows are neighbours and may be cut apart. An empty table stays empty.
    """
    numbers = [_number(df, c) for c in columns]
    bounds = [_bounds(df, number) for number in numbers]

    @F.pandas_udf("bigint")
    def place(values: pd.Series) -> pd.Series:
        if not len(values):
            return pd.Series(np.empty(0, np.int64))
        own = np.stack(values.to_numpy())
        return pd.Series(curve_index(np.stack([cells(own[:, i], b) for i, b in enumerate(bounds)], 1)))

    lowest = F.lit(float("-inf"))  # where null lies
    rows = numbered(df.withColumn("_curve", place(F.array(*(F.coalesce(n, lowest) for n in numbers)))), "_curve", unique, name="_place")
    count = df.count()
    # A shard starts at the first place that is at least its share of all rows.
    return (rows.withColumn("shard", F.expr(f"CAST((_place * {shards}) DIV {max(1, count)} AS int)"))
            .withColumn("slot", F.expr(f"_place - (shard * {count}L + {shards - 1}) DIV {shards}"))
            .drop("_curve", "_place"))


def write_shards(df: DataFrame, path: str) -> None:
    """Writes the rows of ``assign_shards`` as Parquet, one folder for each
    shard, in slot order."""
    shards = df.agg(F.max("shard")).first()[0]
    (df.repartitionById((shards or 0) + 1, F.col("shard")).sortWithinPartitions("slot")
     .write.partitionBy("shard").parquet(path))


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Where each document goes when sharded by language, source and length:
    doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, law, shard, slot,
    grown_shard. The law is ``rows``: shards differ by at most one document. A
    null text counts as empty. Only these few columns are moved, never texts."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"),
                       F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), "lang", "source")
    return assign_shards(rows, ["lang", "source", "size"], shards, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
