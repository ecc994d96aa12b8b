"""Shared steps of the text operators: reading text, bounded blocks of Arrow
rows, tables written to cut lineage, and row numbers over a global order."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import workspace

#: Text bytes that a Python worker handles at once. Numpy temporaries take up
#: to about 50 bytes for each text byte, so this bounds a worker's memory.
BLOCK_BYTES = 1 << 20


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, a null text as the empty one."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of the batches with about ``limit`` bytes of text
    each; a longer text is a slice of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: later steps neither
    recompute it nor depend on the executors that made it."""
    spark = df.sparkSession
    path = workspace(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, *order: str | Column, name: str = "position") -> DataFrame:
    """``df`` with each row's 0-based place in the given global order.

    Rows are range-partitioned, sorted and written once; a row's place is its
    place in its partition plus the rows of all partitions before it, so only
    one count per partition is ever brought together. Rows that tie get
    different places. The order should separate rows well enough for a range
    to fit one task; add a unique column at its end.
    """
    at = f"_{name}_at"
    placed = written(df.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn(at, F.monotonically_increasing_id()), "numbered")
    part = F.shiftright(at, 33)  # monotonic ids hold the partition above bit 33
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
              .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    return (placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_start") + F.col(at).bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("_part", "_start", at))
