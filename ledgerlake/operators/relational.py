"""Small relational helpers shared by the reports.

Each helper returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest estimated size, in bytes, of a side we broadcast explicitly. The
#: catalog of products is a few kilobytes; anything above this bound takes a
#: shuffled join instead (and AQE may still pick a broadcast at run time).
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_size_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` after optimisation (file sizes for scans)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def broadcast_if_small(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its estimated size is within ``limit_bytes``.

    Above the bound the frame is returned unchanged, so the planner shuffles
    both sides by the join key instead of copying a large side to every task.
    """
    return F.broadcast(df) if estimated_size_bytes(df) <= limit_bytes else df


def count_rows_and_distinct(df: DataFrame, columns: list[str], total_name: str,
                            distinct_name: str) -> DataFrame:
    """One row: number of rows, and number of distinct ``columns`` tuples.

    Tuples holding NULL count like any other (``COUNT(DISTINCT)`` would skip
    them). The grouping aggregates partially before its shuffle, so a hot
    tuple costs one partial row per task, not one row per line.
    """
    per_tuple = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_tuple.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias(total_name),
        F.count(F.lit(1)).cast("bigint").alias(distinct_name),
    )
