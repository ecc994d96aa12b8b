"""Input tables of the shop: one Parquet dataset per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Tables the jobs read, by name.
SHOP_TABLES = ("products", "order_lines", "landing_lines", "people", "people_changes", "order_headers")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    The scan is lazy; Catalyst prunes columns and pushes filters into it.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def register_views(spark: SparkSession, data_dir: str, names=SHOP_TABLES) -> None:
    """Register each table as a temporary view under its own name."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
