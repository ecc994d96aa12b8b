"""Versioned-table jobs on the catalog and the sales lines: price update and
time travel, appends of overlapping slices, many small appends and their
compaction, and a file inventory of a partitioned table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions import normalized_email
from ledgerlake.operators.versioned import SEQ, Commit, VersionedTable, to_micros
from ledgerlake.session import workspace
from ledgerlake.sources.tables import read_table

#: Product and factor of the catalog price cut.
PRICE_UPDATE_PRODUCT = 771
PRICE_UPDATE_FACTOR = 0.9


def discount_price(price: Column, factor: float) -> Column:
    """``price x factor`` computed in DOUBLE on the stored value (the caller casts back)."""
    return price.cast("double") * F.lit(factor)


def products_price_table(spark: SparkSession, data_dir: str, product_id: int = PRICE_UPDATE_PRODUCT,
                         factor: float = PRICE_UPDATE_FACTOR) -> VersionedTable:
    """Products as version 0 of a versioned table; version 1 cuts one product's price."""
    table = VersionedTable.create(spark, workspace(spark, "products"), read_table(spark, data_dir, "products"))
    table.update(F.col("product_id") == F.lit(product_id),
                 {"list_price": discount_price(F.col("list_price"), factor)},
                 parameters={"product_id": product_id, "factor": factor})
    return table


def product_price_update(spark: SparkSession, data_dir: str, product_id: int = PRICE_UPDATE_PRODUCT,
                         factor: float = PRICE_UPDATE_FACTOR) -> DataFrame:
    """The catalog after cutting product ``product_id``'s list price by ``factor`` (version 1)."""
    return products_price_table(spark, data_dir, product_id, factor).read()


PRODUCT_PRICE_UPDATE_SQL = """
SELECT product_id, product_name, category,
       CASE WHEN product_id = 771 THEN CAST(CAST(list_price AS DOUBLE) * 0.9 AS FLOAT) ELSE list_price END
         AS list_price
FROM products
"""


def products_version_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version 0 of the price-updated catalog: the prices before the change."""
    return products_price_table(spark, data_dir).read(version=0)


PRODUCTS_VERSION_ZERO_SQL = "SELECT * FROM products"


# ------------------------------------------------------------------ appends

#: Ingest-time bounds of the two overlapping slices, in UTC.
APPEND_SLICE_BEFORE = dt.datetime(2020, 7, 1, tzinfo=dt.timezone.utc)
APPEND_SLICE_FROM = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def dataset_append_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version 0: lines ingested before 2020-07-01; version 1 appends those from 2020-01-01 on."""
    lines = read_table(spark, data_dir, "order_lines")
    table = VersionedTable.create(spark, workspace(spark, "sales_slices"),
                                  lines.where(F.col("ingested_at") < F.lit(APPEND_SLICE_BEFORE)))
    table.append(lines.where(F.col("ingested_at") >= F.lit(APPEND_SLICE_FROM)))
    return table.read()


DATASET_APPEND_SLICES_SQL = """
SELECT * FROM order_lines WHERE ingested_at < TIMESTAMPTZ '2020-07-01 00:00:00+00'
UNION ALL
SELECT * FROM order_lines WHERE ingested_at >= TIMESTAMPTZ '2020-01-01 00:00:00+00'
"""


def append_in_slices(table: VersionedTable, df: DataFrame, by: list[str],
                     committed_at=None, rows_per_task: int = 2_000_000) -> list[Commit]:
    """Append ``df`` as one version per distinct value of ``by``, written in one job.

    Each slice lands in its own folder (``partitionBy``) of one batch, and each
    version reads that batch up to its own slice, in the order of the ``by``
    values; the commit records are published together. A table that doesn't
    exist yet is created by its first slice.
    """
    spark = table.spark
    base = table.snapshot().commit if table.exists() else None
    schema = table.schema if base else T.StructType([T.StructField(f.name, f.dataType) for f in df.schema.fields])
    version0 = base.version + 1 if base else 0
    copies = [f"_slice{i}" for i in range(len(by))]
    keyed = df.withColumns({k: F.col(c).cast("string") for c, k in zip(by, copies)})
    # One row per slice with its row count: version metadata, numbered on the driver.
    counted = sorted((tuple(r[:-1]), r[-1]) for r in keyed.groupBy(*copies).count().collect())
    slices = [values for values, _ in counted]
    counts = dict(counted)
    # Each slice is written by ceil(rows / rows_per_task) tasks: small slices by one
    # task (one file, as a separate append would leave), a hot slice by several.
    numbering = spark.createDataFrame(
        [(*values, version0 + i, -(-counts[values] // rows_per_task)) for i, values in enumerate(slices)],
        ", ".join(f"{k} string" for k in copies) + f", {SEQ} bigint, _salts bigint")
    staged = keyed.join(F.broadcast(numbering), copies)
    salt = F.pmod(F.xxhash64(*[F.col(f.name) for f in schema.fields]), F.col("_salts"))
    # An explicit partition count: adaptive execution would otherwise coalesce a small
    # shuffle into one task that writes every slice's folder in turn. It follows the rows.
    tasks = max(4 * spark.sparkContext.defaultParallelism, -(-sum(counts.values()) // rows_per_task))
    staged = (staged.withColumn("_salt", salt).repartition(tasks, *copies, "_salt")
              .select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], SEQ, *copies))
    name, _ = table.write_batch(staged, version0, schema, partition_by=copies)
    commits, rows_after = [], (base.rows_after or 0) if base else 0
    start = to_micros(committed_at) if committed_at is not None else max(
        base.committed_at + 1 if base else 0, int(dt.datetime.now(dt.timezone.utc).timestamp() * 1e6))
    for i, values in enumerate(slices):
        rows_after += counts[values]
        commits.append(Commit(version=version0 + i, committed_at=start + i, operation="WRITE",
                              schema=schema.json(), key=base.key if base else None,
                              parameters={"mode": "Append", **dict(zip(by, values))},
                              live=(base.live if base else []) + [{"path": name, "kind": "data", "upto": version0 + i}],
                              rows_after=rows_after))
    table.publish(commits)
    return commits


def sales_table_of_small_appends(spark: SparkSession, data_dir: str) -> VersionedTable:
    """Sales lines appended one (source_file, order_date) at a time, one version each."""
    lines = read_table(spark, data_dir, "order_lines")
    table = VersionedTable(spark, workspace(spark, "sales_appends"))
    append_in_slices(table, lines, ["source_file", "order_date"])
    return table


def order_lines_compaction(spark: SparkSession, data_dir: str,
                           target_file_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """The sales table after many small appends and one compaction: same rows, fewer files."""
    table = sales_table_of_small_appends(spark, data_dir)
    table.compact(target_file_bytes)
    return table.read()


ORDER_LINES_COMPACTION_SQL = "SELECT * FROM order_lines"


def order_lines_compaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data files of the small-append sales table before and after its compaction, with their versions."""
    table = sales_table_of_small_appends(spark, data_dir)
    before = table.latest_version()
    after = table.compact().version
    rows = [(stage, version, table.live_files(version).count()) for stage, version in (("before", before), ("after", after))]
    return spark.createDataFrame(rows, "stage string, version bigint, file_count bigint")


# ------------------------------------------------------------------ erasure of personal data

#: Customers whose last order is older than this are erased.
ERASURE_CUTOFF = dt.date(2020, 7, 1)
PERSONAL_COLUMNS = ("customer_name", "email")


def erase_inactive_customers(table: VersionedTable, cutoff: dt.date = ERASURE_CUTOFF) -> None:
    """Sets name and email to null in all lines of customers without an order
    since ``cutoff``, as a new version, and deletes the versions before it.

    A customer is the email without surrounding white space, in lower case.
    Lines without an email stay as they are. Old files are deleted at once,
    whatever the retention, since they hold what must go.
    """
    lines = table.read().withColumn("_customer", normalized_email())
    gone = (lines.where("_customer IS NOT NULL").groupBy("_customer").agg(F.max("order_date").alias("_latest"))
            .where(F.col("_latest") < F.lit(cutoff)))
    stays = F.col("_latest").isNull()
    table.overwrite(lines.join(gone, "_customer", "left").select(
        *(F.when(stays, F.col(c)).alias(c) if c in PERSONAL_COLUMNS else c for c in lines.columns if c != "_customer")),
        parameters={"erased_before": cutoff})
    table.vacuum(retention_hours=0, check_retention=False)


def customer_erasure(spark: SparkSession, data_dir: str, cutoff: dt.date = ERASURE_CUTOFF) -> DataFrame:
    """The sales lines after the erasure of customers without orders since ``cutoff``."""
    table = VersionedTable.create(spark, workspace(spark, "sales_erasure"), read_table(spark, data_dir, "order_lines"))
    erase_inactive_customers(table, cutoff)
    return table.read()


CUSTOMER_ERASURE_SQL = """
WITH lines AS (SELECT *, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS customer FROM order_lines),
gone AS (SELECT customer FROM lines WHERE customer IS NOT NULL GROUP BY customer
         HAVING max(order_date) < DATE '2020-07-01')
SELECT * EXCLUDE (customer) REPLACE (
  CASE WHEN customer IN (FROM gone) THEN NULL ELSE customer_name END AS customer_name,
  CASE WHEN customer IN (FROM gone) THEN NULL ELSE email END AS email)
FROM lines
"""


# ------------------------------------------------------------------ file inventory

def write_partitioned(df: DataFrame, path: str, by: str) -> str:
    """Write ``df`` as Parquet with one folder per value of ``by``."""
    df.write.mode("errorifexists").partitionBy(by).parquet(path)
    return path


def inventory(spark: SparkSession, path: str, by: str) -> DataFrame:
    """Per partition folder of a table at ``path``: its value, data files and stored rows.

    One scan: every row carries its file (``_metadata.file_path``); files
    are counted distinct per folder and rows counted.
    """
    stored = spark.read.parquet(path).select(by, F.col("_metadata.file_path").alias("_file"))
    return stored.groupBy(by).agg(F.count_distinct("_file").cast("bigint").alias("file_count"),
                                  F.count(F.lit(1)).cast("bigint").alias("row_count"))


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales table written one folder per source_file, listed with files and rows per folder."""
    path = write_partitioned(read_table(spark, data_dir, "order_lines"),
                             f"{workspace(spark, 'sales_by_file')}/order_lines", "source_file")
    return inventory(spark, path, "source_file")
