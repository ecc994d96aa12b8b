"""From raw landing text to a monthly report, in tables that build on each other.

``load_layers`` keeps its tables in one schema: ``raw_lines`` (text as it
arrived), ``sales_lines`` and ``products`` (typed), ``rejected_lines`` (the
quarantine), ``monthly_report`` and ``load_log``. A file is loaded once: its rows
replace whatever a failed run left of it, and its line in the log comes last.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import catalog
from ledgerlake.functions import line_amount, money_sum, month_label
from ledgerlake.session import workspace
from ledgerlake.sources import landing
from ledgerlake.sources.tables import read_table

SALES_FOLDER = "landing/sales/"
PRODUCT_FILE = "landing/products/products.csv"
SALES_COLUMNS = landing.SALES_OUTPUT[2:]
_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def _replace_files(df: DataFrame, name: str) -> None:
    """Writes rows to a table that has a partition for each file; the files in ``df`` are replaced."""
    spark = df.sparkSession
    df = df.hint("rebalance", "file_name")  # the rows of one file to one task, of a large one to several
    if not catalog.table_exists(spark, name):
        df.write.partitionBy("file_name").saveAsTable(name)
        return
    before = spark.conf.get(_OVERWRITE_MODE)
    spark.conf.set(_OVERWRITE_MODE, "dynamic")
    try:
        df.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(_OVERWRITE_MODE, before)


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _first_deliveries(valid: DataFrame, sales_table: str) -> DataFrame:
    """Each different sales line once, unless another file brought it before."""
    spark = valid.sparkSession
    fresh = (valid.groupBy(*SALES_COLUMNS).agg(F.min(F.struct("file_name", "file_line")).alias("_at"))
             .select(*SALES_COLUMNS, "_at.file_line", "_at.file_name"))
    if not catalog.table_exists(spark, sales_table):
        return fresh
    known = spark.table(sales_table).join(valid.select("file_name").distinct(), "file_name", "left_anti")
    same = F.lit(True)
    for c in SALES_COLUMNS:
        same = same & fresh[c].eqNullSafe(known[c])
    return _stored(fresh.join(known, same, "left_anti"), "new_sales_lines")


def load_layers(lines: DataFrame, schema: str) -> DataFrame:
    """Loads the files of ``lines`` (file_name, line_number, line) that ``schema``
    doesn't hold yet and returns the monthly report by product category.

    Sales lines that are equal in all their fields count once, whatever their
    files. An item without a product of exactly that name has no category.
    """
    spark = lines.sparkSession
    raw, sales, products, rejected, log, report = (
        f"{schema}.{t}" for t in ("raw_lines", "sales_lines", "products", "rejected_lines", "load_log", "monthly_report"))
    new = lines.select("line_number", "line", "file_name").where(
        F.col("file_name").startswith(SALES_FOLDER) | (F.col("file_name") == PRODUCT_FILE))
    if catalog.table_exists(spark, log):
        new = new.join(spark.table(log).select("file_name"), "file_name", "left_anti")
    new = _stored(new, "new_lines")
    _replace_files(new, raw)

    is_sale = F.col("file_name") != PRODUCT_FILE
    typed_sales = _stored(landing.classify_sales_lines(new.where(is_sale)), "typed_sales")
    typed_products = _stored(landing.classify_product_lines(new.where(~is_sale)), "typed_products")
    _replace_files(_first_deliveries(typed_sales.where("status = 'valid'"), sales), sales)
    _replace_files(typed_products.where("status = 'valid'")
                   .select("file_line", *landing.PRODUCT_OUTPUT, "file_name"), products)
    seen = typed_sales.select("file_line", "line", "status", "file_name").unionByName(
        typed_products.select("file_line", "line", "status", "file_name"))
    _replace_files(seen.where("status = 'bad'").drop("status"), rejected)
    _monthly_report(spark.table(sales), spark.table(products)).write.mode("overwrite").saveAsTable(report)

    kept = (spark.table(sales).select("file_name").unionByName(spark.table(products).select("file_name"))
            .groupBy("file_name").agg(F.count("*").alias("kept")))
    counts = seen.groupBy("file_name").agg(F.count("*").alias("read"), F.count_if(F.col("status") == "skip").alias("skipped"),
                                           F.count_if(F.col("status") == "bad").alias("quarantined"))
    (counts.join(kept, "file_name", "left").withColumn("kept", F.coalesce("kept", F.lit(0)))
     .withColumn("repeated", F.expr("read - skipped - quarantined - kept"))
     .write.mode("append").saveAsTable(log))
    return spark.table(report)


def _monthly_report(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, quantity and revenue per month and category. Sales are summed per
    item before they meet the catalog."""
    per_item = sales.groupBy(month_label().alias("order_month"), "item").agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("quantity"), money_sum(line_amount()).alias("revenue"))
    categories = products.groupBy(F.col("product_name").alias("item")).agg(F.min_by("category", "file_line").alias("category"))
    return (per_item.join(categories, "item", "left").groupBy("order_month", "category")
            .agg(F.sum("lines").alias("line_count"), F.sum("quantity").alias("total_quantity"),
                 F.sum("revenue").alias("gross_revenue")))


def sales_layered_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly report after a load of all landing lines into a schema of its own."""
    schema = f"sales_layers_{uuid.uuid4().hex[:12]}"
    catalog.create_schema(spark, schema, location=workspace(spark, schema))
    return load_layers(read_table(spark, data_dir, "landing_lines"), schema)
