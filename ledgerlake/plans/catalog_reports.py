"""Reports over the product catalog and the raw order headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.tables import read_table

PRODUCT_COLUMNS = ["product_id", "product_name", "category", "list_price"]


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per category, categories compared exactly as stored, NULL its own group.

    The count column is named explicitly; ``groupBy().count()`` would call it
    ``count`` whatever alias the frame is given.
    """
    return (products(spark, data_dir).groupBy("category")
            .agg(F.count(F.lit(1)).cast("bigint").alias("product_count")))


PRODUCTS_PER_CATEGORY_SQL = """
SELECT category, CAST(COUNT(*) AS BIGINT) AS product_count FROM products GROUP BY category
"""


def bike_products(spark: SparkSession, data_dir: str,
                  categories: tuple[str, ...] = ("Mountain Bikes", "Road Bikes")) -> DataFrame:
    """Catalog rows whose category is exactly one of ``categories``."""
    return products(spark, data_dir).where(F.col("category").isin(*categories))


BIKE_PRODUCTS_SQL = """
SELECT * FROM products WHERE category = 'Mountain Bikes' OR category = 'Road Bikes'
"""


def product_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product id and list price of every product; only those two columns are read."""
    return products(spark, data_dir).select("product_id", "list_price")


PRODUCT_PRICE_LIST_SQL = "SELECT product_id, list_price FROM products"


def first_products_by_id(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Preview: the ``n`` products with the smallest id, in id order."""
    return products(spark, data_dir).orderBy("product_id").limit(n)


FIRST_PRODUCTS_BY_ID_SQL = "SELECT * FROM products ORDER BY product_id LIMIT 10"


def order_headers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and their exact total value per order year; NULL dates form a NULL year."""
    headers = read_table(spark, data_dir, "order_headers")
    return headers.groupBy(F.year("order_date").alias("order_year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        F.sum("order_total").cast("decimal(38,2)").alias("total_value"))


ORDER_HEADERS_BY_YEAR_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(COUNT(*) AS BIGINT) AS order_count,
       CAST(SUM(order_total) AS DECIMAL(38,2)) AS total_value
FROM order_headers
GROUP BY 1
"""


def approx_order_total_quantiles(spark: SparkSession, data_dir: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of order totals, and the exact count.

    ``percentile_approx`` keeps a bounded-size summary per task (rank error
    at most 1/accuracy of n) and always returns one of the input values.
    """
    headers = read_table(spark, data_dir, "order_headers").select("order_total")
    q = F.percentile_approx(F.col("order_total").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return headers.agg(q.alias("_q"), F.count("order_total").cast("bigint").alias("n_values")).select(
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
        "n_values")
