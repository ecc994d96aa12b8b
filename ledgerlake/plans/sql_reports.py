"""Reports written as SQL over temporary views, the way an analyst asks the
same questions in a notebook: register the table as a view, then query it
with ``spark.sql``. Catalyst plans these exactly like the DataFrame versions
(same pushed filters, same partial aggregation)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.tables import read_table

#: Gross revenue per order year over the ``salesorders`` view (Spark SQL).
REVENUE_BY_YEAR_VIEW_SQL = """
SELECT YEAR(order_date) AS order_year,
       CAST(SUM(CAST(unit_price AS DOUBLE) * CAST(quantity AS DOUBLE) + CAST(tax AS DOUBLE)) AS DOUBLE)
         AS gross_revenue
FROM salesorders
GROUP BY YEAR(order_date)
ORDER BY order_year
"""


def register_sales_view(spark: SparkSession, data_dir: str, name: str = "salesorders") -> str:
    """Register the sales lines as temporary view ``name`` (replacing an earlier one)."""
    read_table(spark, data_dir, "order_lines").createOrReplaceTempView(name)
    return name


def revenue_by_year_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship revenue report as SQL over the ``salesorders`` view."""
    register_sales_view(spark, data_dir)
    return spark.sql(REVENUE_BY_YEAR_VIEW_SQL)


def define_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """``CREATE OR REPLACE TEMP VIEW name AS query``; returns the view."""
    spark.sql(f"CREATE OR REPLACE TEMP VIEW `{name}` AS {query}")
    return spark.table(name)


def bike_products_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bike products through SQL: a view defined from a query, then filtered with ``IN``."""
    read_table(spark, data_dir, "products").createOrReplaceTempView("products")
    define_view(spark, "catalog_products", "SELECT product_id, product_name, category, list_price FROM products")
    return spark.sql("SELECT * FROM catalog_products WHERE category IN ('Mountain Bikes', 'Road Bikes')")


def sum_numeric_per_key(df: DataFrame, key: str) -> DataFrame:
    """Sum of every numeric column per ``key``; columns are named ``sum(<col>)``."""
    return df.groupBy(key).sum()


def quantity_sum_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """``select(item, quantity).groupBy(item).sum()``: the column comes out as ``sum(quantity)``."""
    lines = read_table(spark, data_dir, "order_lines").select("item", "quantity")
    return sum_numeric_per_key(lines, "item")


def lines_and_customers_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines, distinct customers and buyers of the hot item, from one SQL statement."""
    register_sales_view(spark, data_dir)
    return spark.sql("""
        SELECT COUNT(*) AS line_count,
               COUNT(DISTINCT struct(customer_name, email)) AS distinct_customers,
               COUNT_IF(item = 'Ridge-410 Blue, 48') AS item_lines
        FROM salesorders""").select(
        F.col("line_count").cast("bigint"), F.col("distinct_customers").cast("bigint"),
        F.col("item_lines").cast("bigint"))


REVENUE_BY_YEAR_SQL_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(SUM(CAST(unit_price AS DOUBLE) * CAST(quantity AS DOUBLE) + CAST(tax AS DOUBLE)) AS DOUBLE)
         AS gross_revenue
FROM order_lines GROUP BY 1 ORDER BY 1
"""

BIKE_PRODUCTS_SQL_SQL = "SELECT * FROM products WHERE category IN ('Mountain Bikes', 'Road Bikes')"

QUANTITY_SUM_PER_ITEM_SQL = "SELECT item, SUM(quantity) AS \"sum(quantity)\" FROM order_lines GROUP BY item"

LINES_AND_CUSTOMERS_SQL_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS line_count,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT customer_name, email FROM order_lines)) AS BIGINT)
         AS distinct_customers,
       CAST(COUNT(*) FILTER (WHERE item = 'Ridge-410 Blue, 48') AS BIGINT) AS item_lines
FROM order_lines
"""
