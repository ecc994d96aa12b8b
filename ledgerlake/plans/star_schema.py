"""The shop's sales warehouse: lines that refer to customers and products by key."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import catalog
from ledgerlake.functions import normalized_email
from ledgerlake.operators.relational import broadcast_if_small
from ledgerlake.plans.sales_reports import collapse_redeliveries
from ledgerlake.session import workspace
from ledgerlake.sources.tables import read_table


def build_star_schema(lines: DataFrame, products: DataFrame, schema: str) -> None:
    """Writes the tables ``customers``, ``products`` and ``sales`` into ``schema``.

    A customer is an email without surrounding white space, in lower case, and has
    the name of the latest order, of several the first in the alphabet. Of products
    with the same name, the one with the smallest id stays. A sales line that was
    delivered several times stands once. Lines without an email or with an
    unknown item have no key there.
    """
    named = F.when(F.col("customer_name").isNotNull(), F.struct(
        F.date_diff(F.lit("1970-01-01").cast("date"), "order_date").alias("age"), "customer_name"))
    customers = (lines.select(normalized_email().alias("customer_email"), named.alias("named"))
                 .where("customer_email IS NOT NULL").groupBy("customer_email")
                 .agg(F.min("named").alias("named")).select("customer_email", "named.customer_name"))
    customers.write.saveAsTable(f"{schema}.customers")
    (products.groupBy("product_name").agg(F.min(F.struct("product_id", "category")).alias("p"))
     .select("p.product_id", "product_name", "p.category").write.saveAsTable(f"{schema}.products"))
    ids = lines.sparkSession.table(f"{schema}.products").select("product_id", F.col("product_name").alias("item"))
    (collapse_redeliveries(lines).join(broadcast_if_small(ids), "item", "left")
     .select("order_number", "line_number", "order_date", normalized_email().alias("customer_email"), "product_id",
             "quantity", "unit_price", "tax").write.saveAsTable(f"{schema}.sales"))


def sales_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales lines with their customers and products, read back from a new warehouse."""
    schema = f"sales_star_{uuid.uuid4().hex[:12]}"
    catalog.create_schema(spark, schema, location=workspace(spark, schema))
    build_star_schema(read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "products"), schema)
    return (spark.table(f"{schema}.sales")
            .join(spark.table(f"{schema}.customers"), "customer_email", "left")
            .join(broadcast_if_small(spark.table(f"{schema}.products")), "product_id", "left")
            .select("order_number", "line_number", "order_date", "customer_email", "customer_name", "product_id",
                    "product_name", "category", "quantity", "unit_price", "tax"))


SALES_STAR_SCHEMA_SQL = """
WITH lines AS (
  SELECT *, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS customer_email
  FROM (SELECT DISTINCT * EXCLUDE (ingested_at) FROM order_lines)),
customers AS (
  SELECT customer_email, customer_name FROM lines WHERE customer_email IS NOT NULL AND customer_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_email ORDER BY order_date DESC, customer_name) = 1),
catalog AS (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY product_id) = 1)
SELECT order_number, line_number, order_date, l.customer_email, c.customer_name, product_id, product_name, category,
       quantity, unit_price, tax
FROM lines l LEFT JOIN customers c ON l.customer_email = c.customer_email LEFT JOIN catalog ON item = product_name
"""
