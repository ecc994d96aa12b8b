"""Catalog jobs: schemas, managed and external tables, describe, list, drop,
re-registering surviving data, and the order warehouse load.

Every job creates its tables in a schema whose folder lies under the shared
work folder, so managed files never land in a machine-local default
warehouse. Job outputs are read back through the catalog by name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake import catalog
from ledgerlake.operators import files
from ledgerlake.plans.catalog_reports import bike_products
from ledgerlake.plans.table_jobs import PRICE_UPDATE_FACTOR, PRICE_UPDATE_PRODUCT, discount_price
from ledgerlake.session import workspace
from ledgerlake.sources.tables import read_table


def _fresh_schema(spark: SparkSession, prefix: str) -> tuple[str, str]:
    """A new schema with its folder under the work folder; returns (name, folder)."""
    name = f"{prefix}_{uuid.uuid4().hex[:10]}"
    folder = workspace(spark, name)
    catalog.create_schema(spark, name, location=folder)
    return name, folder


# ------------------------------------------------------------------ warehouse load

WAREHOUSE_SCHEMA = "salesdata"
WAREHOUSE_TABLE = "salesdata.salesorders"
WAREHOUSE_COLUMNS = "orderid BIGINT, orderdate DATE, customerid BIGINT, ordertotal DECIMAL(10,0)"


def rounded_order_totals(headers: DataFrame) -> DataFrame:
    """Order headers shaped for the warehouse table, with ``fits`` telling whether the total fits.

    The total is rounded to a whole unit, halves away from zero; a rounded
    total of more than ten digits does not fit DECIMAL(10,0).
    """
    rounded = F.round(F.col("order_total"), 0)
    return headers.select(
        F.col("order_id").cast("bigint").alias("orderid"),
        F.col("order_date").alias("orderdate"),
        F.col("customer_id").cast("bigint").alias("customerid"),
        rounded.alias("rounded_total"),
        (rounded.isNull() | (F.abs(rounded) < F.lit(10 ** 10))).alias("fits"))


def load_order_warehouse(spark: SparkSession, headers: DataFrame, location: str,
                         quarantine: str) -> DataFrame:
    """Create ``salesdata.salesorders`` at ``location`` and load ``headers`` into it.

    Rows whose rounded total does not fit are written to ``quarantine``. Each row
    is written once; the headers are read once for the table and once, by their
    totals alone, to find the few others.
    """
    catalog.work_schema(spark, WAREHOUSE_SCHEMA, workspace(spark, WAREHOUSE_SCHEMA))
    catalog.drop_table(spark, WAREHOUSE_TABLE)
    catalog.create_external_typed(spark, WAREHOUSE_TABLE, WAREHOUSE_COLUMNS, location)
    shaped = rounded_order_totals(headers)
    shaped.where("fits").select("orderid", "orderdate", "customerid",
                                F.col("rounded_total").cast("decimal(10,0)").alias("ordertotal")).write.insertInto(WAREHOUSE_TABLE)
    shaped.where("NOT fits").drop("fits").write.mode("errorifexists").parquet(quarantine)
    return spark.table(WAREHOUSE_TABLE)


def order_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the warehouse schema and external orders table and load the raw order headers."""
    folder = workspace(spark, "warehouse")
    return load_order_warehouse(spark, read_table(spark, data_dir, "order_headers"),
                                f"{folder}/salesorders", f"{folder}/rejected")


ORDER_WAREHOUSE_LOAD_SQL = """
SELECT CAST(order_id AS BIGINT) AS orderid, order_date AS orderdate, CAST(customer_id AS BIGINT) AS customerid,
       CAST(round(order_total, 0) AS DECIMAL(10,0)) AS ordertotal
FROM order_headers
WHERE order_total IS NULL OR abs(round(order_total, 0)) < 10000000000
"""


# ------------------------------------------------------------------ schemas and tables

PERSON_COLUMNS = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                               T.StructField("age", T.IntegerType())])


def create_schema_and_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """New schema; an empty versioned table person_data (version 0); people inserted as version 1."""
    schema, _ = _fresh_schema(spark, "people_db")
    name = f"{schema}.person_data"
    table = catalog.create_versioned_table(spark, name, schema=PERSON_COLUMNS)
    table.append(read_table(spark, data_dir, "people").select("id", "name", "age"), operation="INSERT")
    return spark.table(name)


CREATE_SCHEMA_AND_TABLE_SQL = "SELECT id, name, age FROM people"


def use_schema_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the bare name ``catalog_items`` with schema ``a``, then ``b``, current."""
    folder = workspace(spark, "schemas")
    for schema, frame in (("a", read_table(spark, data_dir, "products")),
                          ("b", bike_products(spark, data_dir))):
        catalog.create_schema(spark, schema, location=f"{folder}/{schema}", if_not_exists=True)
        catalog.save_managed_table(frame, f"{schema}.catalog_items")
    counts = []
    for schema in ("a", "b"):
        with catalog.using_schema(spark, schema):
            # The bare name is resolved now, while the schema is current.
            counts.append(spark.table("catalog_items").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                          .select(F.lit(schema).alias("current_schema"), "row_count"))
    return counts[0].unionByName(counts[1])


USE_SCHEMA_RESOLUTION_SQL = """
SELECT 'a' AS current_schema, CAST(COUNT(*) AS BIGINT) AS row_count FROM products
UNION ALL
SELECT 'b', CAST(COUNT(*) AS BIGINT) FROM products WHERE category IN ('Mountain Bikes', 'Road Bikes')
"""


def create_external_table_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write products as files, then name them as an external table that takes their schema."""
    schema, folder = _fresh_schema(spark, "external")
    location = f"{folder}/products_files"
    read_table(spark, data_dir, "products").write.parquet(location)
    name = f"{schema}.products_external"
    catalog.create_external_table(spark, name, location)
    return spark.table(name)


CREATE_EXTERNAL_TABLE_PRODUCTS_SQL = "SELECT * FROM products"


def describe_order_lines_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales table's columns as a relation: position, col_name, data_type."""
    return catalog.describe_columns(read_table(spark, data_dir, "order_lines"))


DESCRIBE_ORDER_LINES_SCHEMA_SQL = """
SELECT * FROM (VALUES (1, 'order_number', 'string'), (2, 'line_number', 'int'), (3, 'order_date', 'date'),
  (4, 'customer_name', 'string'), (5, 'email', 'string'), (6, 'item', 'string'), (7, 'quantity', 'int'),
  (8, 'unit_price', 'float'), (9, 'tax', 'float'), (10, 'source_file', 'string'),
  (11, 'ingested_at', 'timestamp')) AS t(position, col_name, data_type)
"""


def _managed_and_external_products(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    schema, folder = _fresh_schema(spark, "products_db")
    products = read_table(spark, data_dir, "products")
    catalog.save_managed_table(products, f"{schema}.products_managed")
    location = f"{folder}/external/products_external"
    products.write.parquet(location)
    catalog.create_external_table(spark, f"{schema}.products_external", location)
    return schema, f"{schema}.products_managed", f"{schema}.products_external"


def describe_extended_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and kind (MANAGED or EXTERNAL) of a managed and an external product table."""
    _, managed, external = _managed_and_external_products(spark, data_dir)
    return catalog.describe_table(spark, managed).unionByName(catalog.describe_table(spark, external))


DESCRIBE_EXTENDED_KIND_SQL = """
SELECT t.table_name, c.col_name, c.data_type, t.kind
FROM (VALUES ('products_managed', 'MANAGED'), ('products_external', 'EXTERNAL')) AS t(table_name, kind)
CROSS JOIN (VALUES ('product_id', 'bigint'), ('product_name', 'string'), ('category', 'string'),
                   ('list_price', 'float')) AS c(col_name, data_type)
"""


def show_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables of a new schema holding two managed, one external table and a temporary view."""
    schema, folder = _fresh_schema(spark, "listing")
    products = read_table(spark, data_dir, "products")
    catalog.save_managed_table(products, f"{schema}.Products_Managed")
    catalog.save_managed_table(read_table(spark, data_dir, "people"), f"{schema}.people_data")
    location = f"{folder}/external/products_external"
    products.write.parquet(location)
    catalog.create_external_table(spark, f"{schema}.Products_External", location)
    products.createOrReplaceTempView("scratch_view")
    return catalog.list_tables(spark, schema)


SHOW_TABLES_SQL = """
SELECT * FROM (VALUES ('products_managed'), ('people_data'), ('products_external')) AS t(table_name)
"""


def drop_table_managed_external(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop a managed and an external table (and a missing name); report what remains."""
    schema, managed, external = _managed_and_external_products(spark, data_dir)
    rows = []
    for name in (managed, external):
        kind = catalog.table_kind(spark, name)
        location = catalog.table_location(spark, name)
        catalog.drop_table(spark, name)
        remain = bool(location) and bool(files.list_files(spark, location))
        rows.append((name.split(".")[-1], kind, catalog.table_exists(spark, name), remain))
    catalog.drop_table(spark, f"{schema}.no_such_table")
    return spark.createDataFrame(rows, "table_name string, kind string, registered boolean, files_remain boolean")


DROP_TABLE_MANAGED_EXTERNAL_SQL = """
SELECT * FROM (VALUES ('products_managed', 'MANAGED', false, false),
                      ('products_external', 'EXTERNAL', false, true))
  AS t(table_name, kind, registered, files_remain)
"""


def reregister_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """External versioned products table, price update, drop, then registered again by a new name."""
    schema, folder = _fresh_schema(spark, "relink")
    location = f"{folder}/products_versioned"
    first = catalog.create_versioned_table(spark, f"{schema}.products_external",
                                           data=read_table(spark, data_dir, "products"), location=location)
    first.update(F.col("product_id") == F.lit(PRICE_UPDATE_PRODUCT),
                 {"list_price": discount_price(F.col("list_price"), PRICE_UPDATE_FACTOR)})
    catalog.drop_table(spark, f"{schema}.products_external")
    catalog.register_versioned(spark, f"{schema}.products_relinked", location)
    return spark.table(f"{schema}.products_relinked")


REREGISTER_EXTERNAL_TABLE_SQL = """
SELECT product_id, product_name, category,
       CASE WHEN product_id = 771 THEN CAST(CAST(list_price AS DOUBLE) * 0.9 AS FLOAT) ELSE list_price END
         AS list_price
FROM products
"""


def catalog_table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole catalog exercise, one row per step.

    Steps: create a schema; save products as a managed and as an external
    table; describe both; list the schema; drop each kind; register the
    surviving external data under a new name and count its rows.
    Columns: step, table_name, kind, registered, files_remain, row_count.
    """
    schema, managed, external = _managed_and_external_products(spark, data_dir)
    rows = []
    locations = {}
    for name in (managed, external):
        locations[name] = catalog.table_location(spark, name)
        rows.append(("create", name.split(".")[-1], catalog.table_kind(spark, name), True, True,
                     spark.table(name).count()))
    listed = {r.table_name for r in catalog.list_tables(spark, schema).collect()}
    for name in (managed, external):
        kind = catalog.table_kind(spark, name)
        catalog.drop_table(spark, name)
        remain = bool(files.list_files(spark, locations[name]))
        rows.append(("drop", name.split(".")[-1], kind, catalog.table_exists(spark, name), remain, None))
    relinked = f"{schema}.products_relinked"
    catalog.create_external_table(spark, relinked, locations[external])
    rows.append(("reregister", "products_relinked", catalog.table_kind(spark, relinked), True, True,
                 spark.table(relinked).count()))
    rows.append(("listed_before_drop", ",".join(sorted(listed)), None, None, None, len(listed)))
    return spark.createDataFrame(rows, "step string, table_name string, kind string, registered boolean, "
                                       "files_remain boolean, row_count bigint")


def save_products_parquet_table(spark: SparkSession, data_dir: str,
                                name: str = "products_parquet") -> DataFrame:
    """Save products as a plain Parquet table named in the current schema; read it back by name.

    The table's files go to a fresh folder under the shared work folder.
    """
    location = f"{workspace(spark, 'products_parquet')}/{name}"
    catalog.save_parquet_table(read_table(spark, data_dir, "products"), name, location)
    return spark.table(name)


SAVE_PRODUCTS_PARQUET_TABLE_SQL = "SELECT * FROM products"
