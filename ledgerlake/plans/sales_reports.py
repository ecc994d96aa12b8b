"""Sales reports over the typed sales-line table ``order_lines``.

Every report reads all rows, repeats included (bag semantics), and is one
DataFrame plan: a pruned Parquet scan, a partial aggregate inside the scan's
stage, one hash shuffle on the grouping key and a final aggregate. Grouping
keys here are few (years, months, items, customers), so the shuffle carries
one partial row per key per task, whatever the table size; the hot item and
hot customers are absorbed by the map-side partial aggregate.

Each report has a reference SQL text (DuckDB dialect, tables as views under
their own names) stating what it returns; tests compare the two.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions import line_amount, money_sum, month_label, normalized_email, year_label
from ledgerlake.operators.relational import broadcast_if_small, count_rows_and_distinct
from ledgerlake.sources.tables import read_table

#: DuckDB expression for a line's gross amount, with the same widening rule.
_AMOUNT_SQL = "(CAST(unit_price AS DOUBLE) * CAST(quantity AS DOUBLE) + CAST(tax AS DOUBLE))"


def sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


# ---------------------------------------------------------------- revenue by year

def revenue_by_year_of(lines: DataFrame) -> DataFrame:
    """Gross revenue per calendar year of ``order_date``, sorted by year."""
    return (lines.groupBy(F.year("order_date").alias("order_year"))
            .agg(money_sum(line_amount()).alias("gross_revenue"))
            .orderBy("order_year"))


def revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship report: gross revenue (price x quantity + tax) per order year."""
    return revenue_by_year_of(sales_lines(spark, data_dir))


REVENUE_BY_YEAR_SQL = f"""
SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(SUM({_AMOUNT_SQL}) AS DOUBLE) AS gross_revenue
FROM order_lines
GROUP BY 1
ORDER BY 1
"""


def revenue_by_year_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revenue measure keyed and sorted by the year as text, as fed to a bar chart."""
    return (sales_lines(spark, data_dir)
            .groupBy(year_label().alias("order_year"))
            .agg(money_sum(line_amount()).alias("gross_revenue"))
            .orderBy("order_year"))


REVENUE_BY_YEAR_LABEL_SQL = f"""
SELECT CAST(year(order_date) AS VARCHAR) AS order_year,
       CAST(SUM({_AMOUNT_SQL}) AS DOUBLE) AS gross_revenue
FROM order_lines
GROUP BY 1
ORDER BY 1
"""


def lines_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of sales lines (not orders) per order year, sorted by year."""
    return (sales_lines(spark, data_dir)
            .groupBy(F.year("order_date").alias("order_year"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("line_count"))
            .orderBy("order_year"))


LINES_PER_YEAR_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(COUNT(*) AS BIGINT) AS line_count
FROM order_lines
GROUP BY 1
ORDER BY 1
"""


def value_counts(df: DataFrame, column: str, count_name: str = "count",
                 share_name: str = "share") -> DataFrame:
    """Frequency and share of each non-NULL value of ``column``, most frequent first.

    The data behind a pie chart. The total is taken over the aggregated rows
    (one per distinct value), never over the raw rows.
    """
    counts = (df.where(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).cast("bigint").alias(count_name)))
    # The total is a scalar subquery over the counts, run as its own small
    # job; no single task ever holds all the values.
    view = f"_value_counts_{uuid.uuid4().hex}"
    counts.createOrReplaceTempView(view)
    shares = df.sparkSession.sql(
        f"SELECT `{column}`, `{count_name}`, "
        f"CAST(`{count_name}` / (SELECT SUM(`{count_name}`) FROM `{view}`) AS DOUBLE) AS `{share_name}` "
        f"FROM `{view}`")
    # The query is analysed, so the view's plan is inlined and the name can go.
    df.sparkSession.catalog.dropTempView(view)
    return shares.orderBy(F.desc(count_name), F.asc(column))


def line_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and share of all lines per order year, most frequent year first."""
    years = sales_lines(spark, data_dir).select(F.year("order_date").alias("order_year"))
    return value_counts(years, "order_year", "line_count", "share")


LINE_SHARE_BY_YEAR_SQL = """
WITH c AS (
  SELECT CAST(year(order_date) AS INTEGER) AS order_year, COUNT(*) AS n
  FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1)
SELECT order_year, CAST(n AS BIGINT) AS line_count,
       CAST(n AS DOUBLE) / SUM(n) OVER () AS share
FROM c
ORDER BY line_count DESC, order_year
"""


def orders_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per order year and their share of all orders, most orders first.

    An order is counted in every year in which it has lines. Orders are
    first reduced to one row per (year, order) by a partial aggregate, so
    the shuffle carries no repeated lines.
    """
    orders = (sales_lines(spark, data_dir)
              .select(F.year("order_date").alias("order_year"), "order_number").distinct())
    counted = value_counts(orders.select("order_year"), "order_year", "order_count", "share")
    return counted


ORDERS_PER_YEAR_SQL = """
WITH c AS (
  SELECT CAST(year(order_date) AS INTEGER) AS order_year, COUNT(DISTINCT order_number) AS n
  FROM order_lines GROUP BY 1)
SELECT order_year, CAST(n AS BIGINT) AS order_count, CAST(n AS DOUBLE) / SUM(n) OVER () AS share
FROM c
ORDER BY order_count DESC, order_year
"""


def chart_series(df: DataFrame, label: str, value, max_points: int) -> DataFrame:
    """Ordered, bounded ``(label, value)`` series for a chart.

    ``value`` is an aggregate column. At most ``max_points`` rows come back,
    so the caller can ``toPandas()`` the result without risk.
    """
    return (df.groupBy(F.col(label).alias("label")).agg(value.alias("value"))
            .orderBy("label").limit(max_points))


def revenue_chart_series(spark: SparkSession, data_dir: str, max_points: int = 36) -> DataFrame:
    """Monthly gross revenue as a bounded ('yyyy-MM', value) series for a line chart."""
    lines = sales_lines(spark, data_dir).withColumn("_month", month_label())
    return chart_series(lines, "_month", money_sum(line_amount()), max_points)


REVENUE_CHART_SERIES_SQL = f"""
SELECT strftime(order_date, '%Y-%m') AS label, CAST(SUM({_AMOUNT_SQL}) AS DOUBLE) AS value
FROM order_lines
GROUP BY 1
ORDER BY 1
LIMIT 36
"""


# ---------------------------------------------------------------- customers and items

def customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer references in the sales lines and how many distinct (name, email) pairs."""
    pairs = sales_lines(spark, data_dir).select("customer_name", "email")
    return count_rows_and_distinct(pairs, ["customer_name", "email"], "line_count", "distinct_customers")


CUSTOMER_COUNTS_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS line_count,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT customer_name, email FROM order_lines)) AS BIGINT)
         AS distinct_customers
FROM order_lines
"""


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct (customer_name, email) pairs, compared exactly, NULL equal to NULL."""
    return sales_lines(spark, data_dir).select("customer_name", "email").distinct()


DISTINCT_CUSTOMERS_SQL = "SELECT DISTINCT customer_name, email FROM order_lines"


def item_buyers(spark: SparkSession, data_dir: str, item: str = "Ridge-410 Blue, 48") -> DataFrame:
    """Lines and distinct buyers of one item.

    The filter is on ``item``, a column the projection drops; it reaches the
    Parquet scan as a pushed filter.
    """
    buyers = (sales_lines(spark, data_dir).where(F.col("item") == F.lit(item))
              .select("customer_name", "email"))
    counts = count_rows_and_distinct(buyers, ["customer_name", "email"], "line_count", "distinct_buyers")
    return counts.select(F.lit(item).alias("item"), "line_count", "distinct_buyers")


ITEM_BUYERS_SQL = """
SELECT 'Ridge-410 Blue, 48' AS item,
       CAST(COUNT(*) AS BIGINT) AS line_count,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT customer_name, email FROM order_lines
                                   WHERE item = 'Ridge-410 Blue, 48')) AS BIGINT) AS distinct_buyers
FROM order_lines
WHERE item = 'Ridge-410 Blue, 48'
"""


def quantity_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity per exact item text, returns included, NULL quantities ignored."""
    return (sales_lines(spark, data_dir).groupBy("item")
            .agg(F.sum("quantity").cast("bigint").alias("total_quantity")))


QUANTITY_PER_ITEM_SQL = """
SELECT item, CAST(SUM(quantity) AS BIGINT) AS total_quantity FROM order_lines GROUP BY item
"""


def line_gross_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: order number, line number, order year and gross amount (NULL propagates)."""
    return sales_lines(spark, data_dir).select(
        "order_number", "line_number",
        F.year("order_date").alias("order_year"),
        line_amount().alias("gross_amount"))


LINE_GROSS_AMOUNTS_SQL = f"""
SELECT order_number, line_number, CAST(year(order_date) AS INTEGER) AS order_year,
       {_AMOUNT_SQL} AS gross_amount
FROM order_lines
"""


def top_items_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` items with the highest gross revenue, ranked from 1."""
    per_item = (sales_lines(spark, data_dir).groupBy("item")
                .agg(money_sum(line_amount()).alias("gross_revenue"))
                .where(F.col("gross_revenue").isNotNull()))
    best = per_item.orderBy(F.desc("gross_revenue"), F.asc("item")).limit(k)
    # The rank is numbered over the k kept rows only.
    rank = F.row_number().over(Window.orderBy(F.desc("gross_revenue"), F.asc("item")))
    return best.select(rank.cast("int").alias("item_rank"), "item", "gross_revenue")


TOP_ITEMS_BY_REVENUE_SQL = f"""
WITH r AS (
  SELECT item, CAST(SUM({_AMOUNT_SQL}) AS DOUBLE) AS gross_revenue
  FROM order_lines GROUP BY item HAVING SUM({_AMOUNT_SQL}) IS NOT NULL)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY gross_revenue DESC, item) AS INTEGER) AS item_rank,
       item, gross_revenue
FROM r
QUALIFY item_rank <= 10
ORDER BY item_rank
"""


def customer_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised customer email and order year: lines, distinct orders, gross revenue."""
    lines = (sales_lines(spark, data_dir)
             .where(F.col("email").isNotNull())
             .select(normalized_email().alias("customer_email"),
                     F.year("order_date").alias("order_year"),
                     "order_number", line_amount().alias("_amount")))
    return lines.groupBy("customer_email", "order_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.count_distinct("order_number").cast("bigint").alias("order_count"),
        money_sum(F.col("_amount")).alias("gross_revenue"))


CUSTOMER_YEARLY_SUMMARY_SQL = f"""
SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS customer_email,
       CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(COUNT(*) AS BIGINT) AS line_count,
       CAST(COUNT(DISTINCT order_number) AS BIGINT) AS order_count,
       CAST(SUM({_AMOUNT_SQL}) AS DOUBLE) AS gross_revenue
FROM order_lines
WHERE email IS NOT NULL
GROUP BY 1, 2
"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 'yyyy-MM' month of the order date: lines, quantity and gross revenue."""
    return (sales_lines(spark, data_dir)
            .groupBy(month_label().alias("order_month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("line_count"),
                 F.sum("quantity").cast("bigint").alias("total_quantity"),
                 money_sum(line_amount()).alias("gross_revenue"))
            .orderBy("order_month"))


MONTHLY_REVENUE_SQL = f"""
SELECT strftime(order_date, '%Y-%m') AS order_month,
       CAST(COUNT(*) AS BIGINT) AS line_count,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(SUM({_AMOUNT_SQL}) AS DOUBLE) AS gross_revenue
FROM order_lines
GROUP BY 1
ORDER BY 1
"""


def late_arrivals_by_file(spark: SparkSession, data_dir: str, late_after_days: int = 7) -> DataFrame:
    """Per delivering file: lines, lines that arrived late, lines of another year.

    Late means ``ingested_at`` more than ``late_after_days`` days after 00:00
    UTC of ``order_date``; both sides are compared as epoch microseconds, so
    the session time zone plays no part.
    """
    lines = sales_lines(spark, data_dir)
    deadline_us = (F.unix_date("order_date").cast("bigint") + late_after_days) * F.lit(86_400_000_000)
    late = F.unix_micros("ingested_at") > deadline_us
    file_year = F.regexp_extract("source_file", r"(\d{4})", 1).cast("int")
    other_year = F.year("order_date") != file_year
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.count(F.when(late, 1)).cast("bigint").alias("late_count"),
        F.count(F.when(other_year, 1)).cast("bigint").alias("other_year_count"))


LATE_ARRIVALS_BY_FILE_SQL = """
SELECT source_file,
       CAST(COUNT(*) AS BIGINT) AS line_count,
       CAST(COUNT(*) FILTER (WHERE epoch_us(ingested_at) >
            (CAST(order_date - DATE '1970-01-01' AS BIGINT) + 7) * 86400000000) AS BIGINT) AS late_count,
       CAST(COUNT(*) FILTER (WHERE year(order_date) <>
            CAST(regexp_extract(source_file, '(\\d{4})', 1) AS INTEGER)) AS BIGINT) AS other_year_count
FROM order_lines
GROUP BY source_file
"""


def customer_email_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised emails seen in two or more raw spellings (case or padding only)."""
    lines = (sales_lines(spark, data_dir).where(F.col("email").isNotNull())
             .select("email", normalized_email().alias("normalized_email")))
    # Pre-aggregate per raw spelling, then per normalised email: the second
    # shuffle carries one row per spelling, not one per line.
    spellings = lines.groupBy("normalized_email", "email").agg(F.count(F.lit(1)).alias("_n"))
    return (spellings.groupBy("normalized_email")
            .agg(F.count(F.lit(1)).cast("bigint").alias("variant_count"),
                 F.sum("_n").cast("bigint").alias("line_count"))
            .where(F.col("variant_count") >= 2))


CUSTOMER_EMAIL_VARIANTS_SQL = """
SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS normalized_email,
       CAST(COUNT(DISTINCT email) AS BIGINT) AS variant_count,
       CAST(COUNT(*) AS BIGINT) AS line_count
FROM order_lines
WHERE email IS NOT NULL
GROUP BY 1
HAVING COUNT(DISTINCT email) >= 2
"""


# ---------------------------------------------------------------- deduplicated lines

#: Columns that identify a delivered line; a re-delivery repeats them all.
LINE_IDENTITY = ["order_number", "line_number", "order_date", "customer_name", "email",
                 "item", "quantity", "unit_price", "tax", "source_file"]


def collapse_redeliveries(lines: DataFrame) -> DataFrame:
    """One row per line identity: first arrival time and number of deliveries.

    Grouping treats NULLs as equal, which is the rule for copies.
    """
    return lines.groupBy(*LINE_IDENTITY).agg(
        F.min("ingested_at").alias("first_ingested_at"),
        F.count(F.lit(1)).cast("bigint").alias("delivery_count"))


def sales_dedup_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines with exact copies and re-deliveries collapsed to one row."""
    return collapse_redeliveries(sales_lines(spark, data_dir))


SALES_DEDUP_SNAPSHOT_SQL = f"""
SELECT {", ".join(LINE_IDENTITY)}, MIN(ingested_at) AS first_ingested_at,
       CAST(COUNT(*) AS BIGINT) AS delivery_count
FROM order_lines
GROUP BY ALL
"""


#: The deduplicated lines as a stream writes them: first arrival kept as ``ingested_at``.
ORDER_LINES_STREAM_DEDUP_SQL = f"""
SELECT {", ".join(LINE_IDENTITY)}, MIN(ingested_at) AS ingested_at
FROM order_lines
GROUP BY ALL
"""


def order_totals_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order headers built from lines, each delivered line counted once.

    Two aggregations, each partial before its shuffle: copies collapse per
    line identity (spread by all ten columns, so even an order with a huge
    number of lines is split across tasks), then lines add up per order
    (one partial row per order per task).
    """
    lines = sales_lines(spark, data_dir)
    unique_lines = lines.groupBy(*LINE_IDENTITY).agg(F.lit(1).alias("_one"))
    return unique_lines.groupBy("order_number").agg(
        F.min("order_date").alias("order_date"),
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        money_sum(line_amount()).alias("gross_total"))


ORDER_TOTALS_FROM_LINES_SQL = f"""
WITH u AS (SELECT DISTINCT {", ".join(LINE_IDENTITY)} FROM order_lines)
SELECT order_number, MIN(order_date) AS order_date, CAST(COUNT(*) AS BIGINT) AS line_count,
       CAST(SUM({_AMOUNT_SQL}) AS DOUBLE) AS gross_total
FROM u
GROUP BY order_number
"""


# ---------------------------------------------------------------- lines with the catalog

def revenue_by_year_and_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross revenue and lines per order year and product category.

    Lines are first reduced to one row per (year, item) - a few thousand rows
    whatever the table size, and immune to the hot item - then joined to the
    catalog (broadcast when its size estimate is small) and summed by category.
    """
    per_item = (sales_lines(spark, data_dir)
                .groupBy(F.year("order_date").alias("order_year"), "item")
                .agg(F.count(F.lit(1)).alias("_lines"), F.sum(line_amount()).alias("_revenue")))
    catalog = broadcast_if_small(read_table(spark, data_dir, "products")
                                 .select(F.col("product_name").alias("item"), "category"))
    joined = per_item.join(catalog, "item", "left")
    return joined.groupBy("order_year", "category").agg(
        F.sum("_lines").cast("bigint").alias("line_count"),
        money_sum(F.col("_revenue")).alias("gross_revenue"))


REVENUE_BY_YEAR_AND_CATEGORY_SQL = f"""
SELECT CAST(year(l.order_date) AS INTEGER) AS order_year, p.category,
       CAST(COUNT(*) AS BIGINT) AS line_count,
       CAST(SUM({_AMOUNT_SQL.replace("unit_price", "l.unit_price")}) AS DOUBLE) AS gross_revenue
FROM order_lines l LEFT JOIN products p ON p.product_name = l.item
GROUP BY 1, 2
"""


def price_deviation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines sold at a unit price other than the catalog list price, with the discount."""
    lines = sales_lines(spark, data_dir).select("order_number", "line_number", "item", "unit_price")
    catalog = broadcast_if_small(read_table(spark, data_dir, "products")
                                 .select(F.col("product_name").alias("item"), "list_price"))
    joined = lines.join(catalog, "item", "inner")
    return (joined.where(F.col("unit_price").isNotNull() & F.col("list_price").isNotNull()
                         & (F.col("unit_price") != F.col("list_price")))
            .select("order_number", "line_number", "item", "unit_price", "list_price",
                    (F.lit(1.0) - F.try_divide(F.col("unit_price").cast("double"),
                                               F.col("list_price").cast("double"))).alias("discount")))


PRICE_DEVIATION_LINES_SQL = """
SELECT l.order_number, l.line_number, l.item, l.unit_price, p.list_price,
       1.0 - CAST(l.unit_price AS DOUBLE) / CAST(p.list_price AS DOUBLE) AS discount
FROM order_lines l JOIN products p ON p.product_name = l.item
WHERE l.unit_price IS NOT NULL AND p.list_price IS NOT NULL AND l.unit_price <> p.list_price
"""


# ---------------------------------------------------------------- approximate reports

def approx_distinct_customers_by_year(spark: SparkSession, data_dir: str, sketch_bits: int = 14) -> DataFrame:
    """Approximate distinct customers (normalised email) per order year.

    Each task keeps one HyperLogLog sketch of ``2 ** sketch_bits`` registers
    per year (a standard error of 0.8% at 14), so memory does not grow with
    the number of customers.
    """
    lines = sales_lines(spark, data_dir).where(F.col("email").isNotNull())
    return lines.groupBy(F.year("order_date").alias("order_year")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(normalized_email(), sketch_bits)).alias("approx_customers"),
        F.count(F.lit(1)).cast("bigint").alias("line_count"))


APPROX_DISTINCT_CUSTOMERS_BY_YEAR_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(COUNT(DISTINCT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g'))) AS BIGINT)
         AS approx_customers,
       CAST(COUNT(*) AS BIGINT) AS line_count
FROM order_lines
WHERE email IS NOT NULL
GROUP BY 1
"""


# ---------------------------------------------------------------- customers and items over time

def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers active each month since their first order, by the month of that order.

    Lines are reduced to one row per customer and month before anything else moves.
    """
    months = (sales_lines(spark, data_dir).where(F.col("email").isNotNull())
              .select(normalized_email().alias("customer"), F.trunc("order_date", "month").alias("month")).distinct())
    first = F.min("month").over(Window.partitionBy("customer"))
    since = F.months_between("month", "cohort").cast("int")
    active = (months.withColumn("cohort", first).groupBy("cohort", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    # Every customer is active in the month of the first order.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_since", "active_customers", "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


CUSTOMER_RETENTION_COHORTS_SQL = """
WITH months AS (
  SELECT DISTINCT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS customer, date_trunc('month', order_date) AS month
  FROM order_lines WHERE email IS NOT NULL),
cohorts AS (SELECT *, min(month) OVER (PARTITION BY customer) AS cohort FROM months),
active AS (SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, count(*) AS n
           FROM cohorts GROUP BY 1, 2)
SELECT strftime(a.cohort, '%Y-%m') AS cohort_month, a.months_since, a.n AS active_customers, s.n AS cohort_size,
       a.n / s.n AS retention
FROM active a JOIN active s ON s.cohort = a.cohort AND s.months_since = 0
"""


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of items found in one order, with how much more often than by chance.

    An order's distinct items are gathered first, so repeated lines cost nothing
    and a row never holds more than the catalog's items.
    """
    orders = (sales_lines(spark, data_dir).groupBy("order_number")
              .agg(F.array_sort(F.collect_set("item")).alias("items")))
    holding = orders.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("orders"))
    pairs = (orders.select("items", F.posexplode("items").alias("at", "item_a"))
             .select("item_a", F.explode(F.expr("slice(items, at + 2, size(items))")).alias("item_b"))
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("order_count")))
    total = orders.agg(F.count(F.lit(1)).alias("total"))
    return (pairs.join(holding.select(F.col("item").alias("item_a"), F.col("orders").alias("a")), "item_a")
            .join(holding.select(F.col("item").alias("item_b"), F.col("orders").alias("b")), "item_b")
            .join(F.broadcast(total))
            .select("item_a", "item_b", "order_count",
                    (F.col("order_count") * F.col("total") / (F.col("a").cast("double") * F.col("b"))).alias("lift")))


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_number, item FROM order_lines),
holding AS (SELECT item, count(*) AS n FROM held GROUP BY 1),
pairs AS (SELECT a.item AS item_a, b.item AS item_b, count(*) AS n
          FROM held a JOIN held b ON a.order_number = b.order_number AND a.item < b.item GROUP BY 1, 2)
SELECT item_a, item_b, p.n AS order_count,
       p.n * CAST((SELECT count(DISTINCT order_number) FROM order_lines) AS DOUBLE) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs p JOIN holding a ON a.item = item_a JOIN holding b ON b.item = item_b
"""


def order_lines_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, distinct values and numeric range of every column of the sales lines.

    Values are counted as text, one row per column and value after a partial
    aggregate, so a column with many distinct values is spread over all tasks.
    """
    lines = sales_lines(spark, data_dir)
    names = lines.columns
    values = (lines.select(*[F.col(c).cast("string") for c in names]).unpivot([], names, "column_name", "value")
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    counts = values.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"))
    numeric = ["line_number", "quantity", "unit_price", "tax"]
    ranges = (lines.agg(*[f(F.col(c).cast("double")).alias(f"{f.__name__}_{c}") for c in numeric for f in (F.min, F.max, F.avg)])
              .select(F.explode(F.array(*[F.struct(
                  F.lit(c).alias("column_name"), F.col(f"min_{c}").alias("min_value"), F.col(f"max_{c}").alias("max_value"),
                  F.col(f"avg_{c}").alias("mean_value")) for c in numeric])).alias("r")).select("r.*"))
    return counts.join(F.broadcast(ranges), "column_name", "left")


ORDER_LINES_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count, "
    + (f"CAST(min({c}) AS DOUBLE), CAST(max({c}) AS DOUBLE), avg(CAST({c} AS DOUBLE))"
       if c in ("line_number", "quantity", "unit_price", "tax") else "NULL, NULL, NULL") + " FROM order_lines"
    for c in ("order_number", "line_number", "order_date", "customer_name", "email", "item", "quantity", "unit_price",
              "tax", "source_file", "ingested_at"))
