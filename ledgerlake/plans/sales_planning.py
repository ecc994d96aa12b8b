"""Planning reports on the sales lines: how reported revenue was restated, what to
recommend to customers, and how much stock to order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions import line_amount, money_sum, normalized_email
from ledgerlake.operators.relational import broadcast_if_small
from ledgerlake.plans.sales_reports import sales_dedup_snapshot, sales_lines
from ledgerlake.session import workspace


def _month(date: Column) -> Column:
    return F.trunc(date, "month")


# ------------------------------------------------------------------ restated revenue

def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of each order month as it was known at the end of every later month.

    Lines are summed per order month and month of first arrival; only these few
    rows are carried forward to the months in which nothing arrived.
    """
    arrived_day = F.date_add(F.lit("1970-01-01").cast("date"), F.expr("unix_micros(first_ingested_at) DIV 86400000000").cast("int"))
    arrived = (sales_dedup_snapshot(spark, data_dir)
               .groupBy(_month(F.col("order_date")).alias("order_month"), _month(arrived_day).alias("known_month"))
               .agg(F.count(F.lit(1)).alias("lines"), money_sum(line_amount()).alias("revenue")))
    last = arrived.agg(F.max("known_month").alias("last"))
    months = (arrived.groupBy("order_month").agg(F.min("known_month").alias("first")).join(F.broadcast(last))
              .select("order_month", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("known_month")))
    so_far = Window.partitionBy("order_month").orderBy("known_month")
    known = (months.join(arrived, ["order_month", "known_month"], "left")
             .withColumn("line_count", F.sum("lines").over(so_far)).withColumn("gross_revenue", F.sum("revenue").over(so_far)))
    final = F.last("gross_revenue").over(so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return known.select(F.date_format("order_month", "yyyy-MM").alias("order_month"),
                        F.date_format("known_month", "yyyy-MM").alias("known_month"), "line_count", "gross_revenue",
                        F.try_divide("gross_revenue", final).alias("known_share"))


REVENUE_RESTATEMENT_SQL = """
WITH lines AS (
  SELECT order_date, unit_price, quantity, tax, min(ingested_at) AS known_at FROM order_lines
  GROUP BY order_number, line_number, order_date, customer_name, email, item, quantity, unit_price, tax, source_file),
arrived AS (
  SELECT date_trunc('month', order_date) AS o, date_trunc('month', make_timestamp(epoch_us(known_at)))::DATE AS k, count(*) AS n,
         sum(CAST(unit_price AS DOUBLE) * quantity + CAST(tax AS DOUBLE)) AS r
  FROM lines GROUP BY 1, 2),
months AS (
  SELECT o, unnest(generate_series(min(k)::TIMESTAMP, (SELECT max(k) FROM arrived)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS k
  FROM arrived GROUP BY o),
known AS (
  SELECT o, k, CAST(sum(n) OVER w AS BIGINT) AS n, sum(r) OVER w AS r
  FROM months LEFT JOIN arrived USING (o, k) WINDOW w AS (PARTITION BY o ORDER BY k))
SELECT strftime(o, '%Y-%m') AS order_month, strftime(k, '%Y-%m') AS known_month, n AS line_count, r AS gross_revenue,
       r / nullif(last_value(r) OVER (PARTITION BY o ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0)
         AS known_share
FROM known
"""


# ------------------------------------------------------------------ recommendations

#: Scores that one task works out at most, so that the table it adds them up in stays small.
SCORES_PER_TASK = 500_000
#: Two 64-bit hashes of a customer's set of items, which stand for the set.
TASTE = ["taste_1", "taste_2"]


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _score_tasks(customers: DataFrame, together: DataFrame) -> int:
    """Tasks for all scores: a customer has one for each item that goes with theirs."""
    near = together.groupBy("bought").agg(F.count(F.lit(1)).alias("near"))
    most = near.agg(F.count(F.lit(1)).alias("items"), F.max("near").alias("near")).first()
    scores = customers.agg(F.sum(F.least(F.lit(most.items), F.size("items") * F.lit(most.near or 0)))).first()[0]
    return 1 + (scores or 0) // SCORES_PER_TASK


def customer_recommendations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` items that each customer hasn't bought and that were most often
    ordered together with what they did buy.

    Customers with the same items get the same list, so it is worked out once for
    each different set of items. All scores of a set are made and ranked in one
    task, so only the sets are shuffled, not their many scores. These are added up
    by numbers instead of texts: an item goes by its place in the order of names,
    which also settles ties.
    """
    lines = sales_lines(spark, data_dir)
    orders = lines.groupBy("order_number").agg(F.collect_set("item").alias("items")).where(F.size("items") > 1)
    # Each item is also paired with itself, which marks what a customer has.
    together = _stored(orders.select("items", F.explode("items").alias("bought")).select("bought", F.explode("items").alias("item"))
                       .groupBy("bought", "item").agg(F.count(F.lit(1)).alias("order_count")), "ordered-together")
    customers = _stored(lines.select(normalized_email().alias("customer_email"), "item").where("customer_email IS NOT NULL")
                        .groupBy("customer_email").agg(F.array_sort(F.collect_set("item")).alias("items"))
                        .select("*", *[F.xxhash64(F.lit(seed), "items").alias(c) for seed, c in enumerate(TASTE, 1)]), "customer-items")
    places = _stored(together.select("item").distinct().orderBy("item")
                     .select("item", F.monotonically_increasing_id().alias("place")), "item-places")
    bought = places.withColumnsRenamed({"item": "bought", "place": "bought_place"})
    near = _stored(together.join(places, "item").join(bought, "bought").select("bought_place", "place", "order_count"),
                   "ordered-together-places")
    tastes = (customers.select(*TASTE, "items").repartition(_score_tasks(customers, together), *TASTE)
              .groupBy(*TASTE).agg(F.first("items").alias("items")))
    scores = (tastes.select(*TASTE, F.explode("items").alias("bought")).join(broadcast_if_small(bought), "bought")
              .join(broadcast_if_small(near), "bought_place").groupBy(*TASTE, "place")
              .agg(F.sum("order_count").alias("score"), F.bool_or(F.col("bought_place") == F.col("place")).alias("has"))
              .where("NOT has"))
    rank = F.row_number().over(Window.partitionBy(*TASTE).orderBy(F.desc("score"), "place"))
    best = (scores.withColumn("item_rank", rank).where(F.col("item_rank") <= k).join(broadcast_if_small(places), "place")
            .groupBy(*TASTE).agg(F.collect_list(F.struct("item_rank", "item", "score")).alias("best")))
    return customers.join(best, TASTE).select("customer_email", F.inline("best"))


CUSTOMER_RECOMMENDATIONS_SQL = """
WITH held AS (SELECT DISTINCT order_number, item FROM order_lines),
together AS (SELECT a.item AS bought, b.item, count(*) AS n FROM held a JOIN held b
             ON a.order_number = b.order_number AND a.item <> b.item GROUP BY 1, 2),
bought AS (SELECT DISTINCT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS customer, item AS bought
           FROM order_lines WHERE email IS NOT NULL),
scores AS (SELECT customer, t.item, CAST(sum(n) AS BIGINT) AS score FROM bought JOIN together t USING (bought) GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY customer ORDER BY score DESC, item) AS INT) AS item_rank
           FROM scores s WHERE NOT EXISTS (FROM bought b WHERE b.customer = s.customer AND b.bought = s.item))
SELECT customer AS customer_email, item_rank, item, score FROM ranked WHERE item_rank <= 5
"""


# ------------------------------------------------------------------ demand

#: Months that are forecast, and known months that the forecast is tested on.
HORIZON = 3
#: Months that give an item's share of all sales.
SHARE_MONTHS = 12


def _forecast(monthly: DataFrame, until: Column) -> DataFrame:
    """(item, ahead, forecast_quantity) for the ``HORIZON`` months after ``until``,
    from rows of (item, month, quantity) up to it.

    The shop's whole sales are continued along the line from the last but one to
    the last three months. An item gets its share of them in the last year.
    """
    age = F.months_between(until, F.col("month")).cast("int")

    def sold(first: int, stop: int) -> Column:
        return F.coalesce(F.sum(F.when((age >= first) & (age < stop), F.col("quantity"))), F.lit(0))

    shop = monthly.agg((sold(0, 3) / 3).alias("level"), ((sold(0, 3) - sold(3, 6)) / 9).alias("growth"),
                       sold(0, SHARE_MONTHS).alias("whole"))
    return (monthly.groupBy("item").agg(sold(0, SHARE_MONTHS).alias("own")).join(F.broadcast(shop))
            .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(HORIZON))))
            .select("item", "ahead", F.greatest(F.lit(0.0), F.coalesce(
                F.try_divide(F.col("own"), F.col("whole")) * (F.col("level") + F.col("growth") * (F.col("ahead") + 1)),
                F.lit(0.0))).alias("forecast_quantity")))


def item_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of each item in the next three months, and the same forecast made
    three months earlier beside what was sold since."""
    monthly = (sales_dedup_snapshot(spark, data_dir).groupBy("item", _month(F.col("order_date")).alias("month"))
               .agg(F.sum("quantity").alias("quantity")))
    last = monthly.agg(F.max("month").alias("last"))
    monthly = monthly.join(F.broadcast(last))
    before = F.add_months("last", -HORIZON)
    items = monthly.select("item", "last").distinct()
    parts = []
    for shift, known in ((-HORIZON, monthly.where(F.col("month") <= before)), (0, monthly)):
        made = _forecast(known, F.add_months("last", shift))
        grid = items.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(HORIZON))))
        parts.append(grid.join(made, ["item", "ahead"], "left").select(
            "item", "last", F.add_months("last", F.col("ahead") + shift).alias("month"),
            F.coalesce("forecast_quantity", F.lit(0.0)).alias("forecast_quantity")))
    sold = monthly.select("item", "month", "quantity")
    return parts[0].union(parts[1]).join(sold, ["item", "month"], "left").select(
        "item", F.date_format("month", "yyyy-MM").alias("order_month"),
        F.when(F.col("month") <= F.col("last"), F.coalesce("quantity", F.lit(0))).cast("bigint").alias("actual_quantity"),
        "forecast_quantity")
