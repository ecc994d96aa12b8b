"""Planning reports and the star schema against their SQL, and the forecast against its error."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import people_jobs, sales_planning, star_schema

CASES = [(sales_planning.revenue_restatement, sales_planning.REVENUE_RESTATEMENT_SQL),
         (sales_planning.customer_recommendations, sales_planning.CUSTOMER_RECOMMENDATIONS_SQL),
         (star_schema.sales_star_schema, star_schema.SALES_STAR_SCHEMA_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, data_root, matches_sql, query, sql, folder):
    matches_sql(query(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")


def test_scores_are_ranked_where_they_are_made(spark, sf_dir, monkeypatch):
    monkeypatch.setattr(sales_planning, "SCORES_PER_TASK", 100_000)
    plan = sales_planning.customer_recommendations(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert dealt and not [line for line in dealt if re.search(r"taste_2#\d+L, (place|item)#", line)]


def test_scores_are_added_up_by_numbers(spark, sf_dir):
    plan = sales_planning.customer_recommendations(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"HashAggregate\(keys=\[([^]]*)\], functions=\[sum\(order_count", plan)
    assert keys and all(re.fullmatch(r"\w+#\d+L", key) for key in keys[0].split(", "))


def test_ties_go_by_name_and_repeats_change_nothing(spark, small_dir, tmp_path):
    # Made-up sales lines. "a", "b" and "ä" tie for the empty email; nobody known placed order 3, and order 4 has a single item.
    rows = [("1", " Ann@x ", "a"), ("1", "ann@x", "b"), ("2", "bo@x", "a"), ("2", "bo@x", "ä"), ("2", "bo@x", "ä"), ("2", "bo@x", "Z"),
            ("3", None, "b"), ("3", None, "Z"), ("4", "cy@x", "alone"), ("5", "", "Z")]
    lines = spark.createDataFrame(rows, "order_number string, email string, item string")
    missing = [f for f in spark.read.parquet(f"{small_dir}/order_lines.parquet").schema if f.name not in lines.columns]
    lines = lines.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])
    lines.union(lines).write.parquet(f"{tmp_path}/order_lines.parquet")
    found = sales_planning.customer_recommendations(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in found) == [
        ("", 1, "a", 1), ("", 2, "b", 1), ("", 3, "ä", 1), ("ann@x", 1, "Z", 2), ("ann@x", 2, "ä", 1), ("bo@x", 1, "b", 2)]


def test_score_tasks_grow_with_the_customers(spark, monkeypatch):
    monkeypatch.setattr(sales_planning, "SCORES_PER_TASK", 10)
    together = spark.createDataFrame([(a, b) for a in "abcd" for b in "abcd"], "bought string, item string")
    customers = spark.createDataFrame([(["a", "b"],)] * 25, "items array<string>")
    assert sales_planning._score_tasks(customers, together) == 11
    assert sales_planning._score_tasks(customers.limit(0), together.limit(0)) == 1


def test_forecast_beats_repeating_the_last_month(spark, sf_dir, duckdb_rows):
    rows = sales_planning.item_demand_forecast(spark, sf_dir).collect()
    sold = {(item, month): n for item, month, n in duckdb_rows("""
        SELECT item, strftime(order_date, '%Y-%m'), CAST(coalesce(sum(quantity), 0) AS BIGINT)
        FROM (SELECT DISTINCT * EXCLUDE (ingested_at) FROM order_lines) GROUP BY 1, 2""", sf_dir)}
    months = sorted({m for _, m in sold})
    assert len(rows) == 6 * len({i for i, _ in sold}) == len({(r.item, r.order_month) for r in rows})
    assert sorted({r.order_month for r in rows})[:3] == months[-3:]
    known = [r for r in rows if r.actual_quantity is not None]
    assert all(r.actual_quantity == sold.get((r.item, r.order_month), 0) for r in known) and len(known) == len(rows) // 2
    assert all(r.forecast_quantity >= 0 for r in rows)
    error = sum(abs(r.forecast_quantity - r.actual_quantity) for r in known)
    assert error < sum(abs(sold.get((r.item, months[-4]), 0) - r.actual_quantity) for r in known)
    total = sum(r.actual_quantity for r in known)
    assert abs(sum(r.forecast_quantity for r in known) - total) < 0.3 * total


def test_a_vacuum_deletes_what_its_dry_run_lists(spark, small_dir):
    table, _ = people_jobs.run_upsert_job(spark, small_dir)
    table.compact()
    latest = table.latest_version()
    now = table.history().agg(F.unix_micros(F.max("committed_at"))).first()[0] + 200 * 3_600_000_000
    plan = table.vacuum_plan(now=now).collect()
    assert sorted(r.version for r in plan) == list(range(latest))
    folders = [f for r in plan for f in r.folders]
    assert folders and len(folders) == len(set(folders))
    assert table.read(version=0).count() > 0 and table.vacuum_plan(now=now).collect() == plan
    rows = table.read().count()
    assert table.vacuum(now=now) == sorted(folders)
    assert table.read().count() == rows and table.vacuum_plan(now=now).count() == 0
