import pytest

from ledgerlake.plans import catalog_reports as cr
from ledgerlake.plans import sales_reports as sr
from ledgerlake.plans import sql_reports as sq

ORDERED = {"revenue_by_year", "revenue_by_year_sql", "orders_per_year", "revenue_by_year_label", "lines_per_year", "line_share_by_year",
           "revenue_chart_series", "monthly_revenue", "top_items_by_revenue", "first_products_by_id"}

CASES = [
    (sr.revenue_by_year, sr.REVENUE_BY_YEAR_SQL),
    (sr.revenue_by_year_label, sr.REVENUE_BY_YEAR_LABEL_SQL),
    (sr.lines_per_year, sr.LINES_PER_YEAR_SQL),
    (sr.line_share_by_year, sr.LINE_SHARE_BY_YEAR_SQL),
    (sr.revenue_chart_series, sr.REVENUE_CHART_SERIES_SQL),
    (sr.customer_counts, sr.CUSTOMER_COUNTS_SQL),
    (sr.distinct_customers, sr.DISTINCT_CUSTOMERS_SQL),
    (sr.item_buyers, sr.ITEM_BUYERS_SQL),
    (sr.quantity_per_item, sr.QUANTITY_PER_ITEM_SQL),
    (sr.line_gross_amounts, sr.LINE_GROSS_AMOUNTS_SQL),
    (sr.top_items_by_revenue, sr.TOP_ITEMS_BY_REVENUE_SQL),
    (sr.customer_yearly_summary, sr.CUSTOMER_YEARLY_SUMMARY_SQL),
    (sr.monthly_revenue, sr.MONTHLY_REVENUE_SQL),
    (sr.late_arrivals_by_file, sr.LATE_ARRIVALS_BY_FILE_SQL),
    (sr.customer_email_variants, sr.CUSTOMER_EMAIL_VARIANTS_SQL),
    (sr.sales_dedup_snapshot, sr.SALES_DEDUP_SNAPSHOT_SQL),
    (sr.order_totals_from_lines, sr.ORDER_TOTALS_FROM_LINES_SQL),
    (sr.revenue_by_year_and_category, sr.REVENUE_BY_YEAR_AND_CATEGORY_SQL),
    (sr.price_deviation_lines, sr.PRICE_DEVIATION_LINES_SQL),
    (cr.products_per_category, cr.PRODUCTS_PER_CATEGORY_SQL),
    (cr.bike_products, cr.BIKE_PRODUCTS_SQL),
    (cr.product_price_list, cr.PRODUCT_PRICE_LIST_SQL),
    (cr.first_products_by_id, cr.FIRST_PRODUCTS_BY_ID_SQL),
    (cr.order_headers_by_year, cr.ORDER_HEADERS_BY_YEAR_SQL),
    (sq.revenue_by_year_sql, sq.REVENUE_BY_YEAR_SQL_SQL),
    (sq.bike_products_sql, sq.BIKE_PRODUCTS_SQL_SQL),
    (sq.quantity_sum_per_item, sq.QUANTITY_SUM_PER_ITEM_SQL),
    (sq.lines_and_customers_sql, sq.LINES_AND_CUSTOMERS_SQL_SQL),
    (sr.orders_per_year, sr.ORDERS_PER_YEAR_SQL),
    (sr.customer_retention_cohorts, sr.CUSTOMER_RETENTION_COHORTS_SQL),
    (sr.items_bought_together, sr.ITEMS_BOUGHT_TOGETHER_SQL),
    (sr.order_lines_profile, sr.ORDER_LINES_PROFILE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf_dir, matches_sql, query, sql):
    matches_sql(query(spark, sf_dir), sql, sf_dir, ordered=query.__name__ in ORDERED)


@pytest.mark.parametrize("query,sql", CASES[:10], ids=[q.__name__ for q, _ in CASES[:10]])
def test_odd_rows(spark, data_root, matches_sql, query, sql):
    """The copy of the tables with nulls, repeats and repeated keys."""
    odd = f"{data_root}/odd"
    matches_sql(query(spark, odd), sql, odd, ordered=query.__name__ in ORDERED)


def test_approx_distinct_within_five_percent(spark, sf_dir, duckdb_rows):
    got = {r.order_year: (r.approx_customers, r.line_count)
           for r in sr.approx_distinct_customers_by_year(spark, sf_dir).collect()}
    want = {r[0]: (r[1], r[2]) for r in duckdb_rows(sr.APPROX_DISTINCT_CUSTOMERS_BY_YEAR_SQL, sf_dir)}
    assert got.keys() == want.keys()
    for year, (approx, lines) in got.items():
        exact, exact_lines = want[year]
        assert abs(approx - exact) <= 0.05 * exact and lines == exact_lines


def test_quantiles_are_input_values_with_bounded_rank(spark, sf_dir):
    import bisect

    values = sorted(float(r[0]) for r in spark.read.parquet(f"{sf_dir}/order_headers.parquet")
                    .where("order_total IS NOT NULL").select("order_total").collect())
    row = cr.approx_order_total_quantiles(spark, sf_dir).first()
    n = len(values)
    assert row.n_values == n
    for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert value in values
        low, high = bisect.bisect_left(values, value), bisect.bisect_right(values, value)
        assert low - 0.01 * n <= q * n <= high + 0.01 * n


def test_filters_reach_the_scan(spark, sf_dir):
    plan = sr.item_buyers(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(item), EqualTo(item,Ridge-410 Blue, 48)]" in plan
    assert "ReadSchema: struct<customer_name:string,email:string,item:string>" in plan
    assert "Python" not in plan


def test_catalog_join_is_broadcast_after_preaggregation(spark, sf_dir):
    plan = sr.revenue_by_year_and_category(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
