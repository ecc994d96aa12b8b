import pytest

from ledgerlake import catalog
from ledgerlake.operators.versioned import VersionError
from ledgerlake.plans import catalog_jobs as cj
from ledgerlake.plans import table_jobs as tj
from ledgerlake.session import workspace

CASES = [
    (tj.product_price_update, tj.PRODUCT_PRICE_UPDATE_SQL),
    (tj.products_version_zero, tj.PRODUCTS_VERSION_ZERO_SQL),
    (tj.dataset_append_slices, tj.DATASET_APPEND_SLICES_SQL),
    (tj.customer_erasure, tj.CUSTOMER_ERASURE_SQL),
    (cj.order_warehouse_load, cj.ORDER_WAREHOUSE_LOAD_SQL),
    (cj.create_schema_and_table, cj.CREATE_SCHEMA_AND_TABLE_SQL),
    (cj.use_schema_resolution, cj.USE_SCHEMA_RESOLUTION_SQL),
    (cj.create_external_table_products, cj.CREATE_EXTERNAL_TABLE_PRODUCTS_SQL),
    (cj.describe_order_lines_schema, cj.DESCRIBE_ORDER_LINES_SCHEMA_SQL),
    (cj.describe_extended_kind, cj.DESCRIBE_EXTENDED_KIND_SQL),
    (cj.show_tables, cj.SHOW_TABLES_SQL),
    (cj.drop_table_managed_external, cj.DROP_TABLE_MANAGED_EXTERNAL_SQL),
    (cj.reregister_external_table, cj.REREGISTER_EXTERNAL_TABLE_SQL),
    (cj.save_products_parquet_table, cj.SAVE_PRODUCTS_PARQUET_TABLE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf_dir, matches_sql, query, sql):
    matches_sql(query(spark, sf_dir), sql, sf_dir)


def test_price_update_history_and_unknown_version(spark, sf_dir):
    table = tj.products_price_table(spark, sf_dir)
    history = table.history().collect()
    assert [(r.version, r.operation) for r in history] == [(1, "UPDATE"), (0, "WRITE")]
    with pytest.raises(VersionError):
        table.read(version=2)


def test_compaction_keeps_rows_and_reduces_files(spark, small_dir, matches_sql):
    table = tj.sales_table_of_small_appends(spark, small_dir)
    before = len(table.data_files())
    table.compact()
    after = len(table.data_files())
    assert after < before
    matches_sql(table.read(), tj.ORDER_LINES_COMPACTION_SQL, small_dir)
    # The small appends stay readable until vacuumed.
    assert table.read(version=table.latest_version() - 1).count() == table.read().count()


def test_file_inventory_counts_rows_per_folder(spark, sf_dir, matches_sql):
    sql = "SELECT source_file, CAST(COUNT(*) AS BIGINT) AS row_count FROM order_lines GROUP BY 1"
    matches_sql(tj.file_inventory(spark, sf_dir).select("source_file", "row_count"), sql, sf_dir)


def test_create_schema_twice_fails(spark, tmp_path):
    catalog.create_schema(spark, "twice_schema_test", location=str(tmp_path / "s"))
    with pytest.raises(Exception):
        catalog.create_schema(spark, "twice_schema_test", location=str(tmp_path / "s2"))
    spark.sql("DROP SCHEMA twice_schema_test")


def test_reregistered_table_keeps_history(spark, sf_dir):
    relinked = cj.reregister_external_table(spark, sf_dir)
    assert relinked.count() > 0
    names = [r.tableName for r in spark.sql("SHOW TABLES").collect()]
    assert "products_relinked" not in names  # it lives in its own schema


def test_reregistered_table_history_and_version_zero(spark, sf_dir):
    from ledgerlake.operators.versioned import VersionedTable

    relinked = cj.reregister_external_table(spark, sf_dir)
    assert relinked.count() > 0
    schemas = [d.name for d in spark.catalog.listDatabases() if d.name.startswith("relink_")]
    root = catalog.table_location(spark, f"{schemas[-1]}.products_relinked")
    table = VersionedTable(spark, root)
    assert [r.operation for r in table.history().collect()] == ["UPDATE", "WRITE"]
    products = spark.read.parquet(f"{sf_dir}/products.parquet")
    v0 = table.read(version=0)
    assert v0.exceptAll(products).count() == 0 and products.exceptAll(v0).count() == 0


def test_erased_customers_are_in_no_file_of_the_table(spark, small_dir):
    from ledgerlake.functions import normalized_email
    from ledgerlake.operators.versioned import VersionedTable

    lines = spark.read.parquet(f"{small_dir}/order_lines.parquet")
    table = VersionedTable.create(spark, workspace(spark, "erasure_test"), lines)
    tj.erase_inactive_customers(table)
    latest = lines.groupBy(normalized_email().alias("customer")).agg({"order_date": "max"}).toDF("customer", "latest")
    gone = latest.where("latest < '2020-07-01'")
    stored = spark.read.option("recursiveFileLookup", "true").parquet(f"{table.root}/data")
    assert gone.count() > 0 and stored.count() == lines.count()
    assert stored.join(gone, normalized_email() == gone["customer"], "left_semi").count() == 0
    with pytest.raises(VersionError):
        table.read(version=0)
    before = sorted(map(str, table.read().collect()))
    tj.erase_inactive_customers(table)  # once more changes nothing
    assert sorted(map(str, table.read().collect())) == before
