"""Hand-built edge cases for CSV parsing, aggregates, row changes, versions,
maintenance and the catalog. All rows here are made up for the tests."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake import catalog
from ledgerlake.operators.changes import SchemaMismatch, conform_to_schema, merge_rows, update_rows, values_frame
from ledgerlake.operators.versioned import VersionedTable, VersionError
from ledgerlake.plans.sales_reports import revenue_by_year_of, value_counts

PEOPLE = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                       T.StructField("age", T.IntegerType())])


def _lines(spark, texts, file_name="landing/sales/2020/f.csv"):
    return spark.createDataFrame([(file_name, i + 1, t) for i, t in enumerate(texts)],
                                 "file_name string, line_number bigint, line string")


# ------------------------------------------------------------------ CSV lines


# ------------------------------------------------------------------ aggregates

def test_revenue_of_empty_input_and_null_operands(spark):
    schema = "order_date date, unit_price float, quantity int, tax float"
    assert revenue_by_year_of(spark.createDataFrame([], schema)).count() == 0
    rows = spark.createDataFrame([(dt.date(2020, 12, 31), 10.0, 2, None), (dt.date(2021, 1, 1), 1.5, 1, 0.5),
                                  (dt.date(2021, 1, 1), 2.0, -1, 0.0)], schema)
    got = {r.order_year: r.gross_revenue for r in revenue_by_year_of(rows).collect()}
    assert got == {2020: None, 2021: 0.0}


def test_value_counts_skips_null_and_breaks_ties(spark):
    df = spark.createDataFrame([(1,), (2,), (None,), (2,), (1,), (3,)], "y int")
    rows = [tuple(r) for r in value_counts(df, "y").collect()]
    assert rows == [(1, 2, 0.4), (2, 2, 0.4), (3, 1, 0.2)]


# ------------------------------------------------------------------ row changes

def test_conform_rejects_unknown_and_fills_missing(spark):
    with pytest.raises(SchemaMismatch):
        conform_to_schema(spark.createDataFrame([(1, "x")], "id long, nickname string"), PEOPLE)
    reordered = conform_to_schema(spark.createDataFrame([(30, "Ann", 1)], "age int, name string, id long"), PEOPLE)
    assert tuple(reordered.first()) == (1, "Ann", 30) and reordered.schema == PEOPLE
    partial = conform_to_schema(spark.createDataFrame([(1,)], "id long"), PEOPLE)
    assert tuple(partial.first()) == (1, None, None)
    with pytest.raises(SchemaMismatch):
        conform_to_schema(spark.createDataFrame([(1, "a")], "a long, b string"), PEOPLE, by_position=True)


def test_text_into_integer_and_overflow_fail_the_write(spark, tmp_path):
    table = VersionedTable.create(spark, str(tmp_path / "t"), schema=PEOPLE)
    with pytest.raises(Exception):
        table.append(spark.createDataFrame([(1, "a", "old")], "id long, name string, age string"))
    with pytest.raises(Exception):
        table.append(spark.createDataFrame([(1, "a", 2 ** 40)], "id long, name string, age long"))
    assert table.latest_version() == 0 and table.read().count() == 0


def test_update_rules(spark):
    df = spark.createDataFrame([(1, "a", 10), (2, None, 20), (3, "b", 30)], PEOPLE)
    # Both assignments read the old row, so this swaps nothing into a chain.
    out = update_rows(df, F.col("name") == "a", {"age": F.col("id"), "id": F.col("age").cast("long")})
    assert sorted(tuple(r) for r in out.collect()) == [(2, None, 20), (3, "b", 30), (10, "a", 1)]
    none = update_rows(df, F.col("name") == "zzz", {"age": F.lit(0)})
    assert sorted(tuple(r) for r in none.collect()) == sorted(tuple(r) for r in df.collect())


def test_merge_rules(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (None, "n", 0)], PEOPLE)
    source = spark.createDataFrame([(2, "B", None), (3, "c", 30), (None, "m", 1)], PEOPLE)
    out = sorted(merge_rows(target, source, ["id"]).collect(), key=lambda r: (r.id is None, r.id, r.name))
    assert [tuple(r) for r in out] == [(1, "a", 10), (2, "B", None), (3, "c", 30), (None, "m", 1),
                                       (None, "n", 0)]
    empty = spark.createDataFrame([], PEOPLE)
    assert merge_rows(empty, source, ["id"]).count() == 3
    assert merge_rows(target, empty, ["id"]).count() == 3


def test_versioned_merge_refuses_duplicate_source_keys(spark, tmp_path):
    table = VersionedTable.create(spark, str(tmp_path / "t"),
                                  spark.createDataFrame([(1, "a", 10)], PEOPLE), key=["id"])
    with pytest.raises(ValueError):
        table.merge(spark.createDataFrame([(1, "x", 1), (1, "y", 2)], PEOPLE), ["id"])
    assert table.latest_version() == 0


def test_merge_then_update_then_merge(spark, tmp_path):
    table = VersionedTable.create(spark, str(tmp_path / "t"),
                                  spark.createDataFrame([(1, "a", 10), (2, "b", 20)], PEOPLE), key=["id"])
    table.merge(spark.createDataFrame([(2, "B", 21), (3, "c", 30)], PEOPLE), ["id"])
    table.update(F.col("name") == "B", {"age": F.lit(99)})
    table.merge(spark.createDataFrame([(3, "C", None)], PEOPLE), ["id"])
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a", 10), (2, "B", 99), (3, "C", None)]
    assert sorted(tuple(r) for r in table.read(version=1).collect()) == [(1, "a", 10), (2, "B", 21),
                                                                         (3, "c", 30)]


def test_values_frame_fills_omitted_columns(spark):
    df = values_frame(spark, PEOPLE, [(-3, "Carla Example")], ["id", "name"])
    assert tuple(df.first()) == (-3, "Carla Example", None)


# ------------------------------------------------------------------ versions and maintenance

def test_version_zero_of_empty_table_and_instants(spark, tmp_path):
    table = VersionedTable.create(spark, str(tmp_path / "t"), schema=PEOPLE, committed_at=dt.datetime(2020, 1, 1))
    table.append(spark.createDataFrame([(1, "a", 1)], PEOPLE), committed_at=dt.datetime(2020, 1, 3))
    assert table.read(version=0).count() == 0
    assert table.read(timestamp=dt.datetime(2020, 1, 1)).count() == 0      # at a commit
    assert table.read(timestamp=dt.datetime(2020, 1, 2)).count() == 0      # between commits
    assert table.read(timestamp=dt.datetime(2030, 1, 1)).count() == 1      # after the last
    with pytest.raises(VersionError):
        table.read(timestamp=dt.datetime(2019, 12, 31))                   # before version 0
    with pytest.raises(VersionError):
        table.read(version=7)
    with pytest.raises(FileExistsError):
        VersionedTable.create(spark, str(tmp_path / "t"), schema=PEOPLE)


def test_compacting_twice_and_vacuum(spark, tmp_path):
    table = VersionedTable.create(spark, str(tmp_path / "t"), spark.createDataFrame([(1, "a", 1)], PEOPLE),
                                  committed_at=dt.datetime(2020, 1, 1))
    for day in range(2, 6):
        table.append(spark.createDataFrame([(day, "x", day)], PEOPLE), committed_at=dt.datetime(2020, 1, day))
    table.compact(committed_at=dt.datetime(2020, 1, 10))
    table.compact(committed_at=dt.datetime(2020, 1, 20))
    assert len(table.data_files()) == 1 and table.read().count() == 5
    would_go = table.vacuum(168, now=dt.datetime(2020, 1, 20), dry_run=True)
    assert would_go and table.read(version=0).count() == 1      # a dry run deletes nothing
    with pytest.raises(ValueError):
        table.vacuum(24, now=dt.datetime(2020, 1, 20))
    deleted = table.vacuum(168, now=dt.datetime(2020, 1, 20))
    assert deleted == would_go
    readable = {r.version: r.readable for r in table.readable_versions().collect()}
    assert readable == {0: False, 1: False, 2: False, 3: False, 4: False, 5: True, 6: True}
    with pytest.raises(VersionError):
        table.read(version=2)
    assert table.read(version=5).count() == 5 and table.read().count() == 5


# ------------------------------------------------------------------ catalog

def test_catalog_names_and_drops(spark, tmp_path):
    schema = f"Mixed_Case_{uuid.uuid4().hex[:6]}"
    catalog.create_schema(spark, schema, location=str(tmp_path / "db"))
    df = spark.createDataFrame([(1, "a", 1)], PEOPLE)
    catalog.save_managed_table(df, f"{schema}.`Odd_Name`")
    assert catalog.list_tables(spark, schema).first().table_name == "odd_name"
    catalog.drop_table(spark, f"{schema}.no_such_table")
    catalog.drop_table(spark, f"{schema}.`Odd_Name`")
    assert catalog.list_tables(spark, schema).count() == 0
    spark.sql(f"DROP SCHEMA {schema}")


def test_named_versioned_table_follows_writes(spark, tmp_path):
    schema = f"named_{uuid.uuid4().hex[:6]}"
    catalog.create_schema(spark, schema, location=str(tmp_path / "db"))
    named = catalog.create_versioned_table(spark, f"{schema}.people", schema=PEOPLE, key=["id"])
    assert spark.table(f"{schema}.people").count() == 0
    named.append(spark.createDataFrame([(1, "a", 1), (2, "b", 2)], PEOPLE))
    named.merge(spark.createDataFrame([(2, "B", 3), (3, "c", 4)], PEOPLE), ["id"])
    assert sorted(tuple(r) for r in spark.table(f"{schema}.people").collect()) == [
        (1, "a", 1), (2, "B", 3), (3, "c", 4)]
    assert catalog.table_kind(spark, f"{schema}.people") == "MANAGED"
    root = catalog.table_location(spark, f"{schema}.people")
    catalog.drop_table(spark, f"{schema}.people")
    assert not spark.catalog.tableExists(f"{schema}.people")
    from ledgerlake.operators import files

    assert not files.exists(spark, root)


def test_slices_share_a_batch_and_keep_their_versions(spark, tmp_path):
    from ledgerlake.plans.table_jobs import append_in_slices

    # Made-up rows: slice k holds k rows, so each version adds as many as its slice has.
    rows = [(k * 1000 + i, f"p{k}", k) for k in range(1, 41) for i in range(k)]
    df = spark.createDataFrame(rows, PEOPLE)
    table = VersionedTable(spark, str(tmp_path / "t"))
    append_in_slices(table, df.where("age <= 30"), ["age"])
    append_in_slices(table, df.where("age > 30"), ["age"])
    assert table.latest_version() == 39 and len(table.commits()[-1].live) == 2
    for commit in table.commits()[::13] + [table.commits()[-1]]:
        assert table.read(version=commit.version).count() == commit.rows_after
    assert table.read().count() == len(rows)
    assert table.history().count() == 40 and table.readable_versions().where("readable").count() == 40
    # An update leaves most files as entries of their own; all of them stay in the listing.
    files_before = len(table.data_files())
    table.update(F.col("age") == 7, {"name": F.lit("seven")})
    assert len(table.data_files()) == files_before
    assert table.read().where("name = 'seven'").count() == 7


def test_a_write_from_an_old_version_is_refused(spark, tmp_path, monkeypatch):
    people = spark.createDataFrame([(1, "a", 1)], PEOPLE)
    table = VersionedTable.create(spark, str(tmp_path / "t"), people, key=["id"])
    other, write = VersionedTable(spark, table.root), VersionedTable.write_batch

    def merge_meanwhile(self, *args, **kwargs):
        if self is table:
            other.merge(spark.createDataFrame([(2, "b", 2)], PEOPLE), ["id"])
        return write(self, *args, **kwargs)

    monkeypatch.setattr(VersionedTable, "write_batch", merge_meanwhile)
    with pytest.raises(VersionError):
        table.compact()
    assert sorted(r.id for r in table.read().collect()) == [1, 2]


def test_compaction_leaves_large_files(spark, tmp_path):
    table = VersionedTable.create(spark, str(tmp_path / "t"), spark.range(50_000).selectExpr(
        "id", "uuid() AS name", "1 AS age").coalesce(1))
    large = {p for p, _ in table.data_files()}
    for i in range(3):
        table.append(spark.createDataFrame([(i, "x", i)], PEOPLE))
    table.compact(target_file_bytes=100_000)
    assert large < {p for p, _ in table.data_files()} and len(table.data_files()) == 2
    assert table.read().count() == 50_003


def test_change_batches_can_be_repeated(spark, tmp_path, monkeypatch):
    from ledgerlake.plans.people_jobs import apply_change_batches

    # Made-up changes of one person in three batches.
    changes = spark.createDataFrame(
        [(i, i, dt.datetime(2020, i, 1), 1 if i < 4 else None, f"v{i}", i) for i in range(1, 5)],
        "change_id long, batch_id long, batch_time timestamp, id long, name string, age int")
    table = VersionedTable.create(spark, str(tmp_path / "t"), spark.createDataFrame([(1, "v0", 0)], PEOPLE), key=["id"],
                                  committed_at=dt.datetime(2019, 1, 1))
    with monkeypatch.context() as broken:
        broken.setattr(VersionedTable, "publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            apply_change_batches(table, changes.where("batch_id <> 2"))
    assert apply_change_batches(table, changes.where("batch_id <> 2")).count() == 3
    assert apply_change_batches(table, changes.where("batch_id = 1")).count() == 0  # the oldest batch again
    with pytest.raises(VersionError):
        apply_change_batches(table, changes.where("batch_id = 2"))  # a late one
    assert [tuple(r) for r in table.read().collect()] == [(1, "v3", 3)]
    assert [r.name for r in table.read(timestamp=dt.datetime(2020, 2, 15)).collect()] == ["v1"]


def test_a_named_table_opens_without_its_root(spark, tmp_path):
    schema = f"named_{uuid.uuid4().hex[:6]}"
    catalog.create_schema(spark, schema, location=str(tmp_path / "db"))
    catalog.create_versioned_table(spark, f"{schema}.people", data=spark.createDataFrame([(1, "a", 1)], PEOPLE), key=["id"])
    table = catalog.open_versioned(spark, f"{schema}.people")
    table.merge(spark.createDataFrame([(1, "A", 2)], PEOPLE), ["id"])
    assert table.kind == "MANAGED" and table.history().count() == 2
    assert [r.name for r in spark.table(f"{schema}.people").collect()] == ["A"]
    assert [r.name for r in table.read(version=0).collect()] == ["a"]
    catalog._CREATED_ROOTS.clear()  # as in another process, which leaves the files
    catalog.drop_table(spark, f"{schema}.people")
    catalog.create_versioned_table(spark, f"{schema}.people", schema=spark.createDataFrame([], PEOPLE).schema)
    assert spark.table(f"{schema}.people").count() == 0


def test_named_table_over_a_batch_shared_by_versions(spark, tmp_path):
    from ledgerlake.plans.people_jobs import apply_change_batches

    schema = f"shared_{uuid.uuid4().hex[:6]}"
    catalog.create_schema(spark, schema, location=str(tmp_path / "db"))
    # Made-up people and two change batches; both batches land in one written batch.
    base = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], PEOPLE)
    changes = spark.createDataFrame(
        [(10, 1, dt.datetime(2100, 1, 1), 2, "B", 20), (11, 1, dt.datetime(2100, 1, 1), 3, "c", 30),
         (12, 2, dt.datetime(2100, 1, 2), 3, "C", None)],
        "change_id long, batch_id long, batch_time timestamp, id long, name string, age int")
    named = catalog.create_versioned_table(spark, f"{schema}.people", data=base, key=["id"])
    apply_change_batches(named.table, changes)
    named.refresh()
    want = sorted(tuple(r) for r in named.table.read().collect())
    assert want == [(1, "a", 1), (2, "B", 20), (3, "C", None)]
    assert sorted(tuple(r) for r in spark.table(f"{schema}.people").collect()) == want
    assert sorted(tuple(r) for r in named.table.read(version=1).collect()) == [(1, "a", 1), (2, "B", 20),
                                                                               (3, "c", 30)]


def test_update_rewrites_only_files_with_a_match(spark, tmp_path):
    # Made-up rows spread over four files of one batch.
    rows = [(i, f"n{i}", i % 50) for i in range(400)]
    table = VersionedTable.create(spark, str(tmp_path / "t"),
                                  spark.createDataFrame(rows, PEOPLE).repartition(4, "id"),
                                  committed_at=dt.datetime(2020, 1, 1))
    before = {p for p, _ in table.data_files()}
    assert len(before) == 4
    target = table.read().where("age = 7").select("id").first()[0]
    table.update(F.col("id") == F.lit(target), {"age": F.lit(99)}, committed_at=dt.datetime(2020, 1, 2))
    after = {p for p, _ in table.data_files()}
    assert len(before & after) == 3 and len(after) == 4
    got = {r.id: r.age for r in table.read().collect()}
    assert got[target] == 99 and sum(1 for v in got.values() if v == 99) == 1 and len(got) == 400
    assert table.read(version=0).where("age = 99").count() == 0
    table.vacuum(168, now=dt.datetime(2020, 2, 1))
    assert {r.id: r.age for r in table.read().collect()} == got
    with pytest.raises(VersionError):
        table.read(version=0)


def test_update_reaches_rows_inserted_by_a_merge(spark, tmp_path):
    # Made-up rows; id 3 lands in the merge's own data folder.
    table = VersionedTable.create(spark, str(tmp_path / "t"),
                                  spark.createDataFrame([(1, "a", 1)], PEOPLE), key=["id"])
    table.merge(spark.createDataFrame([(3, "c", 30), (1, "A", 2)], PEOPLE), ["id"])
    table.update(F.col("id").isin(1, 3), {"age": F.col("age") + 100})
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "A", 102), (3, "c", 130)]


def test_update_under_a_root_with_a_space(spark, tmp_path):
    table = VersionedTable.create(spark, str(tmp_path / "a folder" / "t"),
                                  spark.createDataFrame([(1, "a", 1), (2, "b", 2)], PEOPLE))
    table.update(F.col("id") == 2, {"age": F.lit(20)})
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a", 1), (2, "b", 20)]
