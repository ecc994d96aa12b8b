import pytest

from ledgerlake.operators.versioned import VersionError
from ledgerlake.plans import people_jobs as pj

CASES = [
    (pj.people_upsert_job, pj.PEOPLE_UPSERT_JOB_SQL),
    (pj.people_merge_outcomes, pj.PEOPLE_MERGE_OUTCOMES_SQL),
    (pj.people_merge_one_batch, pj.PEOPLE_MERGE_ONE_BATCH_SQL),
    (pj.people_insert_values, pj.PEOPLE_INSERT_VALUES_SQL),
    (pj.people_insert_without_age, pj.PEOPLE_INSERT_WITHOUT_AGE_SQL),
    (pj.people_insert_select_changes, pj.PEOPLE_INSERT_SELECT_CHANGES_SQL),
    (pj.people_write_schema_check, pj.PEOPLE_WRITE_SCHEMA_CHECK_SQL),
    (pj.people_update_age_by_name, pj.PEOPLE_UPDATE_AGE_BY_NAME_SQL),
    (pj.vacuum_retention, pj.VACUUM_RETENTION_SQL),
    (pj.vacuum_short_retention, pj.VACUUM_SHORT_RETENTION_SQL),
    (pj.people_history, pj.PEOPLE_HISTORY_SQL),
    (pj.people_history_latest, pj.PEOPLE_HISTORY_LATEST_SQL),
    (pj.people_as_of_version, pj.PEOPLE_AS_OF_VERSION_SQL),
    (pj.people_as_of_time, pj.PEOPLE_AS_OF_TIME_SQL),
    (pj.people_strict_insert, pj.PEOPLE_STRICT_INSERT_SQL),
    (pj.people_validity_periods, pj.PEOPLE_VALIDITY_PERIODS_SQL),
    (pj.people_named_table_diff, pj.PEOPLE_NAMED_TABLE_DIFF_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf_dir, matches_sql, query, sql):
    matches_sql(query(spark, sf_dir), sql, sf_dir)


def test_upsert_on_odd_rows(spark, data_root, matches_sql):
    odd = f"{data_root}/odd"
    matches_sql(pj.people_upsert_job(spark, odd), pj.PEOPLE_UPSERT_JOB_SQL, odd)


def test_history_and_time_travel(spark, sf_dir):
    table, outcome = pj.run_upsert_job(spark, sf_dir)
    history = pj.history_rows(table).collect()
    batches = outcome.count()
    assert [r.version for r in history] == list(range(batches, -1, -1))
    assert history[-1].operation == "WRITE" and history[-1].batch_id is None
    assert all(r.operation == "MERGE" for r in history[:-1])
    # Each version's row count equals the recorded size.
    for r in history[:3]:
        assert table.read(version=r.version).count() == r.rows_after
    # Version 0 is people, untouched by later merges.
    people = spark.read.parquet(f"{sf_dir}/people.parquet")
    assert table.read(version=0).exceptAll(people).count() == 0
    with pytest.raises(VersionError):
        table.read(version=batches + 1)
    with pytest.raises(VersionError):
        table.read(timestamp="2018-12-31T23:59:59")


def test_as_of_time_matches_version(spark, sf_dir):
    table, outcome = pj.run_upsert_job(spark, sf_dir)
    third = outcome.orderBy("version").collect()[2]
    by_time = table.read(timestamp=third.batch_time)
    by_version = table.read(version=3)
    assert by_time.exceptAll(by_version).count() == 0 and by_version.exceptAll(by_time).count() == 0


def test_replayed_batch_changes_nothing(spark, sf_dir):
    table, _ = pj.run_upsert_job(spark, sf_dir)
    changes = spark.read.parquet(f"{sf_dir}/people_changes.parquet")
    before = table.read()
    last = changes.orderBy("batch_time", "batch_id", ascending=False).select("batch_id").first()[0]
    source = pj.batch_source(changes.where(f"batch_id = {last}")).drop("change_id")
    result = table.merge(source, ["id"])
    assert result.inserted == 0
    after = table.read()
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_time_travel_pushes_the_version_bound_into_the_scan(spark, small_dir):
    table, _ = pj.run_upsert_job(spark, small_dir)
    plan = table.read(version=2)._jdf.queryExecution().executedPlan().toString()
    assert "(_seq" in plan and "<= 2)" in plan
    assert "Python" not in plan


def test_null_id_changes_are_quarantined(spark, small_dir):
    table, outcome = pj.run_upsert_job(spark, small_dir)
    quarantined = spark.read.parquet(f"{table.root}/{pj.QUARANTINE_DIR}/*")
    assert quarantined.count() == outcome.agg({"null_ids": "sum"}).first()[0]
    assert quarantined.where("id IS NOT NULL").count() == 0


def test_no_change_batches_leave_the_table_as_it_is(spark, small_dir):
    table = pj.create_people_table(spark, small_dir)
    changes = spark.read.parquet(f"{small_dir}/people_changes.parquet").limit(0)
    assert pj.apply_change_batches(table, changes).count() == 0
    people = spark.read.parquet(f"{small_dir}/people.parquet")
    assert table.latest_version() == 0 and table.read().count() == people.count()


def test_changes_between_versions_turn_one_into_the_other(spark, small_dir):
    table, _ = pj.run_upsert_job(spark, small_dir)
    old, new = (table.read(v).toPandas().set_index("id") for v in (1, 3))
    changes = pj.changed_people(table, 1, 3).toPandas().set_index("id")
    assert set(changes.index[changes["change"] == "inserted"]) == set(new.index) - set(old.index)
    applied = {**{i: tuple(r) for i, r in old.astype(str).iterrows()},
               **{i: tuple(r) for i, r in changes[["new_name", "new_age"]].astype(str).iterrows()}}
    assert set(applied) == set(new.index)
    assert {i: r[0] for i, r in applied.items()} == new["name"].astype(str).to_dict()
    assert pj.changed_people(table, 2, 2).count() == 0
    with pytest.raises(VersionError):
        pj.changed_people(table, 3, 1)


def test_named_table_is_replaced_by_a_second_run(spark, small_dir):
    first = pj.people_named_table_diff(spark, small_dir).count()
    assert pj.people_named_table_diff(spark, small_dir).count() == first
    assert spark.table(pj.NAMED_TABLE).exceptAll(pj.people_upsert_job(spark, small_dir)).count() == 0
