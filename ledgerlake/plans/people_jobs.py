"""The people table as a versioned table: inserts, updates, merges of change
batches, history and time travel.

``people`` is version 0. Each change batch of ``people_changes`` is one MERGE
on ``id`` and one new version, applied in (batch_time, batch_id) order. The
upsert job classifies every change in one distributed pass - a change
updates when its id is in ``people`` or appeared in an earlier batch, else
it inserts - and writes all batches' rows in a single job, sorted by
version; then it publishes one commit record per batch, each reading the
written rows up to its own version. The cost is one
pass over the changes and one key scan of ``people``, not one table rewrite
per batch.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake import catalog
from ledgerlake.operators import files
from ledgerlake.operators.changes import SchemaMismatch, latest_per_key, values_frame
from ledgerlake.operators.versioned import KIND, SEQ, Commit, VersionedTable, VersionError, to_micros
from ledgerlake.session import workspace
from ledgerlake.sources.tables import read_table

KEY = ["id"]
PEOPLE_COLUMNS = ["id", "name", "age"]
#: Commit time given to version 0, the initial load of ``people`` (UTC).
INITIAL_COMMIT_TIME = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)
#: Order in which change batches are applied, and changes within a batch.
BATCH_ORDER = ["batch_time", "batch_id"]
#: Folder, under a table's root, for change rows that cannot be applied.
QUARANTINE_DIR = "_quarantine"


def create_people_table(spark: SparkSession, data_dir: str, root: str | None = None) -> VersionedTable:
    """``people`` stored as version 0 of a versioned table keyed by ``id``."""
    root = root or workspace(spark, "people")
    return VersionedTable.create(spark, root, read_table(spark, data_dir, "people").select(*PEOPLE_COLUMNS),
                                 key=KEY, committed_at=INITIAL_COMMIT_TIME)


def numbered_batches(changes: DataFrame) -> DataFrame:
    """One row per change batch with its version: 1, 2, ... in (batch_time, batch_id) order.

    The window runs over the distinct batches only, one row per version.
    """
    batches = changes.select(*BATCH_ORDER).distinct()
    return batches.withColumn(
        "version", F.row_number().over(Window.orderBy(*BATCH_ORDER)).cast("bigint"))


def batch_source(changes: DataFrame) -> DataFrame:
    """A batch's merge source: rows with an id, the largest change_id per id."""
    return latest_per_key(changes.where(F.col("id").isNotNull())
                          .select("id", "name", "age", "change_id"), KEY, ["change_id"])


def apply_change_batches(table: VersionedTable, changes: DataFrame) -> DataFrame:
    """Merge every change batch into ``table`` in commit order, one version per batch.

    Rows with a NULL id are quarantined (written under the table's
    ``_quarantine`` folder, not applied); within a batch the largest
    change_id per id wins. Batches that the table's history already names are
    skipped, so a replay changes nothing; a new batch that is not later than
    the last version is refused, since it would overwrite newer values.
    Returns one row per applied batch with its counts:
    batch_id, batch_time, version, source_rows, null_ids, applied, updated,
    inserted, rows_after.
    """
    spark = table.spark
    snap = table.snapshot()
    base_version = snap.commit.version
    # One row per batch, i.e. per new version: version metadata, so it is collected and
    # broadcast with a size bound of one small row per version.
    applied_before = table.history().select(F.col("parameters.batch_id").cast("bigint").alias("batch_id")).distinct()
    changes = changes.join(F.broadcast(applied_before.where("batch_id IS NOT NULL")), "batch_id", "left_anti")
    batch_rows = (numbered_batches(changes).withColumn("version", F.col("version") + base_version)
                  .collect())
    outcome_schema = ("batch_id bigint, batch_time timestamp, version bigint, source_rows bigint, "
                      "null_ids bigint, applied bigint, updated bigint, inserted bigint, rows_after bigint")
    if not batch_rows:
        return spark.createDataFrame([], outcome_schema)
    if to_micros(min(r.batch_time for r in batch_rows).astimezone(dt.timezone.utc)) <= snap.commit.committed_at:
        raise VersionError("a change batch is not later than the table's last version")
    batches = spark.createDataFrame(batch_rows, "batch_time timestamp, batch_id bigint, version bigint")
    numbered = changes.join(F.broadcast(batches), BATCH_ORDER)
    # Change rows without an id cannot be merged: they go to a quarantine folder
    # beside the table's data, with the version they arrived in. The first commit names it.
    quarantine = f"{QUARANTINE_DIR}/changes-{base_version + 1:08d}-{uuid.uuid4().hex[:12]}"
    numbered.where(F.col("id").isNull()).write.parquet(f"{table.root}/{quarantine}")

    applied = (numbered.where(F.col("id").isNotNull())
               .groupBy("version", "id")
               .agg(F.max_by(F.struct("name", "age"), F.col("change_id")).alias("_row"))
               .select("version", "id", "_row.name", "_row.age"))
    # Keys never change by a merge, so the data batches' key column is the table's key set.
    existing = (table.keys(snap).where(F.col("id").isNotNull()).distinct()
                .withColumn("_in_table", F.lit(True)))
    first_seen = F.min("version").over(Window.partitionBy("id"))
    classified = (applied.withColumn("_first", first_seen)
                  .join(existing, "id", "left")
                  .withColumn(KIND, F.when(F.col("_in_table") | (F.col("version") > F.col("_first")),
                                           F.lit("patch")).otherwise(F.lit("data")))
                  .withColumn(SEQ, F.col("version")))
    # All batches' rows go to one written batch, split only by kind and sorted by
    # version within each file; each version reads it up to its own version, so the
    # file count follows the data size, not the number of versions.
    name, _ = table.write_batch(classified.sortWithinPartitions(KIND, SEQ), base_version + 1, snap.schema,
                                partition_by=[KIND])

    written = spark.read.parquet(f"{table.root}/{name}")
    counts = (written.groupBy(F.col(SEQ).alias("version")).agg(
        F.count(F.when(F.col(KIND) == "data", 1)).alias("inserted"),
        F.count(F.when(F.col(KIND) == "patch", 1)).alias("updated")))
    raw = numbered.groupBy("batch_id", "batch_time", "version").agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count(F.when(F.col("id").isNull(), 1)).alias("null_ids"))
    outcome = (raw.join(counts, "version", "left").na.fill(0, ["inserted", "updated"])
               .withColumn("applied", F.col("inserted") + F.col("updated"))
               .withColumn("rows_after", F.lit(snap.commit.rows_after or 0)
                           + F.sum("inserted").over(Window.orderBy("version")
                                                    .rowsBetween(Window.unboundedPreceding, 0))))
    outcome = outcome.select(
        *[F.col(c).cast("bigint") if c not in ("batch_time",) else F.col(c)
          for c in ["batch_id", "batch_time", "version", "source_rows", "null_ids", "applied",
                    "updated", "inserted", "rows_after"]])
    # One row per batch: this is version metadata, collected to publish the commits.
    collected = outcome.withColumn("_commit_us", F.unix_micros("batch_time")).orderBy("version").collect()
    rows = [tuple(r)[:-1] for r in collected]
    commits = []
    kinds = [kind for kind in ("data", "patch") if files.exists(spark, f"{table.root}/{name}/{KIND}={kind}")]
    for r in collected:
        add = [{"path": f"{name}/{KIND}={kind}", "kind": kind, "upto": r.version} for kind in kinds]
        commits.append(Commit(version=r.version, committed_at=r._commit_us,
                              operation="MERGE", schema=snap.schema.json(), key=KEY,
                              parameters={"batch_id": str(r.batch_id), "quarantine": quarantine},
                              live=snap.commit.live + add,
                              rows_after=r.rows_after))
    table.publish(commits)
    return spark.createDataFrame(rows, outcome.schema)


def run_upsert_job(spark: SparkSession, data_dir: str) -> tuple[VersionedTable, DataFrame]:
    table = create_people_table(spark, data_dir)
    outcome = apply_change_batches(table, read_table(spark, data_dir, "people_changes"))
    return table, outcome


# ------------------------------------------------------------------ registered jobs

def people_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every change batch to ``people`` as a merge on id; the final table."""
    table, _ = run_upsert_job(spark, data_dir)
    return table.read()


PEOPLE_UPSERT_JOB_SQL = """
WITH ranked AS (
  SELECT id, name, age,
         ROW_NUMBER() OVER (PARTITION BY id ORDER BY batch_time DESC, batch_id DESC, change_id DESC) AS rn
  FROM people_changes WHERE id IS NOT NULL),
last_change AS (SELECT id, name, age FROM ranked WHERE rn = 1)
SELECT p.id, p.name, p.age FROM people p WHERE p.id NOT IN (SELECT id FROM last_change)
UNION ALL
SELECT id, name, age FROM last_change
"""


def people_merge_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per change batch: rows, NULL ids, applied, updated and inserted rows, size after."""
    _, outcome = run_upsert_job(spark, data_dir)
    return outcome.select("batch_id", "batch_time", "source_rows", "null_ids", "applied", "updated",
                          "inserted", "rows_after")


PEOPLE_MERGE_OUTCOMES_SQL = """
WITH b AS (
  SELECT batch_id, batch_time, ROW_NUMBER() OVER (ORDER BY batch_time, batch_id) AS v
  FROM (SELECT DISTINCT batch_id, batch_time FROM people_changes)),
c AS (SELECT c.*, b.v FROM people_changes c JOIN b USING (batch_id, batch_time)),
a AS (SELECT DISTINCT v, id FROM c WHERE id IS NOT NULL),
f AS (SELECT id, MIN(v) AS first_v FROM a GROUP BY id),
k AS (SELECT a.v, CASE WHEN a.id IN (SELECT id FROM people) OR a.v > f.first_v THEN 1 ELSE 0 END AS upd
      FROM a JOIN f USING (id)),
s AS (SELECT v, SUM(upd) AS updated, SUM(1 - upd) AS inserted, COUNT(*) AS applied FROM k GROUP BY v),
r AS (SELECT v, batch_id, batch_time, COUNT(*) AS source_rows,
             COUNT(*) FILTER (WHERE id IS NULL) AS null_ids FROM c GROUP BY v, batch_id, batch_time)
SELECT r.batch_id, r.batch_time, CAST(r.source_rows AS BIGINT) AS source_rows,
       CAST(r.null_ids AS BIGINT) AS null_ids, CAST(COALESCE(s.applied, 0) AS BIGINT) AS applied,
       CAST(COALESCE(s.updated, 0) AS BIGINT) AS updated, CAST(COALESCE(s.inserted, 0) AS BIGINT) AS inserted,
       CAST((SELECT COUNT(*) FROM people) + SUM(COALESCE(s.inserted, 0)) OVER (ORDER BY r.v) AS BIGINT)
         AS rows_after
FROM r LEFT JOIN s USING (v)
"""


def history_rows(table: VersionedTable) -> DataFrame:
    """version, committed_at, operation, batch_id, rows_after; newest first."""
    return (table.history()
            .select("version", "committed_at", "operation",
                    F.col("parameters")["batch_id"].cast("bigint").alias("batch_id"), "rows_after")
            .orderBy(F.desc("version")))


def people_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upsert job's table history, one row per version, newest first."""
    table, _ = run_upsert_job(spark, data_dir)
    return history_rows(table)


def people_history_latest(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The latest ``n`` entries of the upsert job's history."""
    table, _ = run_upsert_job(spark, data_dir)
    return history_rows(table).limit(n)


def people_as_of_version(spark: SparkSession, data_dir: str, version: int = 3) -> DataFrame:
    """The people table as of ``version`` of the upsert job; an unknown version raises."""
    table, _ = run_upsert_job(spark, data_dir)
    return table.read(version=version)


def people_as_of_time(spark: SparkSession, data_dir: str,
                      ts: dt.datetime = dt.datetime(2020, 6, 30, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The people table as of the last version committed at or before ``ts`` (UTC)."""
    table, _ = run_upsert_job(spark, data_dir)
    return table.read(timestamp=ts)


def _first_batch_id(changes: DataFrame) -> int:
    return changes.orderBy(*BATCH_ORDER).select("batch_id").first()[0]


def people_merge_one_batch(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """One merge: a single change batch (default: the first) upserted into ``people``."""
    changes = read_table(spark, data_dir, "people_changes")
    if batch_id is None:
        batch_id = _first_batch_id(changes)
    source = batch_source(changes.where(F.col("batch_id") == F.lit(batch_id))).drop("change_id")
    table = create_people_table(spark, data_dir)
    table.merge(source, KEY, parameters={"batch_id": batch_id}, unique_source=True)
    return table.read()


PEOPLE_MERGE_ONE_BATCH_SQL = """
WITH first_batch AS (SELECT batch_id FROM people_changes ORDER BY batch_time, batch_id LIMIT 1),
src AS (
  SELECT id, name, age FROM (
    SELECT id, name, age, ROW_NUMBER() OVER (PARTITION BY id ORDER BY change_id DESC) AS rn
    FROM people_changes WHERE id IS NOT NULL AND batch_id = (SELECT batch_id FROM first_batch))
  WHERE rn = 1)
SELECT id, name, age FROM people WHERE id NOT IN (SELECT id FROM src)
UNION ALL SELECT id, name, age FROM src
"""


#: Literal rows appended by ``people_insert_values``.
NEW_PEOPLE = [(-1, "Alice Example", 30), (-2, "Bruno Example", 25)]


def people_insert_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """``INSERT INTO people (id, name, age) VALUES ...`` as a new version."""
    table = create_people_table(spark, data_dir)
    table.append(values_frame(spark, table.schema, NEW_PEOPLE, ["id", "name", "age"]),
                 operation="INSERT")
    return table.read()


PEOPLE_INSERT_VALUES_SQL = """
SELECT id, name, age FROM people
UNION ALL SELECT * FROM (VALUES (-1::BIGINT, 'Alice Example', 30), (-2::BIGINT, 'Bruno Example', 25))
"""


def people_insert_without_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """``INSERT INTO people (id, name) VALUES (-3, 'Carla Example')``: age becomes NULL."""
    table = create_people_table(spark, data_dir)
    table.append(values_frame(spark, table.schema, [(-3, "Carla Example")], ["id", "name"]),
                 operation="INSERT")
    return table.read()


PEOPLE_INSERT_WITHOUT_AGE_SQL = """
SELECT id, name, age FROM people
UNION ALL SELECT -3::BIGINT, 'Carla Example', CAST(NULL AS INTEGER)
"""


def people_insert_select_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``INSERT INTO people SELECT id, name, age FROM people_changes``, bound by position."""
    table = create_people_table(spark, data_dir)
    changes = read_table(spark, data_dir, "people_changes").select("id", "name", "age")
    table.append(changes, operation="INSERT", by_position=True)
    return table.read()


PEOPLE_INSERT_SELECT_CHANGES_SQL = """
SELECT id, name, age FROM people
UNION ALL SELECT CAST(id AS BIGINT), CAST(name AS VARCHAR), CAST(age AS INTEGER) FROM people_changes
"""


def people_write_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two appends: all change columns (rejected, no trace) and id, name, age (accepted)."""
    table = create_people_table(spark, data_dir)
    changes = read_table(spark, data_dir, "people_changes")
    attempts = [("all_columns", changes), ("projected", changes.select("id", "name", "age"))]
    results = []
    for attempt, frame in attempts:
        try:
            table.append(frame, operation="INSERT")
            accepted = True
        except SchemaMismatch:
            accepted = False
        results.append((attempt, accepted, table.snapshot().commit.rows_after))
    return spark.createDataFrame(results, "attempt string, accepted boolean, rows_after bigint")


PEOPLE_WRITE_SCHEMA_CHECK_SQL = """
SELECT 'all_columns' AS attempt, false AS accepted, CAST((SELECT COUNT(*) FROM people) AS BIGINT) AS rows_after
UNION ALL
SELECT 'projected', true, CAST((SELECT COUNT(*) FROM people) + (SELECT COUNT(*) FROM people_changes) AS BIGINT)
"""


def people_update_age_by_name(spark: SparkSession, data_dir: str, name: str = "Ana Silva",
                              age: int = 26) -> DataFrame:
    """``UPDATE people SET age = <age> WHERE name = <name>`` as a new version."""
    table = create_people_table(spark, data_dir)
    table.update(F.col("name") == F.lit(name), {"age": F.lit(age)})
    return table.read()


PEOPLE_UPDATE_AGE_BY_NAME_SQL = """
SELECT id, name, CASE WHEN name = 'Ana Silva' THEN 26 ELSE age END AS age FROM people
"""


def _default_now(changes: DataFrame) -> int:
    """The last batch time plus 24 hours, as epoch microseconds."""
    return changes.agg(F.unix_micros(F.max("batch_time"))).first()[0] + 24 * 3_600_000_000


def vacuum_retention(spark: SparkSession, data_dir: str, now: dt.datetime | int | None = None,
                     retention_hours: float = 168) -> DataFrame:
    """Vacuum the upsert job's table against an injected clock; which versions stay readable."""
    table, _ = run_upsert_job(spark, data_dir)
    now = now or _default_now(read_table(spark, data_dir, "people_changes"))
    table.vacuum(retention_hours, now=now)
    return table.readable_versions()


VACUUM_RETENTION_SQL = """
WITH v AS (
  SELECT 0 AS version, TIMESTAMPTZ '2019-01-01 00:00:00+00' AS committed_at
  UNION ALL
  SELECT ROW_NUMBER() OVER (ORDER BY batch_time, batch_id), batch_time
  FROM (SELECT DISTINCT batch_id, batch_time FROM people_changes)),
n AS (SELECT version, LEAD(committed_at) OVER (ORDER BY version) AS next_at FROM v),
c AS (SELECT MAX(batch_time) + INTERVAL 24 HOUR - INTERVAL 168 HOUR AS cutoff FROM people_changes)
SELECT CAST(version AS BIGINT) AS version, (next_at IS NULL OR next_at > (SELECT cutoff FROM c)) AS readable
FROM n
"""


def people_vacuum_dry_run(spark: SparkSession, data_dir: str, now: dt.datetime | int | None = None,
                          retention_hours: float = 168) -> DataFrame:
    """The versions of the upsert job's table that a vacuum would make unreadable,
    each with the folders that would go with it; nothing is deleted."""
    table, _ = run_upsert_job(spark, data_dir)
    return table.vacuum_plan(retention_hours, now or _default_now(read_table(spark, data_dir, "people_changes")))


def vacuum_short_retention(spark: SparkSession, data_dir: str, now: dt.datetime | int | None = None,
                           retention_hours: float = 24) -> DataFrame:
    """A 24-hour vacuum: refused with the safety check, applied when it is switched off."""
    table, _ = run_upsert_job(spark, data_dir)
    now = now or _default_now(read_table(spark, data_dir, "people_changes"))
    results = []
    try:
        table.vacuum(retention_hours, now=now)
    except ValueError:
        pass
    results.append(table.readable_versions().withColumn("run", F.lit("checked")))
    table.vacuum(retention_hours, now=now, check_retention=False)
    after = table.readable_versions().withColumn("run", F.lit("override"))
    # Both results are small metadata frames built before the next vacuum runs.
    rows = results[0].collect() + after.collect()
    return spark.createDataFrame([(r.run, r.version, r.readable) for r in rows],
                                 "run string, version bigint, readable boolean")


VACUUM_SHORT_RETENTION_SQL = """
WITH v AS (
  SELECT 0 AS version, TIMESTAMPTZ '2019-01-01 00:00:00+00' AS committed_at
  UNION ALL
  SELECT ROW_NUMBER() OVER (ORDER BY batch_time, batch_id), batch_time
  FROM (SELECT DISTINCT batch_id, batch_time FROM people_changes)),
n AS (SELECT version, LEAD(committed_at) OVER (ORDER BY version) AS next_at FROM v),
c AS (SELECT MAX(batch_time) + INTERVAL 24 HOUR - INTERVAL 24 HOUR AS cutoff FROM people_changes)
SELECT 'checked' AS run, CAST(version AS BIGINT) AS version, true AS readable FROM n
UNION ALL
SELECT 'override', CAST(version AS BIGINT), (next_at IS NULL OR next_at > (SELECT cutoff FROM c)) FROM n
"""


_VERSIONS_SQL = """
WITH b AS (
  SELECT batch_id, batch_time, ROW_NUMBER() OVER (ORDER BY batch_time, batch_id) AS v
  FROM (SELECT DISTINCT batch_id, batch_time FROM people_changes)),
c AS (SELECT c.*, b.v FROM people_changes c JOIN b USING (batch_id, batch_time)),
a AS (SELECT DISTINCT v, id FROM c WHERE id IS NOT NULL),
f AS (SELECT id, MIN(v) AS first_v FROM a GROUP BY id),
ins AS (SELECT a.v, COUNT(*) AS inserted FROM a JOIN f USING (id)
        WHERE a.v = f.first_v AND a.id NOT IN (SELECT id FROM people) GROUP BY a.v),
o AS (SELECT b.v, b.batch_id, b.batch_time,
             (SELECT COUNT(*) FROM people) + SUM(COALESCE(ins.inserted, 0)) OVER (ORDER BY b.v) AS rows_after
      FROM b LEFT JOIN ins USING (v))
"""

PEOPLE_HISTORY_SQL = _VERSIONS_SQL + """
SELECT CAST(0 AS BIGINT) AS version, CAST(TIMESTAMPTZ '2019-01-01 00:00:00+00' AS TIMESTAMPTZ) AS committed_at,
       'WRITE' AS operation, CAST(NULL AS BIGINT) AS batch_id, CAST((SELECT COUNT(*) FROM people) AS BIGINT) AS rows_after
UNION ALL
SELECT CAST(v AS BIGINT), batch_time, 'MERGE', batch_id, CAST(rows_after AS BIGINT) FROM o
ORDER BY version DESC
"""

PEOPLE_HISTORY_LATEST_SQL = PEOPLE_HISTORY_SQL + "LIMIT 2\n"


def _people_as_of_sql(batch_filter: str) -> str:
    return f"""
WITH b AS (
  SELECT batch_id, batch_time, ROW_NUMBER() OVER (ORDER BY batch_time, batch_id) AS v
  FROM (SELECT DISTINCT batch_id, batch_time FROM people_changes)),
ranked AS (
  SELECT c.id, c.name, c.age,
         ROW_NUMBER() OVER (PARTITION BY c.id ORDER BY c.batch_time DESC, c.batch_id DESC, c.change_id DESC) AS rn
  FROM people_changes c JOIN b USING (batch_id, batch_time)
  WHERE c.id IS NOT NULL AND {batch_filter}),
last_change AS (SELECT id, name, age FROM ranked WHERE rn = 1)
SELECT p.id, p.name, p.age FROM people p WHERE p.id NOT IN (SELECT id FROM last_change)
UNION ALL
SELECT id, name, age FROM last_change
"""


PEOPLE_AS_OF_VERSION_SQL = _people_as_of_sql("b.v <= 3")
PEOPLE_AS_OF_TIME_SQL = _people_as_of_sql("c.batch_time <= TIMESTAMPTZ '2020-06-30 00:00:00+00'")


# ------------------------------------------------------------------ strict appends and full history

def people_strict_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three strict appends of the change rows to ``people``: without ages, with
    fractional ages, and complete. Only the last fits the table as it is."""
    table = create_people_table(spark, data_dir)
    changes = read_table(spark, data_dir, "people_changes").select(*PEOPLE_COLUMNS)
    attempts = {"missing_age": changes.drop("age"),
                "fractional_age": changes.withColumn("age", F.col("age") + F.lit("0.5").cast("decimal(2,1)")),
                "complete": changes}
    rows = []
    for attempt, frame in attempts.items():
        try:
            table.append(frame, strict=True)
            accepted = True
        except (SchemaMismatch, PySparkException):
            accepted = False
        rows.append((attempt, accepted, table.read().count()))
    return spark.createDataFrame(rows, "attempt string, accepted boolean, rows_after bigint")


PEOPLE_STRICT_INSERT_SQL = """
SELECT 'missing_age' AS attempt, false AS accepted, (SELECT count(*) FROM people) AS rows_after
UNION ALL SELECT 'fractional_age', false, (SELECT count(*) FROM people)
UNION ALL SELECT 'complete', true, (SELECT count(*) FROM people) + (SELECT count(*) FROM people_changes)
"""


def people_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of every person with the time span in which it held.

    A person's states are few, so one window per id orders them; a change that
    repeats the current values extends the span.
    """
    start = read_table(spark, data_dir, "people").select(
        *PEOPLE_COLUMNS, F.lit(INITIAL_COMMIT_TIME).alias("valid_from"))
    changes = (read_table(spark, data_dir, "people_changes").where(F.col("id").isNotNull())
               .groupBy("id", F.col("batch_time").alias("valid_from"))
               .agg(F.max_by(F.struct("name", "age"), F.struct("batch_id", "change_id")).alias("state"))
               .select("id", "state.name", "state.age", "valid_from"))
    in_order = Window.partitionBy("id").orderBy("valid_from")
    state = F.struct("name", "age")
    spans = (start.unionByName(changes)
             .withColumn("_before", F.lag(state).over(in_order))
             .where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(state)))
    return (spans.withColumn("valid_to", F.lead("valid_from").over(in_order))
            .select("id", "name", "age", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")))


PEOPLE_VALIDITY_PERIODS_SQL = """
WITH states AS (
  SELECT id, name, age, TIMESTAMPTZ '2019-01-01 00:00:00+00' AS valid_from FROM people
  UNION ALL
  SELECT id, name, age, batch_time FROM people_changes WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, batch_time ORDER BY batch_id DESC, change_id DESC) = 1),
spans AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY id ORDER BY valid_from)
  QUALIFY row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w OR age IS DISTINCT FROM lag(age) OVER w)
SELECT id, name, age, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) IS NULL AS is_current
FROM spans
"""


# ------------------------------------------------------------------ a table known by name

NAMED_SCHEMA, NAMED_TABLE = "people_registry", "people_registry.people"


def changed_people(table: VersionedTable, from_version: int = 0, to_version: int | None = None) -> DataFrame:
    """People who differ between two versions, with old and new values.

    Only rows written after ``from_version`` are looked up in it, so the cost
    of the join follows the changes, not the table.
    """
    to_version = table.latest_version() if to_version is None else to_version
    if to_version < from_version:
        raise VersionError(f"version {to_version} is before version {from_version}")
    old = table.read(from_version).select("id", F.struct("name", "age").alias("old"))
    new = table.read_written_after(from_version, to_version).select("id", F.struct("name", "age").alias("new"))
    return (new.join(old, "id", "left").where(F.col("old").isNull() | ~F.col("old").eqNullSafe(F.col("new")))
            .select("id", F.when(F.col("old").isNull(), "inserted").otherwise("updated").alias("change"),
                    F.col("old.name").alias("old_name"), F.col("old.age").alias("old_age"),
                    F.col("new.name").alias("new_name"), F.col("new.age").alias("new_age")))


def people_named_table_diff(spark: SparkSession, data_dir: str, from_version: int = 0,
                            to_version: int | None = None) -> DataFrame:
    """Saves ``people`` under a name, merges every change batch into the table
    of that name, and lists who changed between two of its versions.

    Replaces the table that an earlier run left under the name; a table of
    another kind there is an error.
    """
    catalog.work_schema(spark, NAMED_SCHEMA, workspace(spark, NAMED_SCHEMA))
    if catalog.table_exists(spark, NAMED_TABLE):
        catalog.drop_table(spark, catalog.open_versioned(spark, NAMED_TABLE).name)
    catalog.create_versioned_table(spark, NAMED_TABLE, key=KEY, committed_at=INITIAL_COMMIT_TIME,
                                   data=read_table(spark, data_dir, "people").select(*PEOPLE_COLUMNS))
    merged = catalog.open_versioned(spark, NAMED_TABLE)
    apply_change_batches(merged.table, read_table(spark, data_dir, "people_changes"))
    merged.refresh()
    return changed_people(catalog.open_versioned(spark, NAMED_TABLE).table, from_version, to_version)


PEOPLE_NAMED_TABLE_DIFF_SQL = """
WITH latest AS (
  SELECT id, name, age FROM people_changes WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_time DESC, batch_id DESC, change_id DESC) = 1)
SELECT l.id, CASE WHEN p.id IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       p.name AS old_name, p.age AS old_age, l.name AS new_name, l.age AS new_age
FROM latest l LEFT JOIN people p USING (id)
WHERE p.id IS NULL OR p.name IS DISTINCT FROM l.name OR p.age IS DISTINCT FROM l.age
"""
