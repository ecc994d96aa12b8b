"""Versioned tables on plain Parquet: immutable batches plus a commit history.

A table lives under one root folder::

    <root>/data/<batch>/part-*.parquet     rows written by Spark tasks, never modified
    <root>/_history/<version>.json         commit record (JSON), and those of the versions
                                           committed together with it, one to a line
    <root>/_history/_retention.json        oldest version still readable after a vacuum

A commit record lists the version's live batches, the schema, the key (for
merges), the operation and its parameters, the commit time and the row count
afterwards. So reading a version takes one record; compaction keeps the list
short after many appends.

Writes never touch existing files. A write lands its batch first and then
publishes the commit record with an atomic rename, so a failed or rejected
write leaves no version behind (at most an unreferenced batch folder, which
vacuum does not touch).

Merges are merge-on-read. Source rows whose key is new become ordinary data
batches; rows whose key already exists become *patch* batches. Reading a
version joins its data rows to the latest patch per key (by version), so a
merge costs a pass over its source plus a scan of the table's key column,
never a rewrite of the table. Updates by predicate and compaction rewrite
only the batches they touch, folding in the patches.

Every stored row carries ``_seq``, the version that wrote it, so a patch
applies only to rows written before it.

A write commits the version after the one it read. If another writer has
committed that version meanwhile, the write is refused and can be repeated.

Limits: the file system must rename atomically.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators import files
from ledgerlake.operators.changes import SchemaMismatch, conform_to_schema
from ledgerlake.operators.relational import broadcast_if_small

SEQ = "_seq"
KIND = "kind"
HISTORY_DIR = "_history"
DATA_DIR = "data"
RETENTION_FILE = "_retention.json"
#: Retention below this many hours is refused unless the caller overrides the check.
SAFE_RETENTION_HOURS = 168


__all__ = ["SchemaMismatch", "VersionError", "VersionedTable", "SAFE_RETENTION_HOURS"]


class VersionError(ValueError):
    """Raised for a version or instant that cannot be read."""


def to_micros(value) -> int:
    """Epoch microseconds from a datetime (naive means UTC), an ISO string or micros."""
    if value is None:
        raise ValueError("no time given")
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    raise TypeError(f"cannot read a time from {value!r}")


def from_micros(micros: int) -> dt.datetime:
    """An aware UTC datetime, so Spark stores the same instant whatever the local time zone."""
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


@dataclass
class Commit:
    version: int
    committed_at: int
    operation: str
    schema: str
    key: list[str] | None = None
    parameters: dict[str, str] = field(default_factory=dict)
    #: The version's batches: ``path`` under the root, ``kind`` (data or patch) and, where a
    #: batch holds rows of several versions, ``upto``, the highest ``_seq`` that this one sees.
    live: list[dict] = field(default_factory=list)
    rows_after: int | None = None

    def to_json(self) -> str:
        return json.dumps(self.__dict__, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "Commit":
        return cls(**json.loads(text))


@dataclass
class Snapshot:
    """The live batches of one version."""

    commit: Commit
    schema: T.StructType
    key: list[str] | None
    data: list[str]
    patches: list[str]
    #: Batches holding rows of several versions: the highest ``_seq`` this version sees.
    upto: dict[str, int] = field(default_factory=dict)


@dataclass
class MergeResult:
    version: int
    updated: int
    inserted: int
    rows_after: int


class VersionedTable:
    """A table with versions, history and time travel, stored as Parquet batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualified(spark, root).rstrip("/")

    # ------------------------------------------------------------ metadata

    @property
    def history_dir(self) -> str:
        return f"{self.root}/{HISTORY_DIR}"

    def exists(self) -> bool:
        return bool(self._history_files())

    def _history_files(self) -> list[tuple[int, str]]:
        """(first version, path) of every commit file, from the names only."""
        found = []
        for entry in files.list_dir(self.spark, self.history_dir):
            name = entry.path.rsplit("/", 1)[-1]
            if name.endswith(".json") and not name.startswith(("_", ".")):
                found.append((int(name[:-len(".json")]), entry.path))
        return sorted(found)

    def _read_commits(self, paths: list[str]) -> list[Commit]:
        return [Commit.from_json(line) for path in paths
                for line in files.read_text(self.spark, path).splitlines() if line.strip()]

    def commits(self) -> list[Commit]:
        """Every commit record, in version order."""
        return self._read_commits([path for _, path in self._history_files()])

    def _latest_commit(self) -> Commit | None:
        history = self._history_files()
        return self._read_commits([history[-1][1]])[-1] if history else None

    def latest_version(self) -> int:
        latest = self._latest_commit()
        if latest is None:
            raise VersionError(f"no table at {self.root}")
        return latest.version

    def oldest_readable_version(self) -> int:
        path = f"{self.history_dir}/{RETENTION_FILE}"
        if not files.exists(self.spark, path):
            return 0
        return int(json.loads(files.read_text(self.spark, path))["oldest_readable_version"])

    def snapshot(self, version: int | None = None, timestamp=None) -> Snapshot:
        """Live batches at ``version``, or at the last commit at or before ``timestamp``."""
        latest = self.latest_version()
        if timestamp is not None:
            at = to_micros(timestamp)
            version = self._commit_records().where(F.col("committed_at") <= at).agg(F.max("version")).first()[0]
            if version is None:
                raise VersionError(f"{from_micros(at)} is before the first commit of {self.root}")
        if version is None:
            version = latest
        if version < 0 or version > latest:
            raise VersionError(f"version {version} does not exist (latest is {latest})")
        if version < self.oldest_readable_version():
            raise VersionError(f"version {version} was removed by vacuum")
        path = [path for first, path in self._history_files() if first <= version][-1]
        commit = next(c for c in self._read_commits([path]) if c.version == version)
        return Snapshot(commit=commit, schema=T.StructType.fromJson(json.loads(commit.schema)), key=commit.key,
                        data=[b["path"] for b in commit.live if b["kind"] == "data"],
                        patches=[b["path"] for b in commit.live if b["kind"] == "patch"],
                        upto={b["path"]: b["upto"] for b in commit.live if "upto" in b})

    @property
    def schema(self) -> T.StructType:
        return self.snapshot().schema

    # ------------------------------------------------------------ reads

    def _stored_schema(self, schema: T.StructType) -> T.StructType:
        return T.StructType(list(schema.fields) + [T.StructField(SEQ, T.LongType())])

    def _scan(self, schema: T.StructType, paths: list[str], with_file: bool = False,
              upto: dict[str, int] | None = None) -> DataFrame:
        """Rows of the batches at ``paths``; a batch listed in ``upto`` gives only rows with
        ``_seq`` at most its bound (one batch can hold the rows of many versions)."""
        stored = self._stored_schema(schema)
        if not paths:
            df = self.spark.createDataFrame([], stored)
            return df.withColumn("_file", F.lit(None).cast("string")) if with_file else df
        groups: dict[int | None, list[str]] = {}
        for path in paths:
            groups.setdefault((upto or {}).get(path), []).append(path)
        frames = []
        for bound, group in groups.items():
            with files.bounded_listing(self.spark):
                # A batch may have folders of its own, one for each slice that it was written in.
                df = (self.spark.read.schema(stored).option("recursiveFileLookup", "true")
                      .parquet(*[f"{self.root}/{p}" for p in group]))
            if bound is not None:
                df = df.where(F.col(SEQ) <= F.lit(bound))
            if with_file:
                df = df.withColumn("_file", F.col("_metadata.file_path"))
            frames.append(df)
        result = frames[0]
        for frame in frames[1:]:
            result = result.unionByName(frame)
        return result

    def _resolved(self, snap: Snapshot, with_file: bool = False,
                  only_keys: DataFrame | None = None) -> DataFrame:
        """Rows of a snapshot with patches applied; keeps ``_seq`` (and ``_file``).

        With ``only_keys`` (a frame of key values), data and patches are first
        cut down to those keys by a semi join, so resolving a few keys does
        not aggregate the patches of the whole table.
        """
        data = self._scan(snap.schema, snap.data, with_file, snap.upto)
        key = snap.key or []
        if only_keys is not None and key:
            data = data.join(only_keys, key, "left_semi")
        if not snap.patches:
            return data
        others = [f.name for f in snap.schema.fields if f.name not in key]
        patches = self._scan(snap.schema, snap.patches, upto=snap.upto)
        if only_keys is not None and key:
            patches = patches.join(only_keys, key, "left_semi")
        latest = patches.groupBy(*key).agg(
            F.max_by(F.struct(*others, SEQ), F.col(SEQ)).alias("_patch"))
        joined = data.join(latest, key, "left")
        newer = F.coalesce(F.col(f"_patch.{SEQ}") > F.col(SEQ), F.lit(False))
        columns = [F.col(c) for c in key] + [
            F.when(newer, F.col(f"_patch.{c}")).otherwise(F.col(c)).alias(c) for c in others]
        columns.append(F.when(newer, F.col(f"_patch.{SEQ}")).otherwise(F.col(SEQ)).alias(SEQ))
        if with_file:
            columns.append(F.col("_file"))
        names = [f.name for f in snap.schema.fields] + [SEQ] + (["_file"] if with_file else [])
        return joined.select(*columns).select(*names)

    def keys(self, snap: Snapshot | None = None) -> DataFrame:
        """The key column(s) of every row: a scan of the data batches only."""
        snap = snap or self.snapshot()
        return self._scan(snap.schema, snap.data, upto=snap.upto).select(*(snap.key or []))

    def read(self, version: int | None = None, timestamp=None) -> DataFrame:
        """The table as of ``version`` or ``timestamp`` (default: latest)."""
        snap = self.snapshot(version, timestamp)
        return self._resolved(snap).drop(SEQ)

    def read_written_after(self, since: int, version: int | None = None) -> DataFrame:
        """The rows of ``version`` that were written or rewritten after version ``since``."""
        return self._resolved(self.snapshot(version)).where(F.col(SEQ) > since).drop(SEQ)

    #: The commit-record fields that Spark reads from JSON.
    _HISTORY_SCHEMA = T.StructType([
        T.StructField("version", T.LongType()),
        T.StructField("committed_at", T.LongType()),
        T.StructField("operation", T.StringType()),
        T.StructField("parameters", T.MapType(T.StringType(), T.StringType())),
        T.StructField("rows_after", T.LongType()),
        T.StructField("live", T.ArrayType(T.StructType([T.StructField("path", T.StringType())]))),
    ])

    def _commit_records(self) -> DataFrame:
        """Every commit record, read by Spark from the history folder (not via the driver).

        Files whose names start with '_' or '.' (the retention marker, staging
        files) are not commit records and are skipped.
        """
        if not self._history_files():
            return self.spark.createDataFrame([], self._HISTORY_SCHEMA)
        return self.spark.read.schema(self._HISTORY_SCHEMA).json(self.history_dir)

    def history(self) -> DataFrame:
        """One row per version: version, committed_at, operation, parameters, rows_after."""
        return (self._commit_records()
                .select("version", F.timestamp_micros("committed_at").alias("committed_at"),
                        "operation", "parameters", "rows_after")
                .orderBy(F.desc("version")))

    def live_files(self, version: int | None = None) -> DataFrame:
        """(batch, file, path, bytes) of the Parquet files of a version's live batches."""
        live = [(b["path"],) for b in self.snapshot(version).commit.live]
        stored = files.stored_files(self.spark, self.root, ".parquet")
        return (stored.withColumn("batch", F.explode(_with_folders("path")))
                .join(self.spark.createDataFrame(live, "batch string"), "batch"))

    def data_files(self, version: int | None = None) -> list[tuple[str, int]]:
        """(path, size) of the Parquet files of the live batches of a version."""
        return [(r.path, r.bytes) for r in self.live_files(version).collect()]

    # ------------------------------------------------------------ writing batches

    def _new_batch_name(self, version: int) -> str:
        return f"{DATA_DIR}/{version:08d}-{uuid.uuid4().hex[:12]}"

    def write_batch(self, df: DataFrame, version: int, schema: T.StructType,
                    partition_by: list[str] | None = None) -> tuple[str, dict]:
        """Write ``df`` (already in ``schema`` plus ``_seq``) as a new batch.

        Returns the batch's relative path and the observed row count. With
        ``partition_by``, one folder per value is written in the same job.
        """
        name = self._new_batch_name(version)
        observation = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        columns = [f.name for f in schema.fields] + [SEQ] + list(partition_by or [])
        writer = df.select(*columns).observe(observation, F.count(F.lit(1)).alias("rows")).write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.mode("errorifexists").parquet(f"{self.root}/{name}")
        return name, observation.get

    def _next_time(self, committed_at, previous: Commit | None) -> int:
        micros = to_micros(committed_at) if committed_at is not None else time.time_ns() // 1000
        if previous is not None and micros <= previous.committed_at:
            if committed_at is not None:
                raise VersionError("commit times must increase")
            micros = previous.committed_at + 1
        return micros

    def publish(self, commits: list[Commit]) -> None:
        """Atomically publish one or more consecutive commit records.

        The file is named for its first version, so of two writers that
        started from the same version only one succeeds.
        """
        if not commits:
            return
        previous = self._latest_commit()
        first = commits[0].version
        times = [c.committed_at for c in ([previous] if previous else []) + commits]
        if first != (previous.version + 1 if previous else 0):
            raise VersionError(f"version {first} of {self.root} does not follow the latest one; read it again")
        if any(later <= earlier for earlier, later in zip(times, times[1:])):
            raise VersionError("commit times must increase")
        files.mkdirs(self.spark, self.history_dir)
        name = f"{first:020d}.json"
        staging = f"{self.history_dir}/.{name}.{uuid.uuid4().hex}.tmp"
        files.write_text(self.spark, staging, "\n".join(c.to_json() for c in commits) + "\n")
        if not files.rename(self.spark, staging, f"{self.history_dir}/{name}"):
            files.delete(self.spark, staging, recursive=False)
            raise VersionError(f"version {first} of {self.root} was committed by another writer")

    def _commit(self, operation: str, schema: T.StructType, key, live: list[dict], rows_after,
                committed_at=None, parameters=None, after: Commit | None = None) -> Commit:
        """Publish the version that follows ``after``, the commit that the write read."""
        commit = Commit(version=after.version + 1 if after else 0, committed_at=self._next_time(committed_at, after),
                        operation=operation, schema=schema.json(), key=key,
                        parameters={k: str(v) for k, v in (parameters or {}).items()},
                        live=live, rows_after=rows_after)
        self.publish([commit])
        return commit

    # ------------------------------------------------------------ operations

    @classmethod
    def create(cls, spark: SparkSession, root: str, data: DataFrame | None = None,
               schema: T.StructType | None = None, key: list[str] | None = None,
               committed_at=None, operation: str = "WRITE", parameters=None) -> "VersionedTable":
        """Create a table as version 0, from ``data`` or empty with ``schema``.

        Raises if a table already exists at ``root``.
        """
        table = cls(spark, root)
        if table.exists():
            raise FileExistsError(f"a table already exists at {table.root}")
        if schema is None:
            if data is None:
                raise ValueError("give data or a schema")
            schema = data.schema
        schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
        add, rows = [], 0
        if data is not None:
            conformed = conform_to_schema(data, schema).withColumn(SEQ, F.lit(0).cast("bigint"))
            name, observed = table.write_batch(conformed, 0, schema)
            add, rows = [{"path": name, "kind": "data"}], int(observed["rows"])
        table._commit("CREATE TABLE" if data is None else operation, schema, key, add, rows,
                      committed_at, parameters)
        return table

    def append(self, df: DataFrame, committed_at=None, operation: str = "WRITE",
               by_position: bool = False, parameters=None, strict: bool = False) -> Commit:
        """Add rows without deduplicating, after checking them against the schema.

        Unknown columns are rejected; omitted columns become NULL, or are
        rejected too if ``strict``. A value that the table's type can't hold
        unchanged fails the write and no version is added. ``by_position``
        binds columns by order.
        """
        snap = self.snapshot()
        version = snap.commit.version + 1
        conformed = conform_to_schema(df, snap.schema, by_position=by_position, strict=strict)
        name, observed = self.write_batch(conformed.withColumn(SEQ, F.lit(version).cast("bigint")),
                                          version, snap.schema)
        rows = int(observed["rows"])
        return self._commit(operation, snap.schema, snap.key, snap.commit.live + [{"path": name, "kind": "data"}],
                            (snap.commit.rows_after or 0) + rows, committed_at,
                            {"mode": "Append", **(parameters or {})}, snap.commit)

    def overwrite(self, df: DataFrame, committed_at=None, parameters=None) -> Commit:
        """Replace the contents: the new batch becomes the only live one."""
        snap = self.snapshot()
        version = snap.commit.version + 1
        conformed = conform_to_schema(df, snap.schema)
        name, observed = self.write_batch(conformed.withColumn(SEQ, F.lit(version).cast("bigint")),
                                          version, snap.schema)
        return self._commit("WRITE", snap.schema, snap.key, [{"path": name, "kind": "data"}],
                            int(observed["rows"]), committed_at,
                            {"mode": "Overwrite", **(parameters or {})}, snap.commit)

    def update(self, condition: Column | str, assignments: dict[str, Column | str],
               committed_at=None, parameters=None) -> Commit:
        """Set columns where ``condition`` holds; a NULL condition leaves the row alone.

        Every assignment is evaluated on the old row and cast back to the
        column's type. Only the files holding a matching row are rewritten:
        the other files of their batches stay live as they are, and batches
        without a match are untouched.
        """
        condition = F.expr(condition) if isinstance(condition, str) else condition
        snap = self.snapshot()
        version = snap.commit.version + 1
        resolved = self._resolved(snap, with_file=True)
        touched = resolved.where(condition).select(F.col("_file").alias("file")).distinct().persist()
        matches = F.coalesce(condition, F.lit(False))
        out = [F.when(matches, (F.expr(assignments[f.name]) if isinstance(assignments[f.name], str)
                                else assignments[f.name]).cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name)
               if f.name in assignments else F.col(f.name) for f in snap.schema.fields]
        rewritten = resolved.join(touched, resolved["_file"] == touched["file"], "left_semi")
        rewritten = rewritten.select(*out, F.lit(version).cast("bigint").alias(SEQ)).hint("rebalance")  # whole files
        name, _ = self.write_batch(rewritten, version, snap.schema)
        live = self._without(snap, touched) + [{"path": name, "kind": "data"}]
        touched.unpersist()
        return self._commit("UPDATE", snap.schema, snap.key, live, snap.commit.rows_after,
                            committed_at, {"predicate": str(condition), **(parameters or {})}, snap.commit)

    def _without(self, snap: Snapshot, gone: DataFrame) -> list[dict]:
        """The live batches without the given files (file): of a batch that has
        some of them, the others stay live each as an entry of its own."""
        stored = self.live_files(snap.commit.version).join(gone.withColumn("gone", F.lit(True)), "file", "left")
        hit = stored.where("gone").select("batch").distinct()
        left: dict[str, list[str]] = {r.batch: r.paths for r in stored.join(hit, "batch").groupBy("batch").agg(
            F.collect_list(F.when(F.col("gone").isNull(), F.col("path"))).alias("paths")).collect()}
        return [{**b, "path": path} for b in snap.commit.live for path in left.get(b["path"], [b["path"]])]

    def merge(self, source: DataFrame, key: list[str], committed_at=None, parameters=None,
              newer_by: list[str] | None = None, unique_source: bool = False) -> MergeResult:
        """Upsert ``source`` by ``key``: matched rows take the source values, others are inserted.

        A source NULL overwrites the target value. A NULL key never matches,
        so such a row is inserted. Several source rows with one key are an
        error, checked by a job of its own unless the caller passes
        ``unique_source`` (its source comes from a per-key aggregate). With
        ``newer_by``, a matched row is only updated when the source's
        ``newer_by`` columns order after the stored ones, which makes
        replaying a merge harmless.
        """
        snap = self.snapshot()
        version = snap.commit.version + 1
        source = conform_to_schema(source, snap.schema)
        duplicated = not unique_source and (source.where(_all_not_null(key)).groupBy(*key).count()
                                            .where(F.col("count") > 1).limit(1).count())
        if duplicated:
            raise ValueError("several source rows match one key; deduplicate the source first")
        if snap.key and list(snap.key) != list(key):
            raise ValueError(f"table is keyed by {snap.key}, merge asked for {key}")
        # Source keys are unique, so they can filter the table before any shuffle
        # (broadcast when the source is small, as a micro-batch or change batch is).
        source_keys = broadcast_if_small(source.select(*key).where(_all_not_null(key)))
        if newer_by:
            keyed = Snapshot(snap.commit, snap.schema, key, snap.data, snap.patches, snap.upto)
            current = (self._resolved(keyed, only_keys=source_keys)
                       .select(*key, F.struct(*newer_by).alias("_stored")))
            flagged = source.join(current, key, "left")
            is_match = F.col("_stored").isNotNull()
            stored_unordered = F.col(f"_stored.{newer_by[0]}").isNull()
            keep = ~is_match | stored_unordered | (F.struct(*newer_by) > F.col("_stored"))
            flagged = flagged.where(keep)
        else:
            target_keys = (self._scan(snap.schema, snap.data, upto=snap.upto).select(*key)
                           .join(source_keys, key, "left_semi").distinct()
                           .withColumn("_stored", F.lit(True)))
            flagged = source.join(target_keys, key, "left")
            is_match = F.col("_stored").isNotNull()
        staged = flagged.select(*[f.name for f in snap.schema.fields],
                                F.lit(version).cast("bigint").alias(SEQ),
                                F.when(is_match, F.lit("patch")).otherwise(F.lit("data")).alias(KIND))
        name, _ = self.write_batch(staged, version, snap.schema, partition_by=[KIND])
        counts = {"data": 0, "patch": 0}
        add = []
        for kind in ("data", "patch"):
            path = f"{name}/{KIND}={kind}"
            if files.exists(self.spark, f"{self.root}/{path}"):
                counts[kind] = self.spark.read.parquet(f"{self.root}/{path}").count()
                add.append({"path": path, "kind": kind})
        key_for_patches = snap.key or key
        rows_after = (snap.commit.rows_after or 0) + counts["data"]
        commit = self._commit("MERGE", snap.schema, key_for_patches, snap.commit.live + add, rows_after,
                              committed_at, parameters, snap.commit)
        return MergeResult(commit.version, counts["patch"], counts["data"], rows_after)

    def compact(self, target_file_bytes: int = 128 * 1024 * 1024, committed_at=None) -> Commit:
        """Rewrite small files as fewer, larger ones with the same rows.

        Files of at least half the target size stay as they are. If the table
        has patches, all rows are rewritten with the patches folded in, so
        the compacted version reads without a join. The number of output
        files follows the rewritten bytes and the target size.
        """
        snap = self.snapshot()
        version = snap.commit.version + 1
        stored = self.live_files(snap.commit.version)
        small = stored if snap.patches else stored.where(F.col("bytes") < target_file_bytes // 2)
        total, n_small, n_all = stored.agg(
            F.sum("bytes"), F.count_if(F.col("bytes") < target_file_bytes // 2), F.count("*")).first()
        kept: list[dict] = []
        if snap.patches or n_small == n_all:
            rows = self._resolved(snap)
        else:
            total = small.agg(F.sum("bytes")).first()[0]
            kept = self._without(snap, small.select("file"))
            rows = self._resolved(snap, with_file=True)
            rows = rows.join(small, rows["_file"] == small["file"], "left_semi").drop("_file")
        name, _ = self.write_batch(rows.withColumn(SEQ, F.lit(version).cast("bigint"))
                                   .repartition(max(1, -(-(total or 0) // target_file_bytes))), version, snap.schema)
        return self._commit("OPTIMIZE", snap.schema, snap.key, kept + [{"path": name, "kind": "data"}],
                            snap.commit.rows_after, committed_at,
                            {"targetFileBytes": target_file_bytes}, snap.commit)

    def vacuum_plan(self, retention_hours: float = SAFE_RETENTION_HOURS, now=None) -> DataFrame:
        """(version, folders): the versions that a vacuum would make unreadable, each
        with the batches that it is the last to need and that would be deleted.

        A version stays readable if it is the latest or if the next version was
        committed after ``now - retention``. Only batches that this table's own
        commits name are candidates, so a write in progress is never removed.
        """
        now_us = to_micros(now) if now is not None else time.time_ns() // 1000
        records, readable = self._commit_records(), self.oldest_readable_version()
        in_time = F.col("committed_at") <= now_us - int(retention_hours * 3_600_000_000)
        oldest = max(readable, records.agg(F.coalesce(F.max(F.when(in_time, F.col("version"))), F.min("version"))).first()[0])
        last = records.select("version", F.explode("live.path").alias("path")).groupBy("path").agg(F.max("version").alias("version"))
        # An update can keep single files of a batch that it no longer lists, so the folders above them stay.
        kept = last.where(F.col("version") >= oldest).select(F.explode(_with_folders("path")).alias("path")).distinct()
        spare = last.where(F.col("version") < oldest).join(kept, "path", "left_anti")
        return (records.where(F.col("version").between(readable, oldest - 1)).select("version").join(spare, "version", "left")
                .groupBy("version").agg(F.sort_array(F.collect_list("path")).alias("folders")))

    def vacuum(self, retention_hours: float = SAFE_RETENTION_HOURS, now=None, dry_run: bool = False,
               check_retention: bool = True) -> list[str]:
        """Delete what ``vacuum_plan`` lists and make its versions unreadable.

        Returns the batches that are (or, with ``dry_run``, would be) deleted.
        Retention under ``SAFE_RETENTION_HOURS`` is refused unless
        ``check_retention`` is False.
        """
        if check_retention and retention_hours < SAFE_RETENTION_HOURS:
            raise ValueError(f"retention of {retention_hours} hours is under the safe minimum of "
                             f"{SAFE_RETENTION_HOURS}; pass check_retention=False to force it")
        plan = self.vacuum_plan(retention_hours, now).collect()
        doomed = sorted(path for r in plan for path in r.folders)
        if plan and not dry_run:
            files.write_text(self.spark, f"{self.history_dir}/{RETENTION_FILE}",
                             json.dumps({"oldest_readable_version": max(r.version for r in plan) + 1}), overwrite=True)
            for batch in doomed:
                files.delete(self.spark, f"{self.root}/{batch}")
        return doomed

    def readable_versions(self) -> DataFrame:
        """One row per version: whether it can still be read."""
        oldest = self.oldest_readable_version()
        return self._commit_records().select(
            "version", (F.col("version") >= F.lit(oldest)).alias("readable"))


def _with_folders(path: str) -> Column:
    """A path and all folders above it."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def _all_not_null(columns: list[str]) -> Column:
    condition = F.lit(True)
    for c in columns:
        condition = condition & F.col(c).isNotNull()
    return condition
