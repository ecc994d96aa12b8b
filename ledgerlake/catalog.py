"""Catalog tables: schemas, managed and external tables, describe, list, drop.

Plain Parquet tables use Spark's own DDL. A versioned table
(``operators.versioned``) is named in the catalog by a view over its live
batches, carrying its root folder and ownership (managed or external) as
view properties; the view is replaced after each write made through
``NamedVersionedTable``. Dropping it drops the view, and for a managed table
also its folder; an external table's folder stays and can be registered
again under any name, history included.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators import files
from ledgerlake.operators.versioned import SEQ, VersionedTable

ROOT_PROPERTY = "ledgerlake.root"
KIND_PROPERTY = "ledgerlake.kind"
#: Roots of managed versioned tables created by this process; a drop deletes only these.
_CREATED_ROOTS: set[str] = set()


def quote_name(name: str) -> str:
    """Back-quote each part of a dotted name (``a.b`` -> ```a`.`b```)."""
    return ".".join(f"`{part.strip('`')}`" for part in name.split("."))


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_schema(spark: SparkSession, name: str, location: str | None = None,
                  if_not_exists: bool = False) -> None:
    """``CREATE SCHEMA``; raises if it exists unless ``if_not_exists``."""
    clause = " IF NOT EXISTS" if if_not_exists else ""
    where = f" LOCATION {_literal(location)}" if location else ""
    spark.sql(f"CREATE SCHEMA{clause} {quote_name(name)}{where}")


@contextlib.contextmanager
def using_schema(spark: SparkSession, name: str) -> Iterator[None]:
    """``USE name`` for the body of a ``with`` block; the caller's schema is restored."""
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(name)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous)


def save_managed_table(df: DataFrame, name: str, file_format: str = "parquet",
                       mode: str = "overwrite") -> None:
    """Save ``df`` as a managed table stored under its schema's folder."""
    df.write.format(file_format).mode(mode).saveAsTable(name)


def save_parquet_table(df: DataFrame, name: str, location: str, mode: str = "overwrite") -> None:
    """Save ``df`` as a plain Parquet table named ``name`` whose files live at ``location``.

    The files go to a folder the caller chooses (on a cluster, shared
    storage) rather than the session's default warehouse folder.
    """
    df.write.format("parquet").mode(mode).option("path", location).saveAsTable(name)


def work_schema(spark: SparkSession, name: str, location: str) -> str:
    """``CREATE SCHEMA IF NOT EXISTS name LOCATION location``; returns ``name``."""
    create_schema(spark, name, location=location, if_not_exists=True)
    return name


def create_external_table(spark: SparkSession, name: str, location: str,
                          file_format: str = "parquet") -> None:
    """Name existing files in place; the table takes the files' schema."""
    spark.sql(f"CREATE TABLE {quote_name(name)} USING {file_format} LOCATION {_literal(location)}")


def create_external_typed(spark: SparkSession, name: str, columns: str, location: str,
                          file_format: str = "parquet") -> None:
    """``CREATE TABLE name (columns) USING format LOCATION path``."""
    spark.sql(f"CREATE TABLE {quote_name(name)} ({columns}) USING {file_format} "
              f"LOCATION {_literal(location)}")


def _properties(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {quote_name(name)}").collect()
    return {r[0]: r[1] for r in rows}


def table_kind(spark: SparkSession, name: str) -> str:
    """``MANAGED`` or ``EXTERNAL``, also for a versioned table named by a view."""
    table = spark.catalog.getTable(name)
    if table.tableType == "VIEW":
        kind = _properties(spark, name).get(KIND_PROPERTY)
        if kind:
            return kind
    return table.tableType


def table_location(spark: SparkSession, name: str) -> str | None:
    """The folder holding a table's data (a versioned table's root for its view)."""
    table = spark.catalog.getTable(name)
    if table.tableType == "VIEW":
        return _properties(spark, name).get(ROOT_PROPERTY)
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    return None


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def describe_columns(df: DataFrame) -> DataFrame:
    """A frame's columns as a relation: position (from 1), col_name, data_type."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, col_name string, data_type string")


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """One row per column of table ``name``: table_name, col_name, data_type, kind."""
    kind = table_kind(spark, name)
    short = name.split(".")[-1].strip("`").lower()
    rows = [(short, c.name, c.dataType, kind) for c in spark.catalog.listColumns(name)]
    return spark.createDataFrame(rows, "table_name string, col_name string, data_type string, kind string")


def list_tables(spark: SparkSession, schema: str) -> DataFrame:
    """Names of the tables in ``schema``; session-only temporary views are left out."""
    return (spark.sql(f"SHOW TABLES IN {quote_name(schema)}")
            .where(~F.col("isTemporary")).select(F.col("tableName").alias("table_name")))


def drop_table(spark: SparkSession, name: str) -> None:
    """``DROP TABLE IF EXISTS``; managed files go, external files stay.

    A versioned table's view is dropped; a managed one's folder is removed
    with it when this process created the table, and otherwise left in
    place for its owner to remove.
    """
    if not spark.catalog.tableExists(name):
        return
    table = spark.catalog.getTable(name)
    if table.tableType == "VIEW":
        props = _properties(spark, name)
        spark.sql(f"DROP VIEW IF EXISTS {quote_name(name)}")
        root = props.get(ROOT_PROPERTY)
        if props.get(KIND_PROPERTY) == "MANAGED" and root in _CREATED_ROOTS:
            files.delete(spark, root)
            _CREATED_ROOTS.discard(root)
        return
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")


# ------------------------------------------------------------------ named versioned tables

def _scan_sql(table: VersionedTable, paths: list[str], schema: T.StructType,
              upto: dict[str, int]) -> str:
    """One scan of all batches, or one for each bound that some of them have."""
    columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                        for f in schema.fields)
    groups: dict[int | None, list[str]] = {}
    for p in paths:
        groups.setdefault(upto.get(p), []).append(p)
    return " UNION ALL ".join(
        f"SELECT {columns}, CAST(`{SEQ}` AS BIGINT) AS `{SEQ}` FROM parquet.`{table.root}/{{{','.join(group)}}}`"
        + (f" WHERE `{SEQ}` <= {int(bound)}" if bound is not None else "") for bound, group in groups.items())


def snapshot_sql(table: VersionedTable) -> str:
    """SQL text reading the latest snapshot of ``table`` (patches applied)."""
    snap = table.snapshot()
    names = [f.name for f in snap.schema.fields]
    if not snap.data:
        return "SELECT " + ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                                     for f in snap.schema.fields) + " WHERE false"
    data = _scan_sql(table, snap.data, snap.schema, snap.upto)
    if not snap.patches:
        return f"SELECT {', '.join(f'`{n}`' for n in names)} FROM ({data})"
    key = snap.key or []
    others = [n for n in names if n not in key]
    patches = _scan_sql(table, snap.patches, snap.schema, snap.upto)
    struct = ", ".join(f"`{n}`" for n in others + [SEQ])
    latest = (f"SELECT {', '.join(f'`{k}`' for k in key)}, max_by(struct({struct}), `{SEQ}`) AS p "
              f"FROM ({patches}) GROUP BY {', '.join(f'`{k}`' for k in key)}")
    on = " AND ".join(f"d.`{k}` = l.`{k}`" for k in key)
    picks = [f"d.`{k}` AS `{k}`" for k in key] + [
        f"CASE WHEN l.p.`{SEQ}` > d.`{SEQ}` THEN l.p.`{n}` ELSE d.`{n}` END AS `{n}`" for n in others]
    resolved = f"SELECT {', '.join(picks)} FROM ({data}) d LEFT JOIN ({latest}) l ON {on}"
    return f"SELECT {', '.join(f'`{n}`' for n in names)} FROM ({resolved})"


class NamedVersionedTable:
    """A versioned table registered in the catalog under a name."""

    def __init__(self, spark: SparkSession, name: str, table: VersionedTable, kind: str):
        self.spark, self.name, self.table, self.kind = spark, name, table, kind

    def refresh(self) -> None:
        """Point the name at the latest version."""
        props = f"{_literal(ROOT_PROPERTY)} = {_literal(self.table.root)}, " \
                f"{_literal(KIND_PROPERTY)} = {_literal(self.kind)}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {quote_name(self.name)} TBLPROPERTIES ({props}) "
                       f"AS {snapshot_sql(self.table)}")

    def __getattr__(self, attribute):
        operation = getattr(self.table, attribute)
        if attribute not in ("append", "overwrite", "update", "merge", "compact", "vacuum"):
            return operation

        def run(*args, **kwargs):
            result = operation(*args, **kwargs)
            self.refresh()
            return result

        return run


def register_versioned(spark: SparkSession, name: str, root: str, kind: str = "EXTERNAL") -> NamedVersionedTable:
    """Name an existing versioned table (e.g. surviving data of a dropped one)."""
    named = NamedVersionedTable(spark, name, VersionedTable(spark, root), kind)
    named.refresh()
    return named


def open_versioned(spark: SparkSession, name: str) -> NamedVersionedTable:
    """The versioned table of that name, as whichever process created it left it:
    its merges, history and versions, and whether it is managed or external."""
    properties = _properties(spark, name)
    if ROOT_PROPERTY not in properties:
        raise ValueError(f"{name} is not a versioned table")
    return NamedVersionedTable(spark, name, VersionedTable(spark, properties[ROOT_PROPERTY]), properties[KIND_PROPERTY])


def schema_location(spark: SparkSession, schema: str) -> str:
    rows = spark.sql(f"DESCRIBE SCHEMA EXTENDED {quote_name(schema)}").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    raise ValueError(f"schema {schema} has no location")


def create_versioned_table(spark: SparkSession, name: str, schema: T.StructType | None = None,
                           data: DataFrame | None = None, location: str | None = None,
                           key: list[str] | None = None, committed_at=None) -> NamedVersionedTable:
    """Create a named versioned table: managed under its schema's folder, or external at ``location``."""
    if spark.catalog.tableExists(name):
        raise FileExistsError(f"table {name} already exists")
    if location is None:
        parts = name.split(".")
        schema_name = parts[-2].strip("`") if len(parts) > 1 else spark.catalog.currentDatabase()
        # A folder of its own: files that a dropped table of this name left behind are not in the way.
        folder = f"{parts[-1].strip('`').lower()}-{uuid.uuid4().hex[:12]}"
        location = f"{schema_location(spark, schema_name).rstrip('/')}/{folder}"
        kind = "MANAGED"
    else:
        kind = "EXTERNAL"
    table = VersionedTable.create(spark, location, data=data, schema=schema, key=key, committed_at=committed_at)
    if kind == "MANAGED":
        _CREATED_ROOTS.add(table.root)
    named = NamedVersionedTable(spark, name, table, kind)
    named.refresh()
    return named
