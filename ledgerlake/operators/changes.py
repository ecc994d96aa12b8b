"""Row changes as pure DataFrame transforms: conform, insert, update, merge.

These work on any DataFrame. ``versioned.VersionedTable`` uses them to
store each change as a new version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A write whose columns do not fit the target table."""


def conform_to_schema(df: DataFrame, schema: T.StructType, by_position: bool = False,
                      strict: bool = False) -> DataFrame:
    """Shape ``df`` to ``schema`` for a write.

    By name (default): every column must exist in the schema (unknown columns
    are rejected); schema columns the frame omits become NULL unless
    ``strict``. By position: the frame must have exactly as many columns as
    the schema and is renamed to it. Values are cast to the target types
    with the session's cast rules; under ANSI mode (the default) a value that
    does not fit fails the write instead of turning into NULL. A fraction
    doesn't fit an integer column either.
    """
    names = [f.name for f in schema.fields]
    if by_position:
        if len(df.columns) != len(names):
            raise SchemaMismatch(f"{len(df.columns)} columns given, the table has {len(names)}")
        df = df.toDF(*names)
    lower = {n.lower(): n for n in names}
    unknown = [c for c in df.columns if c.lower() not in lower]
    if unknown:
        raise SchemaMismatch(f"columns {unknown} are not in the table ({names})")
    given = {c.lower(): c for c in df.columns}
    missing = [n for n in names if n.lower() not in given]
    if strict and missing:
        raise SchemaMismatch(f"columns {missing} are missing")
    columns = []
    for f in schema.fields:
        if f.name.lower() in given:
            source = F.col(f"`{given[f.name.lower()]}`")
            value = source.cast(f.dataType)
            if isinstance(f.dataType, T.IntegralType) and isinstance(df.schema[given[f.name.lower()]].dataType, T.FractionalType):
                value = F.when(source == F.floor(source), value).when(
                    source.isNotNull(), F.raise_error(F.lit(f"a value of {f.name} has a fraction")))
            columns.append(value.alias(f.name))
        else:
            columns.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*columns)


def values_frame(spark: SparkSession, schema: T.StructType, rows: list[tuple],
                 columns: list[str] | None = None) -> DataFrame:
    """Literal rows for the listed ``columns`` (default: all), shaped to ``schema``.

    Omitted columns become NULL, as in ``INSERT INTO t (cols) VALUES ...``.
    """
    columns = columns or [f.name for f in schema.fields]
    by_name = {f.name: f for f in schema.fields}
    for c in columns:
        if c not in by_name:
            raise SchemaMismatch(f"column {c} is not in the table")
    literal_schema = T.StructType([T.StructField(c, by_name[c].dataType, True) for c in columns])
    return conform_to_schema(spark.createDataFrame(rows, literal_schema), schema)


def update_rows(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """``UPDATE ... SET col = expr WHERE condition`` as a projection.

    Assignments read the old row; a NULL condition leaves the row as it is.
    """
    matches = F.coalesce(condition, F.lit(False))
    types = dict(df.dtypes)
    return df.select(*[
        F.when(matches, assignments[c].cast(types[c])).otherwise(F.col(c)).alias(c)
        if c in assignments else F.col(c)
        for c in df.columns])


def merge_rows(target: DataFrame, source: DataFrame, key: list[str]) -> DataFrame:
    """Upsert ``source`` into ``target`` by ``key`` (unique in ``source``).

    Matched target rows take the source values (a source NULL overwrites);
    target rows without a match stay; source rows without a match are
    added. Written as a left join plus an anti join rather than a full outer
    join, so a small source can be broadcast into the left join.
    """
    columns = target.columns
    others = [c for c in columns if c not in key]
    src = source.select(*key, *[F.col(c).alias(f"_src_{c}") for c in others],
                        F.lit(True).alias("_matched"))
    updated = target.join(src, key, "left").select(*[
        F.col(c) if c in key else
        F.when(F.col("_matched"), F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c)
        for c in columns])
    inserted = source.join(target.select(*key), key, "left_anti").select(*columns)
    return updated.unionByName(inserted)


def latest_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """For each ``key``, the row with the largest ``order`` (an aggregate, not a sort)."""
    others = [c for c in df.columns if c not in key]
    return (df.groupBy(*key).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_row"))
            .select(*key, *[F.col(f"_row.{c}").alias(c) for c in others]))
