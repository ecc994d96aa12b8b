"""File-system calls through Hadoop's ``FileSystem``, so the same code works on
local disk, HDFS or an object store the cluster is configured for.

Only small metadata (commit records, listings) passes through these calls;
table rows are always read and written by Spark tasks.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FileEntry:
    path: str
    is_dir: bool
    size: int
    modified_ms: int


def _path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def mkdirs(spark: SparkSession, path: str) -> None:
    _fs(spark, path).mkdirs(_path(spark, path))


def list_dir(spark: SparkSession, path: str) -> list[FileEntry]:
    """Entries directly under ``path``; empty if it does not exist."""
    fs = _fs(spark, path)
    jpath = _path(spark, path)
    if not fs.exists(jpath):
        return []
    return [FileEntry(s.getPath().toString(), bool(s.isDirectory()), int(s.getLen()),
                      int(s.getModificationTime()))
            for s in fs.listStatus(jpath)]


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[FileEntry]:
    """Files that Spark reads under ``path``, recursively: names starting with
    '_' or '.' are hidden, but for partition folders such as ``_day=1``."""
    out: list[FileEntry] = []
    for entry in list_dir(spark, path):
        name = entry.path.rstrip("/").rsplit("/", 1)[-1]
        if name.startswith(".") or name.startswith("_") and "=" not in name:
            continue
        if entry.is_dir:
            out.extend(list_files(spark, entry.path, suffix))
        elif name.endswith(suffix):
            out.append(entry)
    return out


def stored_files(spark: SparkSession, root: str, suffix: str = "") -> DataFrame:
    """(file, path, bytes) of every visible file under ``root``: ``file`` as in
    ``_metadata.file_path``, ``path`` relative to ``root``. No contents are read."""
    if not exists(spark, root):
        return spark.createDataFrame([], "file string, path string, bytes bigint")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{suffix}")
    with bounded_listing(spark):
        listed = reader.load(root)
    return listed.select(F.col("_metadata.file_path").alias("file"),
                         F.substr("path", F.lit(len(qualified(spark, root)) + 2)).alias("path"), F.col("length").alias("bytes"))


_LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextlib.contextmanager
def bounded_listing(spark: SparkSession) -> Iterator[None]:
    """List folders with about one task per core instead of one per folder.

    Spark lists more than a few folders with a job of up to 10,000 tasks; for
    thousands of small folders their overhead dominates. Applies while a frame
    over files is created, unless the session has chosen a value itself.
    """
    if spark.conf.get(_LISTING_PARALLELISM, None) is not None:
        yield
        return
    spark.conf.set(_LISTING_PARALLELISM, str(max(8, spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_PARALLELISM)


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    fs = _fs(spark, path)
    stream = fs.create(_path(spark, path), overwrite)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs = _fs(spark, path)
    stream = fs.open(_path(spark, path))
    reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        reader.close()


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Rename ``source`` to ``target``; False if ``target`` exists (the commit lost a race)."""
    fs = _fs(spark, source)
    if fs.exists(_path(spark, target)):
        return False
    return bool(fs.rename(_path(spark, source), _path(spark, target)))


def delete(spark: SparkSession, path: str, recursive: bool = True) -> bool:
    return bool(_fs(spark, path).delete(_path(spark, path), recursive))


def uri(spark: SparkSession, path: str) -> str:
    """``path`` qualified and URI-encoded, the form Spark reports in ``_metadata.file_path``."""
    return _path(spark, qualified(spark, path)).toUri().toString()


def decoded_path(column):
    """Column expression decoding a URI-encoded path; a literal '+' stays a '+'."""
    return F.url_decode(F.regexp_replace(column, r"\+", "%2B"))


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a fully qualified URI (``file:/...``, ``hdfs://...``)."""
    fs = _fs(spark, path)
    return fs.makeQualified(_path(spark, path)).toString()
