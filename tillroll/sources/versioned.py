"""Versioned Parquet tables: every write is a new, complete version.

A table is a folder of ``v=NNNNNN-<time>-<writer>`` sub-folders.  Each writer
has a folder of its own, so writers at the same time never mix their files; if
they take the same number, the one that started last is the current version.  A
version is visible once Spark's commit has written its ``_SUCCESS`` marker, so
readers never see a half-written table, and older versions stay readable.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def version_paths(spark: SparkSession, table: str) -> list[str]:
    """Paths of the complete versions of ``table``, oldest first."""
    fs, hpath, jvm = _fs(spark, table)
    if not fs.exists(hpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    paths = [f"{table.rstrip('/')}/{name}" for name in sorted(names) if name.startswith(_PREFIX)]
    return [p for p in paths if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]


def version_number(path: str) -> int:
    return int(path.rpartition(_PREFIX)[2].partition("-")[0])


def read_latest(spark: SparkSession, table: str, schema=None) -> DataFrame:
    found = version_paths(spark, table)
    if not found:
        raise FileNotFoundError(f"no committed version of {table}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(found[-1])


def write_version(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as the next version of ``table``, in folders per value of ``partition_by``, and return its path."""
    found = version_paths(df.sparkSession, table)
    number = version_number(found[-1]) + 1 if found else 1
    path = f"{table.rstrip('/')}/{_PREFIX}{number:06d}-{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path, partitionBy=list(partition_by) or None, compression="zstd")
    return path


def write_versions(tables: Mapping[str, DataFrame], partition_by: Mapping[str, Sequence[str]] | None = None) -> list[str]:
    """Write each table, by its folder, as its next version, with some partitioned; return the paths.

    All are submitted at once, so that small ones don't leave executors idle.
    """
    parts = partition_by or {}
    with ThreadPoolExecutor(max(1, len(tables))) as pool:
        return list(pool.map(lambda table: write_version(tables[table], table, parts.get(table, ())), tables))


def point_view(spark: SparkSession, view: str, path: str) -> None:
    """Let the catalog's ``view`` show the table version at ``path``."""
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{path}`")


def shown_path(spark: SparkSession, view: str) -> str | None:
    """Path of the table version that the catalog's ``view`` shows, if there is one."""
    if not spark.catalog.tableExists(view):
        return None
    found = spark.sql(f"DESCRIBE TABLE EXTENDED {view}").filter("col_name = 'View Text'").first()
    path = found["data_type"].partition("parquet.`")[2].rstrip("`") if found else ""
    fs, hpath, _ = _fs(spark, path) if path else (None, None, None)
    return path if path and fs.exists(hpath) else None
