"""Table folders with atomic replacement and per-month commits, on any Hadoop file system.

A table lives in a folder of versions, ``<table>/v000001``, ``<table>/v000002``
and so on. Replacing a table writes a new version; readers take the newest
version holding committed data, so the previous table stays readable until its
replacement is complete, and nothing is deleted.

The trips table is further split into one folder per loaded month,
``<version>/<YYYY-MM>.<attempt>``. Each month is written by one Spark job; the
job's ``_SUCCESS`` marker commits it. A stopped load leaves at most one month
without the marker; readers ignore it and a resumed load writes that month
again under a new attempt name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"
VERSION_PREFIX = "v"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as an object of it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark job finished writing ``path``."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS}")


def versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Version folder names of a table, oldest first."""
    return [d for d in child_dirs(spark, table_dir)
            if d.startswith(VERSION_PREFIX) and d[len(VERSION_PREFIX):].isdigit()]


def next_version_dir(spark: SparkSession, table_dir: str) -> str:
    existing = versions(spark, table_dir)
    n = int(existing[-1][len(VERSION_PREFIX):]) + 1 if existing else 1
    return f"{table_dir.rstrip('/')}/{VERSION_PREFIX}{n:06d}"


# ---------------------------------------------------------------------------
# Whole-table versions (the zones table)


def write_new_version(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the table's next version; returns the version folder."""
    path = next_version_dir(df.sparkSession, table_dir)
    df.write.mode("errorifexists").parquet(path)
    return path


def current_version_dir(spark: SparkSession, table_dir: str) -> str | None:
    """The newest committed whole-table version, or None."""
    for name in reversed(versions(spark, table_dir)):
        path = f"{table_dir.rstrip('/')}/{name}"
        if committed(spark, path):
            return path
    return None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    path = current_version_dir(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Month-committed versions (the trips table)


def attempt_folder_name(part: str) -> str:
    """A fresh folder name for one write attempt of ``part`` (a month, a batch)."""
    return f"{part}.{uuid.uuid4().hex[:12]}"


def committed_parts(spark: SparkSession, parent: str) -> dict[str, str]:
    """Committed ``<part>.<attempt>`` folders under ``parent``, part -> folder path.

    Folders without a commit marker (a stopped write) are left out. When a part
    was committed more than once, the folder last in name order is taken; every
    committed attempt of a part holds the same rows.
    """
    parts: dict[str, str] = {}
    for name in child_dirs(spark, parent):
        part = name.split(".", 1)[0]
        path = f"{parent.rstrip('/')}/{name}"
        if committed(spark, path):
            parts[part] = path
    return dict(sorted(parts.items()))


def is_part_committed(spark: SparkSession, parent: str, part: str) -> bool:
    """Whether an attempt of ``part`` was committed; looks at that part's folders only."""
    fs, marker = file_system(spark, f"{parent.rstrip('/')}/{part}.*/{SUCCESS}")
    found = fs.globStatus(marker)
    return found is not None and len(found) > 0


def committed_months(spark: SparkSession, version_dir: str) -> dict[str, str]:
    """Committed month folders of a trips table version, month -> folder path."""
    return committed_parts(spark, version_dir)


def current_month_version(spark: SparkSession, table_dir: str) -> str | None:
    """The newest version with at least one committed month, or None."""
    for name in reversed(versions(spark, table_dir)):
        path = f"{table_dir.rstrip('/')}/{name}"
        if committed_months(spark, path):
            return path
    return None


def read_months(spark: SparkSession, version_dir: str, schema=None) -> DataFrame:
    """All committed months of a version as one table (empty with ``schema`` if none)."""
    paths = list(committed_parts(spark, version_dir).values())
    if not paths:
        if schema is None:
            raise FileNotFoundError(f"no committed month under {version_dir}")
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*paths)
