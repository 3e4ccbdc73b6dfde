"""A table kept as one folder for each month, whose current folders a manifest names.

A month is written to a new folder first. A new manifest then names the current folders of
all months, so any number of months changes in one step: readers take the newest complete
manifest and never see a month half written, twice or not at all. Folders that no manifest names
any more stay where they are, for readers that still use them and for an administrator to remove.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareflow.sources import tablestore

MANIFESTS = "_manifests"


class ChangedMeanwhile(RuntimeError):
    """Another job committed a manifest since this one read it; nothing was changed."""


@dataclass(frozen=True)
class Month:
    """Where a month's rows are, how many, and the largest trip id among them."""

    folder: str
    rows: int
    last_id: int


@dataclass(frozen=True)
class Manifest:
    """The months of a table at one time; number 0 is a table that was never written."""

    number: int
    months: dict[str, Month]

    def last_id(self, without: str | None = None) -> int:
        """The largest trip id of all months but one; 0 if there is none."""
        return max((m.last_id for name, m in self.months.items() if name != without), default=0)


def _manifest_path(table_dir: str, number: int) -> str:
    return f"{table_dir.rstrip('/')}/{MANIFESTS}/{number:09d}.json"


def current_manifest(spark: SparkSession, table_dir: str) -> Manifest:
    """The newest manifest."""
    fs, folder = tablestore.file_system(spark, f"{table_dir.rstrip('/')}/{MANIFESTS}")
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    number = max((int(n.removesuffix(".json")) for n in names if n.endswith(".json")), default=0)
    if not number:
        return Manifest(0, {})
    stream = fs.open(tablestore.file_system(spark, _manifest_path(table_dir, number))[1])
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return Manifest(number, {month: Month(**entry) for month, entry in json.loads(text).items()})


def commit(spark: SparkSession, table_dir: str, before: Manifest, months: dict[str, Month]) -> Manifest:
    """Make months the whole content of the table, if its manifest is still the one given.

    The manifest is written under another name and then renamed, so it is there whole or not at all.
    """
    after = Manifest(before.number + 1, dict(sorted(months.items())))
    fs, path = tablestore.file_system(spark, _manifest_path(table_dir, after.number))
    _, draft = tablestore.file_system(spark, f"{table_dir.rstrip('/')}/{MANIFESTS}/{uuid.uuid4().hex}.draft")
    stream = fs.create(draft, False)
    stream.write(bytearray(json.dumps({m: asdict(entry) for m, entry in after.months.items()}), "utf-8"))
    stream.close()
    if fs.exists(path) or not fs.rename(draft, path):
        fs.delete(draft, False)
        raise ChangedMeanwhile(f"{table_dir}: manifest {after.number} exists already")
    return after


def write_month(rows: DataFrame, table_dir: str, month: str) -> str:
    """Write a month's rows to a new folder, which no reader sees before it is committed; returns its name."""
    folder = tablestore.attempt_folder_name(month)
    rows.write.mode("errorifexists").parquet(f"{table_dir.rstrip('/')}/{folder}")
    return folder


def read_table(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """All months that the current manifest names; empty for a table that was never written."""
    folders = [f"{table_dir.rstrip('/')}/{m.folder}" for m in current_manifest(spark, table_dir).months.values()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
