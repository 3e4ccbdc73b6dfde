"""The zones dimension: the zone lookup file conformed to the zones schema, or the
fallback dimension when the lookup is missing, unreadable or lacks a column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.schema import ZONE_FALLBACK, ZONE_LOOKUP, ZONE_LOOKUP_COLUMNS
from fareflow.session import new_work_dir
from fareflow.sources import tablestore
from fareflow.sources.quality import check_zone_keys
from fareflow.sources.tables import table_path

SOURCE_LOOKUP = "lookup"
SOURCE_FALLBACK = "fallback"


def read_lookup_file(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a zone lookup (CSV with a header and inferred types, or Parquet).

    Returns None when the file is missing or unreadable, or lacks one of the
    lookup columns.
    """
    if not tablestore.exists(spark, path):
        return None
    try:
        if path.lower().endswith(".csv"):
            df = spark.read.csv(path, header=True, inferSchema=True)
        else:
            df = spark.read.parquet(path)
        columns = set(df.columns)
    except Exception:
        return None
    if not set(ZONE_LOOKUP_COLUMNS) <= columns:
        return None
    return df


def conform_zones(lookup: DataFrame) -> DataFrame:
    """Lookup rows, all kept as delivered, in the zones schema; text is not trimmed."""
    return lookup.select(
        F.col("LocationID").cast("int").alias("location_id"),
        F.col("Zone").alias("zone_name"),
        F.col("Borough").alias("borough"),
        F.col("service_zone").alias("service_zone"),
    )


def conform_fallback(fallback: DataFrame) -> DataFrame:
    return fallback.select(
        F.col("location_id").cast("int").alias("location_id"),
        "zone_name", "borough", "service_zone")


def zone_dimension(spark: SparkSession, lookup_path: str,
                   fallback: DataFrame) -> tuple[DataFrame, str]:
    """The zones table and which source it came from."""
    lookup = read_lookup_file(spark, lookup_path)
    if lookup is not None:
        return conform_zones(lookup), SOURCE_LOOKUP
    return conform_fallback(fallback), SOURCE_FALLBACK


@dataclass
class ZoneLoad:
    """Outcome of a zone load: the written table, its source and its key problems."""

    zones: DataFrame
    source: str
    key_problems: DataFrame
    path: str


def load_zone_table(spark: SparkSession, lookup_path: str, fallback: DataFrame,
                    zones_dir: str) -> ZoneLoad:
    """Write the zones dimension as the newest version of ``zones_dir``.

    The earlier version stays readable until the new one is committed. NULL and
    repeated ids are reported (not removed): joins keep every lookup row.
    """
    zones, source = zone_dimension(spark, lookup_path, fallback)
    path = tablestore.write_new_version(zones, zones_dir)
    written = spark.read.parquet(path)
    problems = check_zone_keys(written, key="location_id")
    return ZoneLoad(written, source, problems, path)


def run_load_zone_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zones of a data folder into a fresh table folder and return the table."""
    fallback = spark.read.parquet(table_path(data_dir, ZONE_FALLBACK))
    out = new_work_dir(spark, "zones")
    return load_zone_table(spark, table_path(data_dir, ZONE_LOOKUP), fallback, out).zones


LOAD_ZONE_TABLE_SQL = """
SELECT CAST(LocationID AS INTEGER) AS location_id, Zone AS zone_name, Borough AS borough,
       service_zone
FROM zone_lookup
"""
