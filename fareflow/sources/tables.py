"""Reading the raw input tables from a data folder.

A data folder holds one Parquet table per input: ``trip_records``,
``zone_lookup`` and ``zone_fallback``. Reads are lazy; Catalyst prunes columns
and pushes filters into the Parquet scan of whatever query uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareflow.schema import TRIP_RECORDS, ZONE_FALLBACK, ZONE_LOOKUP


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw trip records, all monthly source files in one table."""
    return read_table(spark, data_dir, TRIP_RECORDS)


def read_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup as delivered, with its original header names."""
    return read_table(spark, data_dir, ZONE_LOOKUP)


def read_zone_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The small fallback zone dimension, already in the loaded zones schema."""
    return read_table(spark, data_dir, ZONE_FALLBACK)
