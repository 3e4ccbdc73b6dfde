"""The clean trips relation every analysis starts from.

Clean trips are the raw records that pass the load's cleaning rule, with their
identity (``source_file``, ``source_row``) and the conformed, typed columns.
Repeated deliveries of a record are kept: each occurrence is a trip, as in the
loaded table. Order of trips, where a query needs one, is (source_file,
source_row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareflow.functions.cleaning import conformed, is_clean
from fareflow.sources.tables import read_trip_records, read_zone_lookup

IDENTITY = ("source_file", "source_row")

# Clean trips in DuckDB SQL, the shared first step of the reference SQL of each query.
CLEAN_TRIPS_SQL = """
WITH trips AS (
  SELECT source_file, source_row, VendorID,
         tpep_pickup_datetime, tpep_dropoff_datetime,
         tpep_pickup_datetime AS pickup_datetime,
         tpep_dropoff_datetime AS dropoff_datetime,
         CAST(PULocationID AS INTEGER) AS pickup_location_id,
         CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
         CAST(passenger_count AS INTEGER) AS passenger_count,
         CAST(trip_distance AS DECIMAL(12,2)) AS trip_distance,
         CAST(fare_amount AS DECIMAL(12,2)) AS fare_amount,
         CAST(tip_amount AS DECIMAL(12,2)) AS tip_amount,
         CAST(total_amount AS DECIMAL(12,2)) AS total_amount,
         CAST(payment_type AS INTEGER) AS payment_type
  FROM trip_records
  WHERE fare_amount > 0 AND fare_amount < 500
    AND trip_distance > 0 AND trip_distance < 100
    AND passenger_count >= 1 AND passenger_count <= 6
)
"""


def clean_trips(records: DataFrame) -> DataFrame:
    """Clean trips: identity plus every conformed column."""
    return records.filter(is_clean()).select(*IDENTITY, *conformed())


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips read from the ``trip_records`` table of a data folder."""
    return clean_trips(read_trip_records(spark, data_dir))


def load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup of a data folder, rows as delivered."""
    return read_zone_lookup(spark, data_dir)
