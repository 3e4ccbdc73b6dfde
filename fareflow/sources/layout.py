"""Writing clean trips clustered by pickup location.

Rows are range-partitioned on (pickup_location_id, source_file, source_row)
and sorted the same way within each partition, so every output file holds a
narrow, contiguous range of pickup locations. Parquet keeps min/max statistics
per row group, so a reader filtering on one location skips every file and row
group whose range excludes it. The trailing keys split a location holding a
large share of all trips over several files instead of one oversized file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.cleaning import conformed, is_clean
from fareflow.session import new_work_dir
from fareflow.sources.tables import read_trip_records

CLUSTER_KEYS = ("pickup_location_id", "source_file", "source_row")
CLUSTERED_COLUMNS = ("pickup_datetime", "pickup_location_id", "dropoff_location_id",
                     "passenger_count", "trip_distance", "fare_amount", "tip_amount",
                     "total_amount", "payment_type")

# Upper bound of rows per output file; larger partitions roll over to new files.
MAX_ROWS_PER_FILE = 5_000_000


def clustered_trips(records: DataFrame, num_files: int | None = None) -> DataFrame:
    """Clean trips, range-partitioned and sorted by pickup location.

    Without ``num_files`` the number of ranges follows adaptive execution, which
    coalesces neighbouring ranges to the advisory partition size; files then
    grow to about that size whatever the data volume.
    """
    trips = records.filter(is_clean()).select("source_file", "source_row",
                                              *conformed(*CLUSTERED_COLUMNS))
    keys = [F.col(k) for k in CLUSTER_KEYS]
    spread = trips.repartitionByRange(num_files, *keys) if num_files \
        else trips.repartitionByRange(*keys)
    return spread.sortWithinPartitions(*keys)


def write_trips_clustered(records: DataFrame, path: str, num_files: int | None = None,
                          max_rows_per_file: int = MAX_ROWS_PER_FILE) -> DataFrame:
    """Write clean trips clustered by pickup location to ``path``; return the written table."""
    clustered_trips(records, num_files).write.mode("errorifexists") \
        .option("maxRecordsPerFile", max_rows_per_file).parquet(path)
    return records.sparkSession.read.parquet(path)


def run_write_trips_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_trips_clustered(read_trip_records(spark, data_dir),
                                 new_work_dir(spark, "trips_by_location"))


WRITE_TRIPS_CLUSTERED_SQL = """
SELECT source_file, source_row, tpep_pickup_datetime AS pickup_datetime,
       CAST(PULocationID AS INTEGER) AS pickup_location_id,
       CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       CAST(passenger_count AS INTEGER) AS passenger_count,
       CAST(trip_distance AS DECIMAL(12,2)) AS trip_distance,
       CAST(fare_amount AS DECIMAL(12,2)) AS fare_amount,
       CAST(tip_amount AS DECIMAL(12,2)) AS tip_amount,
       CAST(total_amount AS DECIMAL(12,2)) AS total_amount,
       CAST(payment_type AS INTEGER) AS payment_type
FROM trip_records
WHERE fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100
  AND passenger_count >= 1 AND passenger_count <= 6
"""
