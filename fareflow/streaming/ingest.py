"""Continuous trip ingest with Structured Streaming.

New trip record files landing in a folder are read as a file stream, cleaned
and conformed, and appended to the trips table by Spark's file sink. The sink
commits each micro-batch in its ``_spark_metadata`` log and the query's
checkpoint records which files were read, so a stop and restart at any point
neither loses nor repeats a file: readers of the table see committed batches
only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fareflow.plans.trips import clean_trips
from fareflow.session import new_work_dir

TRIP_FILES = "trip_records*.parquet"


def trip_record_stream(spark: SparkSession, source_dir: str, pattern: str = TRIP_FILES,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw trip records as a stream of what arrives in ``source_dir`` under a name matching ``pattern``.

    That may be single Parquet files or, as Spark writes them, folders of part files. A file
    stream needs its schema up front; it is taken from the files already present
    (``spark.read`` reads Parquet footers only).
    """
    files = f"{source_dir.rstrip('/')}/{pattern}"
    reader = spark.readStream.schema(spark.read.parquet(files).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(files)


def start_trip_ingest(spark: SparkSession, source_dir: str, trips_path: str, checkpoint: str,
                      pattern: str = TRIP_FILES, once: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start appending clean trips from arriving files to ``trips_path``.

    With ``once`` the query processes what is available and stops (a scheduled
    run); otherwise it keeps watching the folder.
    """
    trips = clean_trips(trip_record_stream(spark, source_dir, pattern, max_files_per_trigger))
    writer = trips.writeStream.format("parquet").outputMode("append") \
        .option("path", trips_path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def run_stream_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the data folder's trip record files into a fresh trips table and return it."""
    work = new_work_dir(spark, "stream_ingest")
    query = start_trip_ingest(spark, data_dir, f"{work}/trips", f"{work}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{work}/trips")


STREAM_TRIP_INGEST_SQL = """
SELECT source_file, source_row, tpep_pickup_datetime AS pickup_datetime,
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
WHERE fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100
  AND passenger_count >= 1 AND passenger_count <= 6
"""
