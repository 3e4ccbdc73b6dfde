"""Streaming rollups of arriving trip records.

* Daily revenue: trips and fare revenue per pickup date, kept up to date as
  files arrive. No watermark: a record for an old date still counts when it
  arrives. The running totals live in Spark's checkpointed state store (one
  row per date); each micro-batch's complete result is written as a committed
  snapshot named by its batch id, so a replayed batch after a restart
  rewrites the same snapshot and nothing is counted twice.
* Hourly pickups per zone: records arrive month by month. When a month begins to
  arrive, hours that ended a lateness allowance before it are final, and records
  later than that are dropped by design. Files set the time, pickups do not, so a
  stray pickup in the future makes no other record late. Each micro-batch adds its own
  counts under its batch id, so nothing is held in memory between batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareflow.functions import timeparts
from fareflow.plans.trips import CLEAN_TRIPS_SQL, clean_trips
from fareflow.session import new_work_dir
from fareflow.sources import tablestore
from fareflow.sources.quality import file_month
from fareflow.streaming.ingest import TRIP_FILES, trip_record_stream

DAILY_SCHEMA = "trip_date date, num_trips bigint, revenue double"
HOURLY_SCHEMA = "file_month string, pickup_hour timestamp_ntz, pickup_location_id int, num_trips bigint"
ALLOWANCE_HOURS = 24


def daily_revenue_totals(trips: DataFrame) -> DataFrame:
    """Trips and exact fare revenue per pickup date (a streaming or batch aggregation)."""
    return trips.groupBy(timeparts.calendar_date("pickup_datetime").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("num_trips"),
        F.sum("fare_amount").cast("double").alias("revenue"),
    )


def _batch_writer(results_dir: str, result: Callable[[DataFrame], DataFrame] = lambda batch: batch):
    """Write a micro-batch's result once, under its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        name = f"b{batch_id:012d}"
        spark = batch.sparkSession
        if tablestore.is_part_committed(spark, results_dir, name):
            return
        result(batch).write.mode("errorifexists").parquet(
            f"{results_dir}/{tablestore.attempt_folder_name(name)}")
    return write


def latest_daily_revenue(spark: SparkSession, results_dir: str) -> DataFrame:
    """The newest committed daily revenue snapshot (empty before the first batch)."""
    snapshots = tablestore.committed_parts(spark, results_dir)
    if not snapshots:
        return spark.createDataFrame([], DAILY_SCHEMA)
    return spark.read.schema(DAILY_SCHEMA).parquet(snapshots[max(snapshots)])


def start_daily_revenue(spark: SparkSession, source_dir: str, results_dir: str, checkpoint: str,
                        pattern: str = TRIP_FILES, once: bool = True) -> StreamingQuery:
    """Start keeping the daily revenue table in ``results_dir`` up to date."""
    totals = daily_revenue_totals(clean_trips(trip_record_stream(spark, source_dir, pattern)))
    writer = totals.writeStream.outputMode("complete").foreachBatch(_batch_writer(results_dir)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def run_stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips and fare revenue kept by a stream over the data folder's trip record files."""
    work = new_work_dir(spark, "stream_daily")
    query = start_daily_revenue(spark, data_dir, f"{work}/daily", f"{work}/checkpoint")
    query.awaitTermination()
    return latest_daily_revenue(spark, f"{work}/daily")


STREAM_DAILY_REVENUE_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, COUNT(*) AS num_trips,
       CAST(SUM(CAST(fare_amount AS DECIMAL(12,2))) AS DOUBLE) AS revenue
FROM trip_records
WHERE fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100
  AND passenger_count >= 1 AND passenger_count <= 6
GROUP BY 1
"""


def _month_opens(file_month: Column, allowance_hours: int) -> Column:
    """The instant up to which hours are closed once a month begins to arrive; NULL without a month."""
    first = F.concat(file_month, F.lit("-01")).try_cast("date")
    return timeparts.shift_hours(timeparts.as_timestamp_ntz(first), -allowance_hours)


def on_time(trips: DataFrame, allowance_hours: int = ALLOWANCE_HOURS) -> DataFrame:
    """Trips whose hour was still open when their file's month began to arrive."""
    return trips.filter(F.coalesce(F.col("pickup_datetime") >= _month_opens(file_month(), allowance_hours), F.lit(True)))


def hourly_pickups(trips: DataFrame) -> DataFrame:
    """Pickups per file month, wall-clock hour and pickup location."""
    return trips.groupBy(file_month().alias("file_month"), timeparts.trunc_hour("pickup_datetime").alias("pickup_hour"),
                         "pickup_location_id").agg(F.count(F.lit(1)).alias("num_trips"))


def start_hourly_pickups(spark: SparkSession, source_dir: str, results_dir: str, checkpoint: str,
                         allowance_hours: int = ALLOWANCE_HOURS, pattern: str = TRIP_FILES,
                         once: bool = True) -> StreamingQuery:
    """Start adding each batch's hourly pickup counts to ``results_dir``."""
    trips = on_time(clean_trips(trip_record_stream(spark, source_dir, pattern)), allowance_hours)
    writer = trips.writeStream.foreachBatch(_batch_writer(results_dir, hourly_pickups)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def counted_hours(spark: SparkSession, results_dir: str, closed_only: bool = False,
                  allowance_hours: int = ALLOWANCE_HOURS) -> DataFrame:
    """Pickups per hour and location so far; with ``closed_only`` the final counts alone."""
    batches = tablestore.committed_parts(spark, results_dir)
    counts = spark.read.schema(HOURLY_SCHEMA).parquet(*batches.values()) if batches \
        else spark.createDataFrame([], HOURLY_SCHEMA)
    hours = counts.groupBy("pickup_hour", "pickup_location_id").agg(F.sum("num_trips").alias("num_trips"))
    if not closed_only:
        return hours
    newest = counts.agg(F.max("file_month")).first()[0]
    closed = _month_opens(F.lit(newest).cast("string"), allowance_hours)
    return hours.filter(timeparts.shift_hours("pickup_hour", 1) <= closed)


def run_stream_hourly_pickups_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pickups per zone from a stream of the data folder's trip record files, without
    trips that came more than 24 hours after their hour could still be counted."""
    work = new_work_dir(spark, "stream_hourly")
    query = start_hourly_pickups(spark, data_dir, f"{work}/hourly", f"{work}/checkpoint")
    query.awaitTermination()
    return counted_hours(spark, f"{work}/hourly")


STREAM_HOURLY_PICKUPS_SQL = CLEAN_TRIPS_SQL + """
SELECT date_trunc('hour', pickup_datetime) AS pickup_hour, pickup_location_id, COUNT(*) AS num_trips
FROM trips
WHERE pickup_datetime >= CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})', 0) || '-01' AS TIMESTAMP) - INTERVAL 24 HOUR
GROUP BY 1, 2
"""
