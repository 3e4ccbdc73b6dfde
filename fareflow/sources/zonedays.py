"""A stored summary of trips per day and pickup location that follows each new delivery of a month.

Besides its day, every row says in which month's delivery its trips came. A new delivery
replaces the rows of its month, wherever its pickups fall, and no other trip is read again. Each
day has a folder of its own. Only days that change get a new one, and a manifest puts all of
them in place in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions import money, timeparts
from fareflow.functions.cleaning import conformed, is_clean
from fareflow.schema import TRIP_RECORDS
from fareflow.session import ensure_checkpoint_dir, new_work_dir
from fareflow.sources import monthtable, tablestore
from fareflow.sources.deliveries import DeliverySource, UnusableDelivery, clean_month, delivered_files
from fareflow.sources.ingest import is_damaged
from fareflow.sources.monthtable import Month
from fareflow.sources.quality import file_month
from fareflow.sources.tables import read_trip_records, table_path

SUMMARY_SCHEMA = "trip_date date, file_month string, pickup_location_id int, num_trips bigint, fares decimal(38,2)"


def summarised(trips: DataFrame) -> DataFrame:
    """Trips with their file_month, counted and summed by day, delivery and pickup location."""
    return trips.groupBy(timeparts.calendar_date("pickup_datetime").alias("trip_date"), "file_month", "pickup_location_id").agg(
        F.count("*").alias("num_trips"), F.sum("fare_amount").cast("decimal(38,2)").alias("fares"))


def _stored(spark: SparkSession, summary_dir: str) -> DataFrame:
    return monthtable.read_table(spark, summary_dir, spark.createDataFrame([], SUMMARY_SCHEMA).schema)


def _write_days(summary: DataFrame, summary_dir: str) -> dict[str, Month]:
    """Write each day to a new folder, which no reader sees yet; one entry for each day."""
    ensure_checkpoint_dir(summary.sparkSession)
    summary = summary.checkpoint()
    folder = tablestore.attempt_folder_name("days")
    day = F.col("trip_date").cast("string")
    summary.withColumn("day", day).repartition("day").write.mode("errorifexists").partitionBy("day").parquet(f"{summary_dir}/{folder}")
    return {r.day: Month(f"{folder}/day={r.day}", r.n, 0) for r in summary.groupBy(day.alias("day")).agg(F.count("*").alias("n")).collect()}


def build_zone_days(trips: DataFrame, summary_dir: str) -> None:
    """Summarise all trips, which carry the month of their delivery as file_month, as the whole summary."""
    before = monthtable.current_manifest(trips.sparkSession, summary_dir)
    monthtable.commit(trips.sparkSession, summary_dir, before, _write_days(summarised(trips), summary_dir))


def refresh_zone_days(spark: SparkSession, source: DeliverySource, month: str, summary_dir: str) -> list[str]:
    """Put a new delivery of a month in the place of its old trips; returns the days that changed.

    A day whose counts and fares stay the same is not written again, so a second run writes none. If
    the delivery is missing, damaged or lacks a needed column, UnusableDelivery is raised and the summary stays.
    """
    before = monthtable.current_manifest(spark, summary_dir)
    ensure_checkpoint_dir(spark)
    try:
        new = summarised(clean_month(source(month)).withColumn("file_month", F.lit(month))).checkpoint()
    except Exception as err:
        if is_damaged(err):
            raise UnusableDelivery("damaged file") from err
        raise
    stored = _stored(spark, summary_dir)
    old = stored.where(F.col("file_month") == month)
    changed = sorted(r[0] for r in old.exceptAll(new).unionByName(new.exceptAll(old)).select(F.col("trip_date").cast("string")).distinct().collect())
    if not changed:
        return []
    on_changed = F.col("trip_date").cast("string").isin(changed)
    # Only the folders of these days are read; their trips from other deliveries stay.
    kept = {day: entry for day, entry in before.months.items() if day not in changed}
    folders = [f"{summary_dir}/{entry.folder}" for day, entry in before.months.items() if day in changed]
    rest = spark.read.schema(stored.schema).parquet(*folders).where(F.col("file_month") != month) if folders else stored.limit(0)
    monthtable.commit(spark, summary_dir, before, kept | _write_days(rest.unionByName(new.where(on_changed)), summary_dir))
    return changed


def read_zone_days(spark: SparkSession, summary_dir: str) -> DataFrame:
    """(trip_date, pickup_location_id, num_trips, revenue) of all trips that are loaded now."""
    return _stored(spark, summary_dir).groupBy("trip_date", "pickup_location_id").agg(
        F.sum("num_trips").alias("num_trips"), money.total("fares").alias("revenue"))


def run_refresh_zone_days(spark: SparkSession, data_dir: str, month: str = "2024-02") -> DataFrame:
    """Summarise a data folder's trip records, then bring the summary up to date with a month's new delivery."""
    summary_dir = f"{new_work_dir(spark, 'zone_days')}/summary"
    trips = read_trip_records(spark, data_dir).where(is_clean()).select(file_month().alias("file_month"), *conformed())
    build_zone_days(trips, summary_dir)
    delivery = table_path(data_dir, f"delivery_{month.replace('-', '_')}")
    refresh_zone_days(spark, delivered_files(spark, {month: delivery}), month, summary_dir)
    return read_zone_days(spark, summary_dir)


REFRESH_ZONE_DAYS_SQL = f"""
WITH loaded AS (
  SELECT tpep_pickup_datetime, PULocationID, fare_amount, trip_distance, passenger_count FROM {TRIP_RECORDS}
  WHERE source_file NOT LIKE 'trips_2024-02%'
  UNION ALL SELECT tpep_pickup_datetime, PULocationID, fare_amount, trip_distance, passenger_count FROM delivery_2024_02
)
SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, CAST(PULocationID AS INTEGER) AS pickup_location_id,
       COUNT(*) AS num_trips, CAST(SUM(CAST(fare_amount AS DECIMAL(12,2))) AS DOUBLE) AS revenue
FROM loaded
WHERE fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100 AND passenger_count IN (1, 2, 3, 4, 5, 6)
GROUP BY 1, 2
"""
