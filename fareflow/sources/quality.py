"""Data checks on the raw inputs: rejected, late and repeated records, a per-file
reconciliation of the load, and primary-key checks of the zone lookup.

All are aggregations or filters over the raw tables. Per-record checks run as
one scan; per-file and per-record counts aggregate partially on each map
partition first, so a hot file or a record delivered many times shrinks before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.cleaning import first_broken_rule, is_clean
from fareflow.functions.timeparts import month_index, seconds_between
from fareflow.plans.trips import clean_trips
from fareflow.session import new_work_dir
from fareflow.sources.tables import read_trip_records, read_zone_lookup

# The YYYY-MM month named in a monthly source file name, e.g. trips_2024-01_000.parquet.
FILE_MONTH_PATTERN = r"(\d{4})-(\d{2})"


def file_month(source_file: str | Column = "source_file") -> Column:
    """The 'YYYY-MM' named by a source file, or NULL when the name carries none."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    found = F.regexp_extract(c, FILE_MONTH_PATTERN, 0)
    return F.when(found != "", found)


def file_month_index(source_file: str | Column = "source_file") -> Column:
    """year * 12 + month of the month named by a source file."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    year = F.regexp_extract(c, FILE_MONTH_PATTERN, 1)
    month = F.regexp_extract(c, FILE_MONTH_PATTERN, 2)
    return F.when(year != "", year.cast("int") * 12 + month.cast("int"))


# ---------------------------------------------------------------------------


def rejected_trips(records: DataFrame) -> DataFrame:
    """Raw records the cleaning rule drops, with the first rule each breaks."""
    reason = first_broken_rule()
    return records.select("source_file", "source_row", reason.alias("reason")) \
        .filter(F.col("reason").isNotNull())


def write_rejected_trips(records: DataFrame, path: str) -> DataFrame:
    """Write the rejected records with their reason to ``path`` and return the written table."""
    rejected_trips(records).write.mode("errorifexists").parquet(path)
    return records.sparkSession.read.parquet(path)


def run_quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table into a fresh folder of the shared work area and read it back."""
    path = new_work_dir(spark, "quarantine")
    return write_rejected_trips(read_trip_records(spark, data_dir), path)


QUARANTINE_REJECTED_TRIPS_SQL = """
SELECT source_file, source_row,
       CASE WHEN fare_amount IS NULL OR NOT (fare_amount > 0 AND fare_amount < 500) THEN 'fare'
            WHEN trip_distance IS NULL OR NOT (trip_distance > 0 AND trip_distance < 100)
              THEN 'distance'
            ELSE 'passengers' END AS reason
FROM trip_records
WHERE NOT COALESCE(fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0
                   AND trip_distance < 100 AND passenger_count >= 1 AND passenger_count <= 6,
                   FALSE)
"""


def late_trip_records(records: DataFrame) -> DataFrame:
    """Records whose pickup falls outside the month their source file names.

    The test is made on month indexes (year * 12 + month) of the wall-clock
    pickup, so no timestamp is built and the session zone plays no part.
    """
    pickup = F.col("tpep_pickup_datetime")
    months_off = (month_index(pickup) - file_month_index()).cast("int")
    return records.select(
        "source_file", "source_row", file_month().alias("file_month"),
        "tpep_pickup_datetime", months_off.alias("months_off"),
    ).filter(F.col("months_off") != 0)


def run_late_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_trip_records(read_trip_records(spark, data_dir))


LATE_TRIP_RECORDS_SQL = """
WITH r AS (
  SELECT source_file, source_row, regexp_extract(source_file, '(\\d{4})-(\\d{2})', 0) AS file_month,
         tpep_pickup_datetime,
         CAST(year(tpep_pickup_datetime) * 12 + month(tpep_pickup_datetime)
              - (CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})', 1) AS INTEGER) * 12
                 + CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})', 2) AS INTEGER))
              AS INTEGER) AS months_off
  FROM trip_records
)
SELECT * FROM r WHERE months_off <> 0
"""


def repeated_trip_records(records: DataFrame) -> DataFrame:
    """Records delivered more than once, with their number of copies."""
    return records.groupBy("source_file", "source_row").agg(F.count(F.lit(1)).alias("copies")) \
        .filter(F.col("copies") > 1)


def run_repeated_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_trip_records(read_trip_records(spark, data_dir))


REPEATED_TRIP_RECORDS_SQL = """
SELECT source_file, source_row, COUNT(*) AS copies FROM trip_records
GROUP BY source_file, source_row HAVING COUNT(*) > 1
"""


def file_load_reconciliation(records: DataFrame) -> DataFrame:
    """Per source file: rows read, clean, rejected, repeated and late.

    Counts are first taken per record (source_file, source_row), then per file:
    two partial aggregations, each combining map-side before its shuffle.
    """
    late = (month_index("tpep_pickup_datetime") != file_month_index())
    per_record = records.groupBy("source_file", "source_row").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(is_clean(), 1)).alias("clean"),
        F.count(F.when(late, 1)).alias("late"),
    )
    per_file = per_record.groupBy("source_file").agg(
        F.sum("n").alias("rows_read"),
        F.sum("clean").alias("clean_rows"),
        F.sum(F.col("n") - 1).alias("repeated_rows"),
        F.sum("late").alias("late_rows"),
    )
    return per_file.select(
        "source_file", "rows_read", "clean_rows",
        (F.col("rows_read") - F.col("clean_rows")).alias("rejected_rows"),
        "repeated_rows", "late_rows",
    )


def run_file_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_load_reconciliation(read_trip_records(spark, data_dir))


FILE_LOAD_RECONCILIATION_SQL = """
SELECT source_file, COUNT(*) AS rows_read,
       COUNT(CASE WHEN fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0
                   AND trip_distance < 100 AND passenger_count >= 1 AND passenger_count <= 6
                  THEN 1 END) AS clean_rows,
       COUNT(*) - COUNT(CASE WHEN fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0
                   AND trip_distance < 100 AND passenger_count >= 1 AND passenger_count <= 6
                  THEN 1 END) AS rejected_rows,
       COUNT(*) - COUNT(DISTINCT source_row) AS repeated_rows,
       COUNT(CASE WHEN year(tpep_pickup_datetime) * 12 + month(tpep_pickup_datetime)
                   <> CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})', 1) AS INTEGER) * 12
                      + CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})', 2) AS INTEGER)
                  THEN 1 END) AS late_rows
FROM trip_records GROUP BY source_file
"""


def check_zone_keys(zones: DataFrame, key: str = "LocationID") -> DataFrame:
    """Zone ids breaking the primary-key promise: the NULL id and ids on several rows."""
    counted = zones.groupBy(F.col(key).alias("location_id")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.filter(F.col("location_id").isNull() | (F.col("n_rows") > 1))


def run_check_zone_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_zone_keys(read_zone_lookup(spark, data_dir))


CHECK_ZONE_KEYS_SQL = """
SELECT LocationID AS location_id, COUNT(*) AS n_rows FROM zone_lookup
GROUP BY LocationID HAVING LocationID IS NULL OR COUNT(*) > 1
"""


# Trips faster than this mean speed, in miles per hour, are implausible.
MAX_PLAUSIBLE_MPH = 100.0


def trip_speed_outliers(trips: DataFrame, max_mph: float = MAX_PLAUSIBLE_MPH) -> DataFrame:
    """Clean trips whose duration is zero or negative, or whose mean speed exceeds ``max_mph``.

    Speed is distance over the wall-clock duration; ``reason`` is
    'non_positive_duration' or 'too_fast'. A per-row filter: no shuffle.
    """
    seconds = seconds_between("pickup_datetime", "dropoff_datetime")
    mph = F.when(seconds > 0, F.col("trip_distance").cast("double") * 3600.0 / seconds.cast("double"))
    flagged = trips.select(
        "source_file", "source_row", "pickup_datetime", "dropoff_datetime", "trip_distance",
        (seconds.cast("double") / 60.0).alias("minutes"), mph.alias("mph"),
        F.when(seconds <= 0, F.lit("non_positive_duration"))
        .when(mph > max_mph, F.lit("too_fast")).alias("reason"))
    return flagged.filter(F.col("reason").isNotNull())


def run_trip_speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_speed_outliers(clean_trips(read_trip_records(spark, data_dir)))


TRIP_SPEED_OUTLIERS_SQL = """
WITH t AS (
  SELECT source_file, source_row, tpep_pickup_datetime AS pickup_datetime,
         tpep_dropoff_datetime AS dropoff_datetime,
         CAST(trip_distance AS DECIMAL(12,2)) AS trip_distance,
         (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1000000.0 AS secs
  FROM trip_records
  WHERE fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100
    AND passenger_count >= 1 AND passenger_count <= 6
), s AS (
  SELECT *, secs / 60.0 AS minutes,
         CASE WHEN secs > 0 THEN CAST(trip_distance AS DOUBLE) * 3600.0 / secs END AS mph
  FROM t
)
SELECT source_file, source_row, pickup_datetime, dropoff_datetime, trip_distance, minutes, mph,
       CASE WHEN secs <= 0 THEN 'non_positive_duration' ELSE 'too_fast' END AS reason
FROM s WHERE secs <= 0 OR mph > 100.0
"""
