"""Per-row scalar forms: zone name text, fare arithmetic and pickup calendar parts.

All are projections of built-in expressions, so they stay inside whole-stage
code generation and need no shuffle. Calendar parts work on wall-clock
``timestamp_ntz`` values and ignore the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions import text, timeparts
from fareflow.plans.trips import CLEAN_TRIPS_SQL, load_trips, load_zones


def zone_text_forms(zones: DataFrame) -> DataFrame:
    """String forms of each lookup row's zone name.

    Upper and lower case use full Unicode case mapping ('ß' becomes 'SS'); the
    label skips NULL parts while the strict label is NULL when any part is; the
    trim removes ordinary spaces only.
    """
    name = F.col("Zone")
    sep = F.lit(" - ")
    return zones.select(
        F.col("LocationID").alias("location_id"),
        name.alias("zone_name"),
        F.upper(name).alias("upper_name"),
        F.lower(name).alias("lower_name"),
        text.concat_skip_nulls(name, sep, F.col("Borough")).alias("label"),
        text.concat_strict(name, sep, F.col("Borough")).alias("strict_label"),
        text.prefix_chars(name, 3).alias("name_prefix"),
        F.length(name).cast("bigint").alias("name_length"),
        text.trim_spaces(name).alias("trimmed_name"),
    )


def run_zone_text_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_text_forms(load_zones(spark, data_dir))


def fare_math(trips: DataFrame) -> DataFrame:
    """Rounded, ceiling and floor fare, absolute tip, and distance squared and rooted."""
    fare = F.col("fare_amount")
    distance = F.col("trip_distance").cast("double")
    return trips.select(
        "source_file", "source_row", "fare_amount",
        F.round(fare, 1).alias("fare_round_1"),
        F.ceil(fare).cast("bigint").alias("fare_ceil"),
        F.floor(fare).cast("bigint").alias("fare_floor"),
        F.abs(F.col("tip_amount")).alias("abs_tip"),
        F.pow(distance, 2).alias("distance_squared"),
        F.sqrt(distance).alias("distance_sqrt"),
    )


def run_fare_math(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_math(load_trips(spark, data_dir))


FARE_MATH_SQL = CLEAN_TRIPS_SQL + """
SELECT source_file, source_row, fare_amount,
       CAST(ROUND(fare_amount, 1) AS DECIMAL(12,1)) AS fare_round_1,
       CAST(CEIL(fare_amount) AS BIGINT) AS fare_ceil,
       CAST(FLOOR(fare_amount) AS BIGINT) AS fare_floor,
       ABS(tip_amount) AS abs_tip,
       POWER(CAST(trip_distance AS DOUBLE), 2) AS distance_squared,
       SQRT(CAST(trip_distance AS DOUBLE)) AS distance_sqrt
FROM trips
"""


def trip_time_parts(trips: DataFrame) -> DataFrame:
    """Year, month, day, hour, weekday (Sunday 0) and its name, and date of each pickup."""
    ts = "pickup_datetime"
    return trips.select(
        "source_file", "source_row", "pickup_datetime",
        timeparts.year(ts).alias("pickup_year"),
        timeparts.month(ts).alias("pickup_month"),
        timeparts.day(ts).alias("pickup_day"),
        timeparts.hour(ts).alias("pickup_hour"),
        timeparts.weekday_number(ts).alias("pickup_dow"),
        timeparts.calendar_date(ts).alias("pickup_date"),
        timeparts.weekday_name(ts).alias("day_name"),
    )


def run_trip_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_time_parts(load_trips(spark, data_dir))


TRIP_TIME_PARTS_SQL = CLEAN_TRIPS_SQL + """
SELECT source_file, source_row, pickup_datetime,
       CAST(EXTRACT(YEAR FROM pickup_datetime) AS BIGINT) AS pickup_year,
       CAST(EXTRACT(MONTH FROM pickup_datetime) AS BIGINT) AS pickup_month,
       CAST(EXTRACT(DAY FROM pickup_datetime) AS BIGINT) AS pickup_day,
       CAST(EXTRACT(HOUR FROM pickup_datetime) AS BIGINT) AS pickup_hour,
       CAST(EXTRACT(DOW FROM pickup_datetime) AS BIGINT) AS pickup_dow,
       CAST(pickup_datetime AS DATE) AS pickup_date,
       dayname(pickup_datetime) AS day_name
FROM trips
"""


def trip_time_truncations(trips: DataFrame) -> DataFrame:
    """Pickup time truncated to its day, hour, week (Monday) and month, on the wall clock."""
    ts = "pickup_datetime"
    return trips.select(
        "source_file", "source_row", "pickup_datetime",
        timeparts.trunc_day(ts).alias("trunc_day"),
        timeparts.trunc_hour(ts).alias("trunc_hour"),
        timeparts.trunc_week(ts).alias("trunc_week"),
        timeparts.trunc_month(ts).alias("trunc_month"),
    )


def run_trip_time_truncations(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_time_truncations(load_trips(spark, data_dir))


TRIP_TIME_TRUNCATIONS_SQL = CLEAN_TRIPS_SQL + """
SELECT source_file, source_row, pickup_datetime,
       date_trunc('day', pickup_datetime) AS trunc_day,
       date_trunc('hour', pickup_datetime) AS trunc_hour,
       date_trunc('week', pickup_datetime) AS trunc_week,
       date_trunc('month', pickup_datetime) AS trunc_month
FROM trips
"""


def trip_time_shifts(trips: DataFrame) -> DataFrame:
    """Midnights crossed by each trip, and its pickup shifted by +1 day and -2 hours."""
    return trips.select(
        "source_file", "source_row", "pickup_datetime", "dropoff_datetime",
        timeparts.days_crossed("pickup_datetime", "dropoff_datetime").alias("days_crossed"),
        timeparts.shift_days("pickup_datetime", 1).alias("pickup_plus_1d"),
        timeparts.shift_hours("pickup_datetime", -2).alias("pickup_minus_2h"),
    )


def run_trip_time_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_time_shifts(load_trips(spark, data_dir))


TRIP_TIME_SHIFTS_SQL = CLEAN_TRIPS_SQL + """
SELECT source_file, source_row, pickup_datetime, dropoff_datetime,
       CAST(CAST(dropoff_datetime AS DATE) - CAST(pickup_datetime AS DATE) AS INTEGER) AS days_crossed,
       pickup_datetime + INTERVAL 1 DAY AS pickup_plus_1d,
       pickup_datetime - INTERVAL 2 HOUR AS pickup_minus_2h
FROM trips
"""
