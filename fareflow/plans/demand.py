"""Demand over time: how many taxis were busy at once, and a forecast of pickups.

Trips are reduced to counts per instant or per (location, hour) before any window, so
windows run over tables that are bounded by the calendar and the locations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.functions import timeparts
from fareflow.plans.trips import CLEAN_TRIPS_SQL, load_trips

WEEK_HOURS = 168
# Weeks of past trips that a forecast rests on.
PAST_WEEKS = 8
# The common weekly course counts as much as this many weeks of a location's own hours.
COURSE_WEEKS = 20


def taxis_in_use(trips: DataFrame) -> DataFrame:
    """Per date: most trips under way at once, the first instant of that, and hours driven.

    A trip is under way from its pickup up to, but not at, its dropoff. Trips of any
    length count on every date they touch: what is under way at midnight comes from a
    running sum over days, so no trip is copied for the days it lasts.
    """
    rides = trips.select("pickup_datetime", "dropoff_datetime").where("dropoff_datetime > pickup_datetime")
    changes = (rides.select(F.explode(F.array(
        F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("n")),
        F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("n")))).alias("c"))
        .groupBy("c.at").agg(F.sum("c.n").alias("n"))
        .withColumn("trip_date", timeparts.calendar_date("at")))
    order = Window.orderBy("trip_date")
    closing = F.sum("n").over(order)
    days = changes.groupBy("trip_date").agg(F.sum("n").alias("n")).select(
        "trip_date", (closing - F.col("n")).alias("opening"), closing.alias("closing"),
        F.lead("trip_date").over(order).alias("next_date"))
    # Dates without a pickup or dropoff that trips pass through.
    between = days.where("closing > 0 and next_date > date_add(trip_date, 1)").select(
        F.explode(F.sequence(F.date_add("trip_date", 1), F.date_sub("next_date", 1))).alias("trip_date"),
        F.col("closing").alias("opening"))
    dates = days.select("trip_date", "opening").unionByName(between)
    steps = changes.select("trip_date", "at", "n").unionByName(
        dates.select("trip_date", timeparts.as_timestamp_ntz(F.col("trip_date")).alias("at"), F.col("opening").alias("n")))
    under_way = F.sum("n").over(Window.partitionBy("trip_date").orderBy("at"))
    midnight = timeparts.as_timestamp_ntz(F.date_add("trip_date", 1))
    return (steps.withColumn("under_way", under_way)
            .groupBy("trip_date").agg(
                F.max("under_way").alias("peak_trips"),
                F.min_by("at", F.struct(-F.col("under_way"), "at")).alias("peak_from"),
                (F.sum(F.col("n") * timeparts.seconds_between("at", midnight)).cast("double") / 3600.0).alias("taxi_hours"))
            .where("peak_trips > 0"))


def run_taxis_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    return taxis_in_use(load_trips(spark, data_dir))


TAXIS_IN_USE_SQL = CLEAN_TRIPS_SQL + """
, days AS (
  SELECT pickup_datetime AS p, dropoff_datetime AS d,
         unnest(generate_series(date_trunc('day', pickup_datetime),
                                dropoff_datetime - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day
  FROM trips WHERE dropoff_datetime > pickup_datetime
), parts AS (
  SELECT CAST(day AS DATE) AS trip_date, greatest(p, day) AS a, least(d, day + INTERVAL 1 DAY) AS b FROM days
), net AS (
  SELECT trip_date, moment, SUM(n) AS n FROM (
    SELECT trip_date, a AS moment, 1 AS n FROM parts UNION ALL SELECT trip_date, b, -1 FROM parts)
  GROUP BY 1, 2
), running AS (
  SELECT trip_date, moment, SUM(n) OVER (PARTITION BY trip_date ORDER BY moment) AS under_way FROM net
), busiest AS (
  SELECT * FROM running
  QUALIFY ROW_NUMBER() OVER (PARTITION BY trip_date ORDER BY under_way DESC, moment) = 1
), driven AS (
  SELECT trip_date, CAST(SUM(epoch_us(b) - epoch_us(a)) AS DOUBLE) / 1000000.0 / 3600.0 AS taxi_hours
  FROM parts GROUP BY 1
)
SELECT trip_date, CAST(under_way AS BIGINT) AS peak_trips, moment AS peak_from, taxi_hours
FROM busiest JOIN driven USING (trip_date)
"""


def forecast_zone_demand(trips: DataFrame, start: str = "2024-06-24 00:00:00", past_weeks: int = PAST_WEEKS,
                         course_weeks: float = COURSE_WEEKS) -> DataFrame:
    """Forecast and actual pickups for each location seen before ``start`` and each hour of the week from it.

    A location's mean for the same hour of the past weeks is drawn towards its weekly
    mean spread over the hours as all trips are, which steadies locations with few
    trips. Only trips before ``start`` shape the forecast.
    """
    first = F.lit(start).cast("timestamp_ntz")
    hour = F.datediff("pickup_datetime", first) * 24 + F.hour("pickup_datetime") - F.hour(first)
    timed = trips.select("pickup_location_id", (F.col("pickup_datetime") < first).alias("past"), hour.alias("hour"))
    slots = (timed.groupBy("pickup_location_id", F.when(F.col("hour").between(-WEEK_HOURS * past_weeks, WEEK_HOURS - 1),
                                                        F.pmod("hour", F.lit(WEEK_HOURS))).alias("slot"))
             .agg(F.count(F.when(F.col("past"), 1)).alias("earlier"), F.count(F.when(~F.col("past"), 1)).alias("actual_trips")))
    known = slots.where("earlier > 0").select("pickup_location_id").distinct()
    grid = known.select("pickup_location_id", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))).alias("slot"))
    filled = grid.join(slots, ["pickup_location_id", "slot"], "left").fillna(0, ["earlier", "actual_trips"])
    own, in_slot, in_all = (F.sum("earlier").over(Window.partitionBy(*keys)) for keys in (["pickup_location_id"], ["slot"], []))
    course = F.when(in_all > 0, own / past_weeks * in_slot / in_all).otherwise(0.0)
    return filled.select(
        "pickup_location_id", (first + F.make_dt_interval(F.lit(0), F.col("slot"))).alias("pickup_hour"),
        ((F.col("earlier") + course_weeks * course) / (past_weeks + course_weeks)).alias("forecast_trips"), "actual_trips")


def run_forecast_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_zone_demand(load_trips(spark, data_dir))
