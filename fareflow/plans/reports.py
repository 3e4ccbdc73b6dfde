"""Reports printed after a load, and the flagship zone-revenue analysis.

The grouped reports aggregate before anything is ordered, so their trip-sized
work is a scan, a broadcast join to the zone lookup and a partial aggregation;
the shuffle carries one row per group and map partition, however many trips
there are and however skewed the pickup zones. The trip preview is a top-n in
file order (``TakeOrderedAndProject``: n rows per partition reach the merge).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.functions import money, timeparts
from fareflow.operators.zonejoin import with_pickup_zone
from fareflow.plans.trips import CLEAN_TRIPS_SQL, load_trips, load_zones
from fareflow.schema import PAYMENT_METHOD_OTHER, PAYMENT_METHODS


def _zone_revenue_aggs() -> list:
    return [
        F.count(F.lit(1)).alias("num_trips"),
        money.total("fare_amount").alias("total_revenue"),
        money.mean("fare_amount").alias("avg_fare"),
        money.mean("trip_distance").alias("avg_distance"),
    ]


# ---------------------------------------------------------------------------
# Flagship: a borough's top pickup zone names by fare revenue


def top_revenue_zones(trips: DataFrame, zones: DataFrame, borough: str = "Manhattan",
                      n: int = 10) -> DataFrame:
    """A borough's ``n`` pickup zone names with most fare revenue.

    The borough's lookup rows are filtered first (a pushed-down scan filter),
    broadcast after a size check, and joined to trips; zone ids sharing a name
    merge into one group.
    """
    borough_zones = zones.filter(F.col("Borough") == F.lit(borough))
    pairs = with_pickup_zone(trips.select("pickup_location_id", "fare_amount", "trip_distance"),
                             borough_zones, columns=("LocationID", "Zone"))
    grouped = pairs.groupBy(F.col("pu_Zone").alias("zone_name")).agg(*_zone_revenue_aggs())
    return grouped.orderBy(F.col("total_revenue").desc(), F.col("zone_name").asc_nulls_last()).limit(n)


def run_top_revenue_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_revenue_zones(load_trips(spark, data_dir), load_zones(spark, data_dir))


TOP_REVENUE_ZONES_SQL = CLEAN_TRIPS_SQL + """
SELECT z.Zone AS zone_name, COUNT(*) AS num_trips,
       CAST(SUM(t.fare_amount) AS DOUBLE) AS total_revenue,
       CAST(SUM(t.fare_amount) AS DOUBLE) / COUNT(*) AS avg_fare,
       CAST(SUM(t.trip_distance) AS DOUBLE) / COUNT(*) AS avg_distance
FROM trips t JOIN zone_lookup z ON t.pickup_location_id = z.LocationID
WHERE z.Borough = 'Manhattan'
GROUP BY z.Zone
ORDER BY total_revenue DESC, zone_name ASC NULLS LAST
LIMIT 10
"""


def top_revenue_zones_by_borough(trips: DataFrame, zones: DataFrame, n: int = 10) -> DataFrame:
    """The flagship for every borough at once: each borough's top ``n`` zone names.

    The ranking window runs over the aggregated (borough, zone) groups, a table
    bounded by the size of the lookup, never over trips.
    """
    pairs = with_pickup_zone(trips.select("pickup_location_id", "fare_amount", "trip_distance"),
                             zones)
    grouped = pairs.groupBy(F.col("pu_Borough").alias("borough"),
                            F.col("pu_Zone").alias("zone_name")).agg(*_zone_revenue_aggs())
    w = Window.partitionBy("borough").orderBy(F.col("total_revenue").desc(),
                                              F.col("zone_name").asc_nulls_last())
    ranked = grouped.withColumn("zone_rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("zone_rank") <= n).select(
        "borough", "zone_rank", "zone_name", "num_trips", "total_revenue", "avg_fare", "avg_distance")


def run_top_revenue_zones_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_revenue_zones_by_borough(load_trips(spark, data_dir), load_zones(spark, data_dir))


TOP_REVENUE_ZONES_BY_BOROUGH_SQL = CLEAN_TRIPS_SQL + """
, g AS (
  SELECT z.Borough AS borough, z.Zone AS zone_name, COUNT(*) AS num_trips,
         CAST(SUM(t.fare_amount) AS DOUBLE) AS total_revenue,
         CAST(SUM(t.fare_amount) AS DOUBLE) / COUNT(*) AS avg_fare,
         CAST(SUM(t.trip_distance) AS DOUBLE) / COUNT(*) AS avg_distance
  FROM trips t JOIN zone_lookup z ON t.pickup_location_id = z.LocationID
  GROUP BY z.Borough, z.Zone
), r AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY borough
              ORDER BY total_revenue DESC, zone_name ASC NULLS LAST) AS INTEGER) AS zone_rank
  FROM g
)
SELECT borough, zone_rank, zone_name, num_trips, total_revenue, avg_fare, avg_distance
FROM r WHERE zone_rank <= 10
"""


# ---------------------------------------------------------------------------
# Load profile reports


def table_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Row counts of the trips and zones tables, one row each."""
    trip_count = trips.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("trips").alias("table_name"), "row_count")
    zone_count = zones.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("zones").alias("table_name"), "row_count")
    return trip_count.unionByName(zone_count)


def run_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_counts(load_trips(spark, data_dir), load_zones(spark, data_dir))


TABLE_COUNTS_SQL = CLEAN_TRIPS_SQL + """
SELECT 'trips' AS table_name, COUNT(*) AS row_count FROM trips
UNION ALL
SELECT 'zones' AS table_name, COUNT(*) AS row_count FROM zone_lookup
"""


def trip_preview(trips: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` trips in (source_file, source_row) order."""
    return trips.select("source_file", "source_row", "pickup_datetime", "passenger_count",
                        "trip_distance", "fare_amount", "tip_amount", "payment_type") \
        .orderBy("source_file", "source_row").limit(n)


def run_trip_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_preview(load_trips(spark, data_dir))


TRIP_PREVIEW_SQL = CLEAN_TRIPS_SQL + """
SELECT source_file, source_row, pickup_datetime, passenger_count, trip_distance,
       fare_amount, tip_amount, payment_type
FROM trips ORDER BY source_file, source_row LIMIT 5
"""


def date_coverage(trips: DataFrame) -> DataFrame:
    """Earliest and latest pickup, and the number of distinct pickup dates."""
    return trips.agg(
        F.min("pickup_datetime").alias("earliest_trip"),
        F.max("pickup_datetime").alias("latest_trip"),
        F.count_distinct(timeparts.calendar_date("pickup_datetime")).alias("days_of_data"),
    )


def run_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_coverage(load_trips(spark, data_dir))


DATE_COVERAGE_SQL = CLEAN_TRIPS_SQL + """
SELECT MIN(pickup_datetime) AS earliest_trip, MAX(pickup_datetime) AS latest_trip,
       COUNT(DISTINCT CAST(pickup_datetime AS DATE)) AS days_of_data
FROM trips
"""


def trip_summary(trips: DataFrame) -> DataFrame:
    """Trip count and two-place mean fare, revenue, mean distance and mean tip."""
    return trips.agg(
        F.count(F.lit(1)).alias("total_trips"),
        money.rounded_mean_2("fare_amount").alias("avg_fare"),
        F.sum("fare_amount").cast("double").alias("total_revenue"),
        money.rounded_mean_2("trip_distance").alias("avg_distance"),
        money.rounded_mean_2("tip_amount").alias("avg_tip"),
    )


def run_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_summary(load_trips(spark, data_dir))


def _rounded_mean_sql(c: str) -> str:
    cents = f"CAST(SUM({c}) * 100 AS HUGEINT)"
    n = f"COUNT({c})"
    return (f"CASE WHEN {n} > 0 THEN sign({cents}) * ((2 * abs({cents}) + {n}) // (2 * {n})) "
            f"/ 100.0 END")


TRIP_SUMMARY_SQL = CLEAN_TRIPS_SQL + f"""
SELECT COUNT(*) AS total_trips,
       {_rounded_mean_sql('fare_amount')} AS avg_fare,
       CAST(SUM(fare_amount) AS DOUBLE) AS total_revenue,
       {_rounded_mean_sql('trip_distance')} AS avg_distance,
       {_rounded_mean_sql('tip_amount')} AS avg_tip
FROM trips
"""


def top_pickup_zones(trips: DataFrame, zones: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` busiest (zone name, borough) pickup groups."""
    pairs = with_pickup_zone(trips.select("pickup_location_id"), zones)
    grouped = pairs.groupBy(F.col("pu_Zone").alias("zone_name"),
                            F.col("pu_Borough").alias("borough")) \
        .agg(F.count(F.lit(1)).alias("num_pickups"))
    return grouped.orderBy(F.col("num_pickups").desc(), F.col("zone_name").asc_nulls_last(),
                           F.col("borough").asc_nulls_last()).limit(n)


def run_top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_pickup_zones(load_trips(spark, data_dir), load_zones(spark, data_dir))


TOP_PICKUP_ZONES_SQL = CLEAN_TRIPS_SQL + """
SELECT z.Zone AS zone_name, z.Borough AS borough, COUNT(*) AS num_pickups
FROM trips t JOIN zone_lookup z ON t.pickup_location_id = z.LocationID
GROUP BY z.Zone, z.Borough
ORDER BY num_pickups DESC, zone_name ASC NULLS LAST, borough ASC NULLS LAST
LIMIT 5
"""


def payment_method(code_col: str = "payment_type"):
    """Label of a payment code in the load's payment report."""
    c = F.col(code_col)
    expr = None
    for code, label in PAYMENT_METHODS.items():
        expr = F.when(c == code, F.lit(label)) if expr is None else expr.when(c == code, F.lit(label))
    return expr.otherwise(F.lit(PAYMENT_METHOD_OTHER))


def payment_distribution(trips: DataFrame) -> DataFrame:
    """Trips and share of all trips per payment code, with the code's label.

    Groups by code, not label, so several codes may all read 'Unknown'. The share
    uses a window over the handful of aggregated codes, not over trips.
    """
    per_code = trips.groupBy("payment_type").agg(F.count(F.lit(1)).alias("num_trips"))
    total = F.sum("num_trips").over(Window.partitionBy())
    return per_code.select(
        "payment_type",
        payment_method().alias("payment_method"),
        "num_trips",
        money.rounded_percent_2(F.col("num_trips"), total).alias("percentage"),
    ).orderBy(F.col("num_trips").desc(), F.col("payment_type").asc_nulls_last())


def run_payment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_distribution(load_trips(spark, data_dir))


PAYMENT_DISTRIBUTION_SQL = CLEAN_TRIPS_SQL + """
, g AS (SELECT payment_type, COUNT(*) AS num_trips FROM trips GROUP BY payment_type)
SELECT payment_type,
       CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
            WHEN 4 THEN 'Dispute' ELSE 'Unknown' END AS payment_method,
       num_trips,
       ((num_trips * 20000 + SUM(num_trips) OVER ()) // (2 * SUM(num_trips) OVER ())) / 100.0
         AS percentage
FROM g
ORDER BY num_trips DESC, payment_type ASC NULLS LAST
"""


def busiest_zone_names(trips: DataFrame, zones: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` zone names with most pickups, grouping by name alone."""
    pairs = with_pickup_zone(trips.select("pickup_location_id"), zones, columns=("LocationID", "Zone"))
    grouped = pairs.groupBy(F.col("pu_Zone").alias("zone_name")).agg(F.count(F.lit(1)).alias("trips"))
    return grouped.orderBy(F.col("trips").desc(), F.col("zone_name").asc_nulls_last()).limit(n)


def run_busiest_zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return busiest_zone_names(load_trips(spark, data_dir), load_zones(spark, data_dir))


BUSIEST_ZONE_NAMES_SQL = CLEAN_TRIPS_SQL + """
SELECT z.Zone AS zone_name, COUNT(*) AS trips
FROM trips t JOIN zone_lookup z ON t.pickup_location_id = z.LocationID
GROUP BY z.Zone
ORDER BY trips DESC, zone_name ASC NULLS LAST
LIMIT 10
"""

