"""Relational building blocks shown on trips and zones: groups with filters,
conditional counts, distinct counts, semi and anti joins, set operations and
three-valued NULL logic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions import money, timeparts
from fareflow.functions.text import contains_literal, starts_with_literal
from fareflow.operators.zonejoin import bounded_broadcast
from fareflow.plans.trips import CLEAN_TRIPS_SQL, load_trips, load_zones


def fare_tier() -> F.Column:
    """'Cheap' under 10, 'Medium' from 10 to under 30, 'Expensive' from 30."""
    fare = F.col("fare_amount")
    return (F.when(fare < 10, F.lit("Cheap"))
            .when(fare < 30, F.lit("Medium"))
            .otherwise(F.lit("Expensive")))


def fare_tiers(trips: DataFrame) -> DataFrame:
    """Trip counts per fare tier, grouping by the computed tier."""
    return trips.groupBy(fare_tier().alias("fare_category")).agg(
        F.count(F.lit(1)).alias("num_trips"))


def run_fare_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_tiers(load_trips(spark, data_dir))


FARE_TIERS_SQL = CLEAN_TRIPS_SQL + """
SELECT CASE WHEN fare_amount < 10 THEN 'Cheap' WHEN fare_amount < 30 THEN 'Medium'
            ELSE 'Expensive' END AS fare_category, COUNT(*) AS num_trips
FROM trips GROUP BY 1
"""


def payment_type_columns(trips: DataFrame) -> DataFrame:
    """Credit-card and cash trip counts side by side (conditional sums; NULL on no trips)."""
    pt = F.col("payment_type")
    return trips.agg(
        F.sum(F.when(pt == 1, 1).otherwise(0)).cast("bigint").alias("credit_trips"),
        F.sum(F.when(pt == 2, 1).otherwise(0)).cast("bigint").alias("cash_trips"),
    )


def run_payment_type_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_type_columns(load_trips(spark, data_dir))


PAYMENT_TYPE_COLUMNS_SQL = CLEAN_TRIPS_SQL + """
SELECT CAST(SUM(CASE WHEN payment_type = 1 THEN 1 ELSE 0 END) AS BIGINT) AS credit_trips,
       CAST(SUM(CASE WHEN payment_type = 2 THEN 1 ELSE 0 END) AS BIGINT) AS cash_trips
FROM trips
"""


def busy_passenger_counts(trips: DataFrame, more_than: int = 1000) -> DataFrame:
    """Passenger counts with more than ``more_than`` trips (a HAVING filter)."""
    return trips.groupBy("passenger_count").agg(F.count(F.lit(1)).alias("num_trips")) \
        .filter(F.col("num_trips") > more_than)


def run_busy_passenger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return busy_passenger_counts(load_trips(spark, data_dir))


BUSY_PASSENGER_COUNTS_SQL = CLEAN_TRIPS_SQL + """
SELECT passenger_count, COUNT(*) AS num_trips FROM trips
GROUP BY passenger_count HAVING COUNT(*) > 1000
"""


def pricey_passenger_counts(trips: DataFrame, fare_above: float = 10,
                            avg_above: float = 30) -> DataFrame:
    """Row filter, group, group filter: passenger counts whose mean fare over
    fares above ``fare_above`` exceeds ``avg_above`` (compared exactly)."""
    kept = trips.filter(F.col("fare_amount") > F.lit(fare_above))
    grouped = kept.groupBy("passenger_count").agg(
        F.sum("fare_amount").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    return grouped.filter(F.col("_sum") > F.col("_n") * F.lit(avg_above)).select(
        "passenger_count", (F.col("_sum").cast("double") / F.col("_n")).alias("avg_fare"))


def run_pricey_passenger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricey_passenger_counts(load_trips(spark, data_dir))


PRICEY_PASSENGER_COUNTS_SQL = CLEAN_TRIPS_SQL + """
SELECT passenger_count, CAST(SUM(fare_amount) AS DOUBLE) / COUNT(*) AS avg_fare
FROM trips WHERE fare_amount > 10
GROUP BY passenger_count HAVING SUM(fare_amount) > COUNT(*) * 30
"""


def distinct_value_counts(trips: DataFrame) -> DataFrame:
    """Exact distinct passenger counts, pickup locations, pickup dates and routes."""
    return trips.agg(
        F.count_distinct("passenger_count").alias("passenger_counts"),
        F.count_distinct("pickup_location_id").alias("pickup_locations"),
        F.count_distinct(timeparts.calendar_date("pickup_datetime")).alias("pickup_dates"),
        F.count_distinct("pickup_location_id", "dropoff_location_id").alias("routes"),
    )


def run_distinct_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_value_counts(load_trips(spark, data_dir))


DISTINCT_VALUE_COUNTS_SQL = CLEAN_TRIPS_SQL + """
SELECT COUNT(DISTINCT passenger_count) AS passenger_counts,
       COUNT(DISTINCT pickup_location_id) AS pickup_locations,
       COUNT(DISTINCT CAST(pickup_datetime AS DATE)) AS pickup_dates,
       COUNT(DISTINCT (pickup_location_id, dropoff_location_id)) FILTER
         (WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL) AS routes
FROM trips
"""


def borough_pickup_trips(trips: DataFrame, zones: DataFrame,
                         borough: str = "Manhattan") -> DataFrame:
    """Trips whose pickup id is among the borough's zone ids (a semi join: never duplicates)."""
    ids = zones.filter(F.col("Borough") == F.lit(borough)).select(F.col("LocationID"))
    return trips.select("source_file", "source_row", "pickup_location_id", "fare_amount") \
        .join(bounded_broadcast(ids), F.col("pickup_location_id") == F.col("LocationID"),
              "left_semi")


def run_borough_pickup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return borough_pickup_trips(load_trips(spark, data_dir), load_zones(spark, data_dir))


BOROUGH_PICKUP_TRIPS_SQL = CLEAN_TRIPS_SQL + """
SELECT source_file, source_row, pickup_location_id, fare_amount FROM trips
WHERE pickup_location_id IN (SELECT LocationID FROM zone_lookup WHERE Borough = 'Manhattan')
"""


def trips_without_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips whose pickup id matches no lookup row (an anti join)."""
    ids = zones.filter(F.col("LocationID").isNotNull()).select("LocationID")
    return trips.select("source_file", "source_row", "pickup_location_id") \
        .join(bounded_broadcast(ids), F.col("pickup_location_id") == F.col("LocationID"),
              "left_anti")


def run_trips_without_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips_without_zone(load_trips(spark, data_dir), load_zones(spark, data_dir))


TRIPS_WITHOUT_ZONE_SQL = CLEAN_TRIPS_SQL + """
SELECT source_file, source_row, pickup_location_id FROM trips t
WHERE NOT EXISTS (SELECT 1 FROM zone_lookup z WHERE z.LocationID = t.pickup_location_id)
"""


def _borough_rows(zones: DataFrame, borough: str) -> DataFrame:
    return zones.filter(F.col("Borough") == F.lit(borough))


def borough_zone_union(zones: DataFrame, borough_a: str = "Manhattan",
                       borough_b: str = "Brooklyn") -> DataFrame:
    """Distinct (id, name) pairs of two boroughs' lookup rows (UNION)."""
    cols = [F.col("LocationID").alias("location_id"), F.col("Zone").alias("zone_name")]
    a = _borough_rows(zones, borough_a).select(*cols)
    b = _borough_rows(zones, borough_b).select(*cols)
    return a.union(b).distinct()


def run_borough_zone_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return borough_zone_union(load_zones(spark, data_dir))


BOROUGH_ZONE_UNION_SQL = """
SELECT LocationID AS location_id, Zone AS zone_name FROM zone_lookup WHERE Borough = 'Manhattan'
UNION
SELECT LocationID AS location_id, Zone AS zone_name FROM zone_lookup WHERE Borough = 'Brooklyn'
"""


def borough_zone_union_all(zones: DataFrame, borough_a: str = "Manhattan",
                           borough_b: str = "Brooklyn") -> DataFrame:
    """Zone ids of two boroughs' lookup rows, every row kept (UNION ALL)."""
    col = F.col("LocationID").alias("location_id")
    return _borough_rows(zones, borough_a).select(col).union(
        _borough_rows(zones, borough_b).select(col))


def run_borough_zone_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return borough_zone_union_all(load_zones(spark, data_dir))


BOROUGH_ZONE_UNION_ALL_SQL = """
SELECT LocationID AS location_id FROM zone_lookup WHERE Borough = 'Manhattan'
UNION ALL
SELECT LocationID AS location_id FROM zone_lookup WHERE Borough = 'Brooklyn'
"""


def tip_null_handling(trips: DataFrame) -> DataFrame:
    """Missing-tip accounting, including the empty result of comparing with NULL."""
    tip = F.col("tip_amount")
    null = F.lit(None).cast("decimal(12,2)")
    return trips.agg(
        (F.count(F.lit(1)) - F.count(tip)).alias("tips_missing"),
        F.count(tip).alias("tips_present"),
        F.count(F.when(tip == null, 1)).alias("equal_null_matches"),
        F.count(F.when(tip != null, 1)).alias("not_equal_null_matches"),
        money.total(F.coalesce(tip, F.lit(0).cast("decimal(12,2)"))).alias("tip_total_zeroed"),
        F.count(F.when(tip == 0, 1)).alias("zero_tip_trips"),
    )


def run_tip_null_handling(spark: SparkSession, data_dir: str) -> DataFrame:
    return tip_null_handling(load_trips(spark, data_dir))


TIP_NULL_HANDLING_SQL = CLEAN_TRIPS_SQL + """
SELECT COUNT(*) - COUNT(tip_amount) AS tips_missing, COUNT(tip_amount) AS tips_present,
       COUNT(CASE WHEN tip_amount = NULL THEN 1 END) AS equal_null_matches,
       COUNT(CASE WHEN tip_amount <> NULL THEN 1 END) AS not_equal_null_matches,
       CAST(SUM(COALESCE(tip_amount, 0)) AS DOUBLE) AS tip_total_zeroed,
       COUNT(CASE WHEN tip_amount = 0 THEN 1 END) AS zero_tip_trips
FROM trips
"""


def zone_name_search(zones: DataFrame, prefix: str = "Upper", text: str = "Park") -> DataFrame:
    """Lookup rows whose name starts with ``prefix`` or contains ``text``, case-sensitively.

    Both are matched literally (no LIKE wildcards), so caller text with '%', '_'
    or a backslash is safe.
    """
    name = F.col("Zone")
    has_prefix = starts_with_literal(name, prefix)
    has_text = contains_literal(name, text)
    return zones.filter(has_prefix | has_text).select(
        F.col("LocationID").alias("location_id"), name.alias("zone_name"),
        has_prefix.alias("has_prefix"), has_text.alias("has_text"))


def run_zone_name_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_name_search(load_zones(spark, data_dir))


ZONE_NAME_SEARCH_SQL = """
SELECT LocationID AS location_id, Zone AS zone_name,
       starts_with(Zone, 'Upper') AS has_prefix, contains(Zone, 'Park') AS has_text
FROM zone_lookup WHERE starts_with(Zone, 'Upper') OR contains(Zone, 'Park')
"""
