"""The workbook analyses: filters, aggregates, zone joins, subqueries and windows.

Design notes for scale:

* "First n trips" and "top n" queries end in ``orderBy(...).limit(n)``, which
  Spark plans as ``TakeOrderedAndProject``: each partition keeps its own n best
  rows and only those reach the final merge.
* Zone joins are broadcast after a size check (``operators.zonejoin``), so trips
  never shuffle for a join and hot pickup zones cost nothing extra.
* Windows run over aggregated tables (days, zones, weekday-hours), never over
  trip-level rows, except the per-zone top-n, whose ``rank <= n`` filter lets
  Spark cut each zone to n rows per map partition before the shuffle.
* Averages are exact sums over counts; comparisons with a mean are made on the
  exact sum and count (``fare * count > sum``), never on a rounded mean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.functions import money, timeparts
from fareflow.operators.zonejoin import with_dropoff_zone, with_pickup_zone
from fareflow.plans.trips import CLEAN_TRIPS_SQL, load_trips, load_zones
from fareflow.schema import PAYMENT_LABEL_OTHER, PAYMENT_LABELS

TRIP_ORDER = ("source_file", "source_row")


def _first(df: DataFrame, n: int, *order: Column | str) -> DataFrame:
    return df.orderBy(*(order or TRIP_ORDER)).limit(n)


# ---------------------------------------------------------------------------
# Selecting and filtering trips


def first_trips(trips: DataFrame, n: int = 10) -> DataFrame:
    """Pickup time and fare of the first ``n`` trips in trip order."""
    return _first(trips.select("source_file", "source_row", "pickup_datetime", "fare_amount"), n)


def run_first_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_trips(load_trips(spark, data_dir))


FIRST_TRIPS_SQL = CLEAN_TRIPS_SQL + """
SELECT source_file, source_row, pickup_datetime, fare_amount
FROM trips ORDER BY source_file, source_row LIMIT 10
"""


def total_paid(trips: DataFrame, n: int = 20) -> DataFrame:
    """Fare, tip and fare plus tip of the first ``n`` trips; a NULL tip gives a NULL total."""
    return _first(trips.select("source_file", "source_row", "pickup_datetime", "fare_amount",
                               "tip_amount",
                               (F.col("fare_amount") + F.col("tip_amount")).alias("total_paid")), n)


def run_total_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    return total_paid(load_trips(spark, data_dir))


TOTAL_PAID_SQL = CLEAN_TRIPS_SQL + """
SELECT source_file, source_row, pickup_datetime, fare_amount, tip_amount,
       CAST(fare_amount + tip_amount AS DECIMAL(13,2)) AS total_paid
FROM trips ORDER BY source_file, source_row LIMIT 20
"""


def party_high_fares(trips: DataFrame, passengers: int = 2, fare_above: float = 30,
                     n: int = 50) -> DataFrame:
    """First ``n`` trips with exactly ``passengers`` riders and a fare above ``fare_above``."""
    hits = trips.filter((F.col("passenger_count") == passengers) &
                        (F.col("fare_amount") > F.lit(fare_above)))
    return _first(hits.select("source_file", "source_row", "pickup_datetime", "passenger_count",
                              "fare_amount"), n)


def run_party_high_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return party_high_fares(load_trips(spark, data_dir))


PARTY_HIGH_FARES_SQL = CLEAN_TRIPS_SQL + """
SELECT source_file, source_row, pickup_datetime, passenger_count, fare_amount
FROM trips WHERE passenger_count = 2 AND fare_amount > 30
ORDER BY source_file, source_row LIMIT 50
"""


def party_fare_range(trips: DataFrame, passengers: tuple[int, ...] = (1, 2, 3), lo: float = 20,
                     hi: float = 50, n: int = 100) -> DataFrame:
    """All columns of the first ``n`` trips with a listed passenger count and fare in [lo, hi]."""
    hits = trips.filter(F.col("passenger_count").isin(list(passengers)) &
                        F.col("fare_amount").between(F.lit(lo), F.lit(hi)))
    return _first(hits, n)


def run_party_fare_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return party_fare_range(load_trips(spark, data_dir))


PARTY_FARE_RANGE_SQL = CLEAN_TRIPS_SQL + """
SELECT source_file, source_row, pickup_datetime, dropoff_datetime, pickup_location_id,
       dropoff_location_id, passenger_count, trip_distance, fare_amount, tip_amount,
       total_amount, payment_type
FROM trips WHERE passenger_count IN (1, 2, 3) AND fare_amount BETWEEN 20 AND 50
ORDER BY source_file, source_row LIMIT 100
"""


def top_fares(trips: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` highest-fare trips, ties in trip order."""
    cols = trips.select("source_file", "source_row", "pickup_datetime", "passenger_count",
                        "trip_distance", "fare_amount")
    return _first(cols, n, F.col("fare_amount").desc(), "source_file", "source_row")


def run_top_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_fares(load_trips(spark, data_dir))


TOP_FARES_SQL = CLEAN_TRIPS_SQL + """
SELECT source_file, source_row, pickup_datetime, passenger_count, trip_distance, fare_amount
FROM trips ORDER BY fare_amount DESC, source_file, source_row LIMIT 20
"""


# ---------------------------------------------------------------------------
# Aggregates and groups


def fare_statistics(trips: DataFrame) -> DataFrame:
    """Trip count, revenue and mean, minimum and maximum fare."""
    return trips.agg(
        F.count(F.lit(1)).alias("num_trips"),
        money.total("fare_amount").alias("total_revenue"),
        money.mean("fare_amount").alias("avg_fare"),
        F.min("fare_amount").cast("double").alias("min_fare"),
        F.max("fare_amount").cast("double").alias("max_fare"),
    )


def run_fare_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_statistics(load_trips(spark, data_dir))


FARE_STATISTICS_SQL = CLEAN_TRIPS_SQL + """
SELECT COUNT(*) AS num_trips, CAST(SUM(fare_amount) AS DOUBLE) AS total_revenue,
       CAST(SUM(fare_amount) AS DOUBLE) / COUNT(*) AS avg_fare,
       CAST(MIN(fare_amount) AS DOUBLE) AS min_fare, CAST(MAX(fare_amount) AS DOUBLE) AS max_fare
FROM trips
"""


def by_passenger_count(trips: DataFrame) -> DataFrame:
    """Trips, mean fare and mean distance per passenger count, in count order."""
    return trips.groupBy("passenger_count").agg(
        F.count(F.lit(1)).alias("num_trips"),
        money.mean("fare_amount").alias("avg_fare"),
        money.mean("trip_distance").alias("avg_distance"),
    ).orderBy("passenger_count")


def run_by_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return by_passenger_count(load_trips(spark, data_dir))


BY_PASSENGER_COUNT_SQL = CLEAN_TRIPS_SQL + """
SELECT passenger_count, COUNT(*) AS num_trips,
       CAST(SUM(fare_amount) AS DOUBLE) / COUNT(*) AS avg_fare,
       CAST(SUM(trip_distance) AS DOUBLE) / COUNT(*) AS avg_distance
FROM trips GROUP BY passenger_count ORDER BY passenger_count
"""


def payment_label(code_col: str = "payment_type") -> Column:
    """'Credit' for code 1, 'Cash' for 2, 'Other' for any other code or NULL."""
    c = F.col(code_col)
    expr = None
    for code, label in PAYMENT_LABELS.items():
        expr = F.when(c == code, F.lit(label)) if expr is None else expr.when(c == code, F.lit(label))
    return expr.otherwise(F.lit(PAYMENT_LABEL_OTHER))


def payment_analysis(trips: DataFrame) -> DataFrame:
    """Trips, mean fare, mean tip and tip share of fare per payment group."""
    grouped = trips.groupBy(payment_label().alias("payment_label")).agg(
        F.count(F.lit(1)).alias("num_trips"),
        money.mean("fare_amount").alias("avg_fare"),
        money.mean("tip_amount").alias("avg_tip"),
        F.sum("tip_amount").alias("_tips"),
        F.sum("fare_amount").alias("_fares"),
    )
    tip_pct = F.try_divide(F.col("_tips").cast("double") * 100.0, F.col("_fares").cast("double"))
    return grouped.select("payment_label", "num_trips", "avg_fare", "avg_tip",
                          F.when(F.col("_fares") != 0, tip_pct).alias("tip_pct")) \
        .orderBy(F.col("num_trips").desc(), "payment_label")


def run_payment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_analysis(load_trips(spark, data_dir))


PAYMENT_ANALYSIS_SQL = CLEAN_TRIPS_SQL + """
SELECT CASE WHEN payment_type = 1 THEN 'Credit' WHEN payment_type = 2 THEN 'Cash'
            ELSE 'Other' END AS payment_label,
       COUNT(*) AS num_trips,
       CAST(SUM(fare_amount) AS DOUBLE) / COUNT(*) AS avg_fare,
       CAST(SUM(tip_amount) AS DOUBLE) / NULLIF(COUNT(tip_amount), 0) AS avg_tip,
       CAST(SUM(tip_amount) AS DOUBLE) * 100.0 / NULLIF(CAST(SUM(fare_amount) AS DOUBLE), 0)
         AS tip_pct
FROM trips GROUP BY 1 ORDER BY num_trips DESC, payment_label
"""


def high_volume_zones(trips: DataFrame, more_than: int = 5000) -> DataFrame:
    """Pickup location ids with more than ``more_than`` trips, highest revenue first."""
    grouped = trips.groupBy("pickup_location_id").agg(
        F.count(F.lit(1)).alias("num_trips"),
        money.total("fare_amount").alias("total_revenue"),
        money.mean("fare_amount").alias("avg_fare"),
    )
    return grouped.filter(F.col("num_trips") > more_than) \
        .orderBy(F.col("total_revenue").desc(), "pickup_location_id")


def run_high_volume_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return high_volume_zones(load_trips(spark, data_dir))


HIGH_VOLUME_ZONES_SQL = CLEAN_TRIPS_SQL + """
SELECT pickup_location_id, COUNT(*) AS num_trips,
       CAST(SUM(fare_amount) AS DOUBLE) AS total_revenue,
       CAST(SUM(fare_amount) AS DOUBLE) / COUNT(*) AS avg_fare
FROM trips GROUP BY pickup_location_id HAVING COUNT(*) > 5000
ORDER BY total_revenue DESC, pickup_location_id
"""


def distance_category(short: float = 2, long: float = 5) -> Column:
    """'Short' under ``short`` miles, 'Medium' up to ``long`` inclusive, 'Long' beyond."""
    d = F.col("trip_distance")
    return (F.when(d < F.lit(short), F.lit("Short"))
            .when(d <= F.lit(long), F.lit("Medium"))
            .when(d > F.lit(long), F.lit("Long")))


def distance_categories(trips: DataFrame, short: float = 2, long: float = 5) -> DataFrame:
    """Trips and mean fare per distance category, in category text order."""
    return trips.groupBy(distance_category(short, long).alias("category")).agg(
        F.count(F.lit(1)).alias("num_trips"),
        money.mean("fare_amount").alias("avg_fare"),
    ).orderBy("category")


def run_distance_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return distance_categories(load_trips(spark, data_dir))


DISTANCE_CATEGORIES_SQL = CLEAN_TRIPS_SQL + """
SELECT CASE WHEN trip_distance < 2 THEN 'Short' WHEN trip_distance <= 5 THEN 'Medium'
            ELSE 'Long' END AS category,
       COUNT(*) AS num_trips, CAST(SUM(fare_amount) AS DOUBLE) / COUNT(*) AS avg_fare
FROM trips GROUP BY 1 ORDER BY category
"""


# ---------------------------------------------------------------------------
# Zone joins


def trips_with_zone(trips: DataFrame, zones: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` (trip, pickup zone row) pairs in trip order."""
    pairs = with_pickup_zone(trips.select("source_file", "source_row", "pickup_datetime",
                                          "pickup_location_id", "fare_amount"), zones)
    out = pairs.select("source_file", "source_row", "pickup_datetime",
                       F.col("pu_Zone").alias("zone_name"), F.col("pu_Borough").alias("borough"),
                       "fare_amount")
    return _first(out, n, "source_file", "source_row", F.col("zone_name").asc_nulls_last(),
                  F.col("borough").asc_nulls_last())


def run_trips_with_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips_with_zone(load_trips(spark, data_dir), load_zones(spark, data_dir))


TRIPS_WITH_ZONE_SQL = CLEAN_TRIPS_SQL + """
SELECT t.source_file, t.source_row, t.pickup_datetime, z.Zone AS zone_name,
       z.Borough AS borough, t.fare_amount
FROM trips t JOIN zone_lookup z ON t.pickup_location_id = z.LocationID
ORDER BY t.source_file, t.source_row, zone_name ASC NULLS LAST, borough ASC NULLS LAST
LIMIT 50
"""


def _route_pairs(trips: DataFrame, zones: DataFrame, *trip_cols: str) -> DataFrame:
    cols = ("pickup_location_id", "dropoff_location_id") + tuple(
        c for c in trip_cols if c not in ("pickup_location_id", "dropoff_location_id"))
    pu = with_pickup_zone(trips.select(*cols), zones)
    return with_dropoff_zone(pu, zones)


def trips_with_route(trips: DataFrame, zones: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` trips with both pickup and dropoff zone names."""
    pairs = _route_pairs(trips, zones, "source_file", "source_row", "pickup_datetime",
                         "trip_distance", "fare_amount")
    out = pairs.select("source_file", "source_row", "pickup_datetime",
                       F.col("pu_Zone").alias("pickup_zone"), F.col("do_Zone").alias("dropoff_zone"),
                       "trip_distance", "fare_amount")
    return _first(out, n, "source_file", "source_row", F.col("pickup_zone").asc_nulls_last(),
                  F.col("dropoff_zone").asc_nulls_last())


def run_trips_with_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips_with_route(load_trips(spark, data_dir), load_zones(spark, data_dir))


TRIPS_WITH_ROUTE_SQL = CLEAN_TRIPS_SQL + """
SELECT t.source_file, t.source_row, t.pickup_datetime, p.Zone AS pickup_zone,
       q.Zone AS dropoff_zone, t.trip_distance, t.fare_amount
FROM trips t
JOIN zone_lookup p ON t.pickup_location_id = p.LocationID
JOIN zone_lookup q ON t.dropoff_location_id = q.LocationID
ORDER BY t.source_file, t.source_row, pickup_zone ASC NULLS LAST, dropoff_zone ASC NULLS LAST
LIMIT 50
"""


def borough_top_zones(trips: DataFrame, zones: DataFrame, borough: str = "Manhattan",
                      n: int = 10) -> DataFrame:
    """One borough's ``n`` busiest pickup zone names."""
    borough_zones = zones.filter(F.col("Borough") == F.lit(borough))
    pairs = with_pickup_zone(trips.select("pickup_location_id", "fare_amount"), borough_zones)
    grouped = pairs.groupBy(F.col("pu_Zone").alias("zone_name")).agg(
        F.count(F.lit(1)).alias("num_trips"),
        money.mean("fare_amount").alias("avg_fare"),
        money.total("fare_amount").alias("total_revenue"),
    )
    out = grouped.select(F.lit(borough).alias("borough"), "zone_name", "num_trips", "avg_fare",
                         "total_revenue")
    return _first(out, n, F.col("num_trips").desc(), F.col("total_revenue").desc(),
                  F.col("zone_name").asc_nulls_last())


def run_borough_top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return borough_top_zones(load_trips(spark, data_dir), load_zones(spark, data_dir))


BOROUGH_TOP_ZONES_SQL = CLEAN_TRIPS_SQL + """
SELECT 'Manhattan' AS borough, z.Zone AS zone_name, COUNT(*) AS num_trips,
       CAST(SUM(t.fare_amount) AS DOUBLE) / COUNT(*) AS avg_fare,
       CAST(SUM(t.fare_amount) AS DOUBLE) AS total_revenue
FROM trips t JOIN zone_lookup z ON t.pickup_location_id = z.LocationID
WHERE z.Borough = 'Manhattan'
GROUP BY z.Zone
ORDER BY num_trips DESC, total_revenue DESC, zone_name ASC NULLS LAST
LIMIT 10
"""


def borough_flows(trips: DataFrame, zones: DataFrame, n: int = 20) -> DataFrame:
    """Trips and mean fare per (pickup borough, dropoff borough), ``n`` busiest pairs."""
    pairs = _route_pairs(trips, zones, "fare_amount")
    grouped = pairs.groupBy(F.col("pu_Borough").alias("pickup_borough"),
                            F.col("do_Borough").alias("dropoff_borough")).agg(
        F.count(F.lit(1)).alias("num_trips"),
        money.mean("fare_amount").alias("avg_fare"),
    )
    return _first(grouped, n, F.col("num_trips").desc(), F.col("pickup_borough").asc_nulls_last(),
                  F.col("dropoff_borough").asc_nulls_last())


def run_borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return borough_flows(load_trips(spark, data_dir), load_zones(spark, data_dir))


BOROUGH_FLOWS_SQL = CLEAN_TRIPS_SQL + """
SELECT p.Borough AS pickup_borough, q.Borough AS dropoff_borough, COUNT(*) AS num_trips,
       CAST(SUM(t.fare_amount) AS DOUBLE) / COUNT(*) AS avg_fare
FROM trips t
JOIN zone_lookup p ON t.pickup_location_id = p.LocationID
JOIN zone_lookup q ON t.dropoff_location_id = q.LocationID
GROUP BY p.Borough, q.Borough
ORDER BY num_trips DESC, pickup_borough ASC NULLS LAST, dropoff_borough ASC NULLS LAST
LIMIT 20
"""


def zone_coverage(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Joined trips with and without a named pickup zone (left join; NULL name is invalid)."""
    pairs = with_pickup_zone(trips.select("pickup_location_id"), zones, how="left",
                             columns=("LocationID", "Zone"))
    return pairs.agg(
        F.count("pu_Zone").alias("valid_zone_trips"),
        (F.count(F.lit(1)) - F.count("pu_Zone")).alias("invalid_zone_trips"),
    )


def run_zone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_coverage(load_trips(spark, data_dir), load_zones(spark, data_dir))


ZONE_COVERAGE_SQL = CLEAN_TRIPS_SQL + """
SELECT COUNT(z.Zone) AS valid_zone_trips, COUNT(*) - COUNT(z.Zone) AS invalid_zone_trips
FROM trips t LEFT JOIN zone_lookup z ON t.pickup_location_id = z.LocationID
"""


# ---------------------------------------------------------------------------
# Subqueries against the overall mean


def _above_mean(trips: DataFrame, total: Column, count: Column, n: int) -> DataFrame:
    mean_fare = total.cast("double") / count
    hits = trips.filter(F.col("fare_amount") * count > total)
    out = hits.select("source_file", "source_row", "pickup_datetime", "fare_amount",
                      (F.col("fare_amount").cast("double") - mean_fare).alias("above_avg"))
    return _first(out, n)


def above_average_fares(trips: DataFrame, n: int = 100) -> DataFrame:
    """First ``n`` trips with a fare strictly above the mean of all fares, with the excess.

    The mean enters as one scalar subquery holding the exact sum and the count
    (evaluated once, then reused), so the test ``fare > mean`` is made exactly
    as ``fare * count > sum``.
    """
    stats = trips.agg(F.struct(F.sum("fare_amount").alias("s"),
                               F.count(F.lit(1)).alias("c")).alias("stats"))
    mean = stats.select("stats").scalar()
    return _above_mean(trips, mean.getField("s"), mean.getField("c"), n)


def run_above_average_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return above_average_fares(load_trips(spark, data_dir))


ABOVE_AVERAGE_FARES_SQL = CLEAN_TRIPS_SQL + """
, m AS (SELECT SUM(fare_amount) AS s, COUNT(*) AS c FROM trips)
SELECT t.source_file, t.source_row, t.pickup_datetime, t.fare_amount,
       CAST(t.fare_amount AS DOUBLE) - CAST(m.s AS DOUBLE) / m.c AS above_avg
FROM trips t, m
WHERE t.fare_amount * m.c > m.s
ORDER BY t.source_file, t.source_row LIMIT 100
"""


def above_average_fares_cte(trips: DataFrame, n: int = 100) -> DataFrame:
    """The same result as ``above_average_fares``, from a named intermediate.

    The mean is a common table expression (``mean_fare``: exact sum and count)
    that the filter and the projection read through uncorrelated scalar
    subqueries; Spark evaluates it once and joins nothing to the trips.
    """
    statement = f"""
        WITH mean_fare AS (
          SELECT SUM(fare_amount) AS fare_sum, COUNT(*) AS trip_count FROM {{trips}}
        )
        SELECT t.source_file, t.source_row, t.pickup_datetime, t.fare_amount,
               CAST(t.fare_amount AS DOUBLE)
                 - (SELECT CAST(fare_sum AS DOUBLE) / trip_count FROM mean_fare) AS above_avg
        FROM {{trips}} t
        WHERE t.fare_amount * (SELECT trip_count FROM mean_fare) > (SELECT fare_sum FROM mean_fare)
        ORDER BY t.source_file, t.source_row
        LIMIT {int(n)}
    """
    return trips.sparkSession.sql(statement, trips=trips)


def run_above_average_fares_cte(spark: SparkSession, data_dir: str) -> DataFrame:
    return above_average_fares_cte(load_trips(spark, data_dir))


ABOVE_AVERAGE_FARES_CTE_SQL = ABOVE_AVERAGE_FARES_SQL


# ---------------------------------------------------------------------------
# Daily series (one row per date: a calendar-bounded table)


def daily_totals(trips: DataFrame) -> DataFrame:
    """Trips and exact fare revenue (decimal) per pickup date."""
    return trips.groupBy(timeparts.calendar_date("pickup_datetime").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("num_trips"),
        F.sum("fare_amount").alias("revenue_exact"),
    )


def _by_day(days: int = 7):
    return Window.orderBy(F.unix_date("trip_date")).rangeBetween(-(days - 1), 0)


def strong_revenue_days(trips: DataFrame, days: int = 7) -> DataFrame:
    """Days whose revenue beats the mean daily revenue, with ``days``-day moving means.

    Moving means cover the dates with trips among the last ``days`` calendar
    days, and are computed on all days before the filter.
    """
    daily = daily_totals(trips)
    w = _by_day(days)
    everything = Window.partitionBy()
    enriched = daily.select(
        "trip_date", "num_trips", "revenue_exact",
        (F.sum("num_trips").over(w).cast("double") / F.count(F.lit(1)).over(w)).alias("avg_trips_7d"),
        (F.sum("revenue_exact").over(w).cast("double") / F.count(F.lit(1)).over(w))
        .alias("avg_revenue_7d"),
        F.sum("revenue_exact").over(everything).alias("_all_revenue"),
        F.count(F.lit(1)).over(everything).alias("_all_days"),
    )
    strong = enriched.filter(F.col("revenue_exact") * F.col("_all_days") > F.col("_all_revenue"))
    return strong.select("trip_date", "num_trips", F.col("revenue_exact").cast("double").alias("revenue"),
                         "avg_trips_7d", "avg_revenue_7d").orderBy("trip_date")


def run_strong_revenue_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return strong_revenue_days(load_trips(spark, data_dir))


STRONG_REVENUE_DAYS_SQL = CLEAN_TRIPS_SQL + """
, d AS (
  SELECT CAST(pickup_datetime AS DATE) AS trip_date, COUNT(*) AS num_trips,
         SUM(fare_amount) AS rev
  FROM trips GROUP BY 1
), w AS (
  SELECT trip_date, num_trips, rev,
         CAST(SUM(num_trips) OVER r AS DOUBLE) / COUNT(*) OVER r AS avg_trips_7d,
         CAST(SUM(rev) OVER r AS DOUBLE) / COUNT(*) OVER r AS avg_revenue_7d,
         SUM(rev) OVER () AS all_rev, COUNT(*) OVER () AS all_days
  FROM d
  WINDOW r AS (ORDER BY trip_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
)
SELECT trip_date, num_trips, CAST(rev AS DOUBLE) AS revenue, avg_trips_7d, avg_revenue_7d
FROM w WHERE rev * all_days > all_rev ORDER BY trip_date
"""


def cumulative_trips(trips: DataFrame) -> DataFrame:
    """Daily trips with the running total of trips through each day."""
    daily = daily_totals(trips)
    w = Window.orderBy("trip_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("trip_date", "num_trips",
                        F.sum("num_trips").over(w).alias("cumulative_trips")).orderBy("trip_date")


def run_cumulative_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return cumulative_trips(load_trips(spark, data_dir))


CUMULATIVE_TRIPS_SQL = CLEAN_TRIPS_SQL + """
, d AS (SELECT CAST(pickup_datetime AS DATE) AS trip_date, COUNT(*) AS num_trips FROM trips GROUP BY 1)
SELECT trip_date, num_trips,
       CAST(SUM(num_trips) OVER (ORDER BY trip_date) AS BIGINT) AS cumulative_trips
FROM d ORDER BY trip_date
"""


def day_over_day(trips: DataFrame) -> DataFrame:
    """Daily revenue with the previous calendar day's revenue and the change.

    The previous value is taken only when the row before is exactly one day
    earlier, so a day after a gap gets NULL.
    """
    daily = daily_totals(trips)
    w = Window.orderBy("trip_date")
    prev_date = F.lag("trip_date").over(w)
    prev_rev = F.lag("revenue_exact").over(w)
    staged = daily.select("trip_date", "revenue_exact",
                          F.when(prev_date == F.date_sub("trip_date", 1), prev_rev).alias("_prev"))
    change = (F.col("revenue_exact") - F.col("_prev")).cast("double")
    return staged.select(
        "trip_date",
        F.col("revenue_exact").cast("double").alias("revenue"),
        F.col("_prev").cast("double").alias("prev_revenue"),
        change.alias("change"),
        F.when(F.col("_prev") != 0, change * 100.0 / F.col("_prev").cast("double")).alias("pct_change"),
    ).orderBy("trip_date")


def run_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return day_over_day(load_trips(spark, data_dir))


DAY_OVER_DAY_SQL = CLEAN_TRIPS_SQL + """
, d AS (SELECT CAST(pickup_datetime AS DATE) AS trip_date, SUM(fare_amount) AS rev FROM trips GROUP BY 1)
SELECT d.trip_date, CAST(d.rev AS DOUBLE) AS revenue, CAST(p.rev AS DOUBLE) AS prev_revenue,
       CAST(d.rev - p.rev AS DOUBLE) AS change,
       CAST(d.rev - p.rev AS DOUBLE) * 100.0 / NULLIF(CAST(p.rev AS DOUBLE), 0) AS pct_change
FROM d LEFT JOIN d p ON p.trip_date = d.trip_date - INTERVAL 1 DAY
ORDER BY d.trip_date
"""


# ---------------------------------------------------------------------------
# Rankings


def zone_revenue_rank(trips: DataFrame, zones: DataFrame, n: int = 20) -> DataFrame:
    """(zone name, borough) groups ranked by revenue; ties share a rank; ranks up to ``n``."""
    pairs = with_pickup_zone(trips.select("pickup_location_id", "fare_amount"), zones)
    grouped = pairs.groupBy(F.col("pu_Zone").alias("zone_name"),
                            F.col("pu_Borough").alias("borough")).agg(
        F.sum("fare_amount").alias("_revenue"),
        F.count(F.lit(1)).alias("num_trips"),
    )
    ranked = grouped.withColumn(
        "revenue_rank", F.rank().over(Window.orderBy(F.col("_revenue").desc())).cast("int"))
    return ranked.filter(F.col("revenue_rank") <= n).select(
        "revenue_rank", "zone_name", "borough",
        F.col("_revenue").cast("double").alias("total_revenue"), "num_trips",
    ).orderBy("revenue_rank", F.col("zone_name").asc_nulls_last(), F.col("borough").asc_nulls_last())


def run_zone_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_revenue_rank(load_trips(spark, data_dir), load_zones(spark, data_dir))


ZONE_REVENUE_RANK_SQL = CLEAN_TRIPS_SQL + """
, g AS (
  SELECT z.Zone AS zone_name, z.Borough AS borough, SUM(t.fare_amount) AS rev, COUNT(*) AS num_trips
  FROM trips t JOIN zone_lookup z ON t.pickup_location_id = z.LocationID
  GROUP BY z.Zone, z.Borough
), r AS (SELECT *, CAST(RANK() OVER (ORDER BY rev DESC) AS INTEGER) AS revenue_rank FROM g)
SELECT revenue_rank, zone_name, borough, CAST(rev AS DOUBLE) AS total_revenue, num_trips
FROM r WHERE revenue_rank <= 20
ORDER BY revenue_rank, zone_name ASC NULLS LAST, borough ASC NULLS LAST
"""


def top_trips_per_zone(trips: DataFrame, zones: DataFrame, n: int = 3) -> DataFrame:
    """Each pickup location's ``n`` highest-fare trips, named with the location's zone rows.

    ``row_number() <= n`` over a window per location lets Spark keep at most n
    rows per location in each map partition before the shuffle, so even a
    location holding a third of all trips sends only n rows per partition.
    """
    w = Window.partitionBy("pickup_location_id").orderBy(
        F.col("fare_amount").desc(), "source_file", "source_row")
    top = trips.select("pickup_location_id", "source_file", "source_row", "pickup_datetime",
                       "fare_amount") \
        .withColumn("fare_rank", F.row_number().over(w).cast("int")) \
        .filter(F.col("fare_rank") <= n)
    named = with_pickup_zone(top, zones, columns=("LocationID", "Zone"))
    return named.select("pickup_location_id", F.col("pu_Zone").alias("zone_name"), "source_file",
                        "source_row", "pickup_datetime", "fare_amount", "fare_rank")


def run_top_trips_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_trips_per_zone(load_trips(spark, data_dir), load_zones(spark, data_dir))


TOP_TRIPS_PER_ZONE_SQL = CLEAN_TRIPS_SQL + """
, r AS (
  SELECT pickup_location_id, source_file, source_row, pickup_datetime, fare_amount,
         CAST(ROW_NUMBER() OVER (PARTITION BY pickup_location_id
              ORDER BY fare_amount DESC, source_file, source_row) AS INTEGER) AS fare_rank
  FROM trips
)
SELECT r.pickup_location_id, z.Zone AS zone_name, r.source_file, r.source_row,
       r.pickup_datetime, r.fare_amount, r.fare_rank
FROM r JOIN zone_lookup z ON r.pickup_location_id = z.LocationID
WHERE r.fare_rank <= 3
"""


def profitable_routes(trips: DataFrame, zones: DataFrame, min_trips: int = 100,
                      n: int = 10) -> DataFrame:
    """(pickup zone, dropoff zone) routes with at least ``min_trips`` trips, top ``n`` by revenue."""
    pairs = _route_pairs(trips, zones, "fare_amount")
    grouped = pairs.groupBy(F.col("pu_Zone").alias("pickup_zone"),
                            F.col("do_Zone").alias("dropoff_zone")).agg(
        money.total("fare_amount").alias("total_revenue"),
        F.count(F.lit(1)).alias("num_trips"),
        money.mean("fare_amount").alias("avg_fare"),
    )
    return _first(grouped.filter(F.col("num_trips") >= min_trips), n,
                  F.col("total_revenue").desc(), F.col("pickup_zone").asc_nulls_last(),
                  F.col("dropoff_zone").asc_nulls_last())


def run_profitable_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profitable_routes(load_trips(spark, data_dir), load_zones(spark, data_dir))


PROFITABLE_ROUTES_SQL = CLEAN_TRIPS_SQL + """
SELECT p.Zone AS pickup_zone, q.Zone AS dropoff_zone,
       CAST(SUM(t.fare_amount) AS DOUBLE) AS total_revenue, COUNT(*) AS num_trips,
       CAST(SUM(t.fare_amount) AS DOUBLE) / COUNT(*) AS avg_fare
FROM trips t
JOIN zone_lookup p ON t.pickup_location_id = p.LocationID
JOIN zone_lookup q ON t.dropoff_location_id = q.LocationID
GROUP BY p.Zone, q.Zone HAVING COUNT(*) >= 100
ORDER BY total_revenue DESC, pickup_zone ASC NULLS LAST, dropoff_zone ASC NULLS LAST
LIMIT 10
"""


def peak_hours(trips: DataFrame, top: int = 1) -> DataFrame:
    """Each weekday's busiest pickup hour(s); ties share a rank and are all kept."""
    ts = "pickup_datetime"
    grouped = trips.groupBy(
        timeparts.weekday_order(ts).alias("_day_order"),
        timeparts.weekday_name(ts).alias("day_name"),
        F.hour(ts).alias("pickup_hour"),
    ).agg(F.count(F.lit(1)).alias("num_trips"))
    w = Window.partitionBy("_day_order").orderBy(F.col("num_trips").desc())
    ranked = grouped.withColumn("hour_rank", F.rank().over(w).cast("int"))
    return ranked.filter(F.col("hour_rank") <= top).orderBy("_day_order", "pickup_hour") \
        .select("day_name", "pickup_hour", "num_trips", "hour_rank")


def run_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_hours(load_trips(spark, data_dir))


PEAK_HOURS_SQL = CLEAN_TRIPS_SQL + """
, g AS (
  SELECT dayname(pickup_datetime) AS day_name, (isodow(pickup_datetime) - 1) AS day_order,
         CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, COUNT(*) AS num_trips
  FROM trips GROUP BY 1, 2, 3
), r AS (
  SELECT *, CAST(RANK() OVER (PARTITION BY day_name ORDER BY num_trips DESC) AS INTEGER) AS hour_rank
  FROM g
)
SELECT day_name, pickup_hour, num_trips, hour_rank FROM r WHERE hour_rank <= 1
ORDER BY day_order, pickup_hour
"""


def zone_cohorts(trips: DataFrame) -> DataFrame:
    """Weekly cohort retention of pickup locations.

    Trips are first reduced to one row per (location, week); the cohort of a
    location (its first week) and the regrouping both run on that small table.
    """
    per_week = trips.groupBy(
        "pickup_location_id",
        timeparts.week_start("pickup_datetime").alias("week"),
    ).agg(F.count(F.lit(1)).alias("trips"))
    first_week = F.min("week").over(Window.partitionBy("pickup_location_id"))
    with_cohort = per_week.withColumn("cohort_week", first_week)
    return with_cohort.groupBy(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
    ).agg(
        F.count("pickup_location_id").alias("active_zones"),
        F.sum("trips").alias("num_trips"),
    )


def run_zone_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_cohorts(load_trips(spark, data_dir))


ZONE_COHORTS_SQL = CLEAN_TRIPS_SQL + """
, w AS (
  SELECT pickup_location_id, date_trunc('week', pickup_datetime)::DATE AS week, COUNT(*) AS trips
  FROM trips GROUP BY 1, 2
), c AS (SELECT *, MIN(week) OVER (PARTITION BY pickup_location_id) AS cohort_week FROM w)
SELECT cohort_week, CAST(datediff('day', cohort_week, week) / 7 AS INTEGER) AS weeks_since,
       COUNT(DISTINCT pickup_location_id) AS active_zones, CAST(SUM(trips) AS BIGINT) AS num_trips
FROM c GROUP BY 1, 2
"""
