"""What trips cost: a fare prediction learned from earlier trips, overcharged trips, and revenue with all subtotals."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.functions import money, timeparts
from fareflow.functions.cleaning import is_clean
from fareflow.operators.zonejoin import with_pickup_zone
from fareflow.plans.trips import CLEAN_TRIPS_SQL, IDENTITY, load_trips, load_zones
from fareflow.sources.tables import read_trip_records

#: Miles from which on a further mile may cost more or less.
BENDS = (0, 2, 5, 10, 15, 20, 30)
#: A location's or route's own fares count as much as the general rule once it has this many trips.
STEADY_TRIPS = 20


def _features() -> dict[str, Column]:
    distance = F.col("trip_distance").cast("double")
    return {f"beyond_{miles}": F.greatest(distance - miles, F.lit(0.0)) for miles in BENDS} | {
        "night": (F.hour("tpep_pickup_datetime").between(0, 5)).cast("double"),
        "weekend": (F.dayofweek("tpep_pickup_datetime").isin(1, 7)).cast("double"),
        "passengers": F.col("passenger_count").cast("double")}


def predict_trip_fares(records: DataFrame, month: str = "2024-06") -> DataFrame:
    """Each clean trip picked up in a month with its fare and the fare expected from earlier trips.

    A linear rule on distance, time and passengers comes first. What it leaves unexplained is
    added as the mean of each pickup location, each dropoff location and each route, drawn towards
    0 where there are few trips. Only trips picked up before the month shape the
    prediction; it needs at least one. Unknown locations follow the general rule.
    """
    first = F.to_timestamp_ntz(F.lit(f"{month}-01"), F.lit("yyyy-MM-dd"))
    at = F.col("tpep_pickup_datetime")
    features = _features()
    trips = records.where(is_clean()).select(*IDENTITY, "fare_amount", at, "PULocationID", "DOLocationID", *[c.alias(n) for n, c in features.items()])
    earlier = trips.where(at < first)
    rule = LinearRegression(featuresCol="features", labelCol="fare_amount", solver="normal", regParam=1e-6).fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(earlier))
    expected = F.lit(float(rule.intercept))
    for name, weight in zip(features, rule.coefficients):
        expected = expected + F.col(name) * float(weight)

    steps = [["PULocationID"], ["DOLocationID"], ["PULocationID", "DOLocationID"]]
    past = earlier.groupBy("PULocationID", "DOLocationID").agg(F.count("*").alias("n"), F.sum(F.col("fare_amount") - expected).alias("left"))
    later = trips.where((at >= first) & (at < F.add_months(first.cast("date"), 1).cast("timestamp_ntz"))).withColumn("predicted", expected)
    for number, keys in enumerate(steps):
        own = f"own_{number}"
        means = past.groupBy(*keys).agg((F.sum("left") / (F.sum("n") + STEADY_TRIPS)).alias(own))
        past = past.join(means, keys).withColumn("left", F.col("left") - F.col("n") * F.col(own)).drop(own)
        later = later.join(means, keys, "left").withColumn("predicted", F.col("predicted") + F.coalesce(own, F.lit(0.0))).drop(own)
    return later.select(*IDENTITY, "fare_amount", F.greatest("predicted", F.lit(0.0)).alias("predicted_fare"))


def run_predict_trip_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict_trip_fares(read_trip_records(spark, data_dir))


def exact_quantiles(values: DataFrame, keys: list[str], value: str, shares: dict[str, float]) -> DataFrame:
    """For each group and share the smallest value that at least this share of the group's rows don't exceed.

    Rows are first reduced to the number of each distinct value, so no group is gathered or sorted as a
    whole. This suits amounts in cents, of which a group has few, however many rows.
    """
    group = Window.partitionBy(*keys)
    ranked = values.groupBy(*keys, value).agg(F.count("*").alias("_n")).select(
        *keys, value, F.sum("_n").over(group.orderBy(value)).alias("_upto"), F.sum("_n").over(group).alias("_all"))
    return ranked.groupBy(*keys).agg(*[
        F.min(F.when(F.col("_upto") >= F.ceil(F.lit(str(share)).cast("decimal(6,4)") * F.col("_all")), F.col(value))).alias(name)
        for name, share in shares.items()])


def fare_percentiles_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Exact median, 90th and 99th percentile fare per pickup borough; trips without a zone have borough NULL."""
    fares = with_pickup_zone(trips.select("pickup_location_id", F.col("fare_amount").cast("double").alias("fare")), zones, how="left",
                             columns=("LocationID", "Borough")).withColumnRenamed("pu_Borough", "borough")
    return exact_quantiles(fares, ["borough"], "fare", {"fare_p50": 0.5, "fare_p90": 0.9, "fare_p99": 0.99})


def run_fare_percentiles_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_percentiles_by_borough(load_trips(spark, data_dir), load_zones(spark, data_dir))


FARE_PERCENTILES_BY_BOROUGH_SQL = CLEAN_TRIPS_SQL + """
SELECT Borough AS borough, CAST(QUANTILE_DISC(fare_amount, 0.5) AS DOUBLE) AS fare_p50,
       CAST(QUANTILE_DISC(fare_amount, 0.9) AS DOUBLE) AS fare_p90, CAST(QUANTILE_DISC(fare_amount, 0.99) AS DOUBLE) AS fare_p99
FROM trips LEFT JOIN zone_lookup ON pickup_location_id = LocationID GROUP BY 1
"""


def overcharged_trips(records: DataFrame, factor: float = 2) -> DataFrame:
    """Clean trips whose fare is above factor times the median fare of all trips of as many whole miles.

    The median comes from counts of each distinct fare, of which a mile has few, so no mile's trips are gathered.
    """
    trips = records.where(is_clean()).select(*IDENTITY, F.floor("trip_distance").cast("int").alias("whole_miles"), "fare_amount")
    usual = exact_quantiles(trips, ["whole_miles"], "fare_amount", {"usual_fare": 0.5})
    # One row for each whole mile below the largest distance that the cleaning rule lets through.
    return trips.join(F.broadcast(usual), "whole_miles").where(F.col("fare_amount") > factor * F.col("usual_fare")).select(
        *IDENTITY, "whole_miles", "fare_amount", "usual_fare")


def run_overcharged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return overcharged_trips(read_trip_records(spark, data_dir))


OVERCHARGED_TRIPS_SQL = """
WITH trips AS (
  SELECT source_file, source_row, CAST(FLOOR(trip_distance) AS INTEGER) AS whole_miles, fare_amount FROM trip_records
  WHERE fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100
    AND passenger_count >= 1 AND passenger_count <= 6
), usual AS (SELECT whole_miles, QUANTILE_DISC(fare_amount, 0.5) AS usual_fare FROM trips GROUP BY 1)
SELECT source_file, source_row, whole_miles, fare_amount, usual_fare
FROM trips JOIN usual USING (whole_miles) WHERE fare_amount > 2 * usual_fare
"""


def revenue_subtotals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue by month, borough and payment type, with the subtotals of every choice of these keys.

    all_months, all_boroughs and all_payments tell a subtotal from a key that is NULL itself. Trips
    are summed once by month, location and payment type; boroughs and subtotals are made from these sums.
    """
    sums = trips.groupBy(timeparts.month_start("pickup_datetime").alias("pickup_month"), "pickup_location_id",
                         F.col("payment_type").cast("long").alias("payment_type")).agg(
        F.count("*").alias("n"), F.sum("fare_amount").alias("fares"))
    boroughs = zones.select(F.col("LocationID").alias("pickup_location_id"), F.col("Borough").alias("borough"))
    keys = {"pickup_month": "all_months", "borough": "all_boroughs", "payment_type": "all_payments"}
    return (sums.join(boroughs, "pickup_location_id", "left").cube(*keys)
            .agg(*[(F.grouping(key) == 1).alias(mark) for key, mark in keys.items()],
                 F.sum("n").alias("num_trips"), money.total("fares").alias("revenue")))


def run_revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_subtotals(load_trips(spark, data_dir), load_zones(spark, data_dir))


REVENUE_SUBTOTALS_SQL = CLEAN_TRIPS_SQL + """
, pairs AS (
  SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, Borough AS borough,
         CAST(payment_type AS BIGINT) AS payment_type, fare_amount
  FROM trips LEFT JOIN zone_lookup ON pickup_location_id = LocationID
)
SELECT pickup_month, borough, payment_type, GROUPING(pickup_month) = 1 AS all_months, GROUPING(borough) = 1 AS all_boroughs,
       GROUPING(payment_type) = 1 AS all_payments, COUNT(*) AS num_trips, CAST(SUM(fare_amount) AS DOUBLE) AS revenue
FROM pairs GROUP BY CUBE (pickup_month, borough, payment_type)
"""
