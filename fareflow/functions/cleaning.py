"""The load's cleaning rule and the conformed trip columns.

A raw record is clean when its fare is in (0, 500), its distance in (0, 100)
and its passenger count in 1..6. A NULL in any of the three fails the rule.
The rule is written on the raw columns so that Catalyst pushes it into the
Parquet scan, before any cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareflow.schema import MONEY_TYPE

# Bounds of the cleaning rule: fare and distance are exclusive, passengers inclusive.
FARE_MIN, FARE_MAX = 0, 500
DISTANCE_MIN, DISTANCE_MAX = 0, 100
PASSENGERS_MIN, PASSENGERS_MAX = 1, 6

# Rule names, in the order the rules are checked.
RULE_FARE = "fare"
RULE_DISTANCE = "distance"
RULE_PASSENGERS = "passengers"


def fare_ok() -> Column:
    fare = F.col("fare_amount")
    return (fare > FARE_MIN) & (fare < FARE_MAX)


def distance_ok() -> Column:
    distance = F.col("trip_distance")
    return (distance > DISTANCE_MIN) & (distance < DISTANCE_MAX)


def passengers_ok() -> Column:
    passengers = F.col("passenger_count")
    return (passengers >= PASSENGERS_MIN) & (passengers <= PASSENGERS_MAX)


def is_clean() -> Column:
    """True for records the load keeps; NULL (never true) when a checked value is NULL."""
    return fare_ok() & distance_ok() & passengers_ok()


def first_broken_rule() -> Column:
    """Name of the first rule a raw record breaks, or NULL when it is clean."""
    return (F.when(~F.coalesce(fare_ok(), F.lit(False)), F.lit(RULE_FARE))
            .when(~F.coalesce(distance_ok(), F.lit(False)), F.lit(RULE_DISTANCE))
            .when(~F.coalesce(passengers_ok(), F.lit(False)), F.lit(RULE_PASSENGERS)))


def money(name: str) -> Column:
    """A raw dollar (or mile) double as an exact two-place decimal."""
    return F.col(name).cast(MONEY_TYPE)


# Conformed trip columns, from the raw record's columns.
CONFORMED = {
    "pickup_datetime": lambda: F.col("tpep_pickup_datetime"),
    "dropoff_datetime": lambda: F.col("tpep_dropoff_datetime"),
    "pickup_location_id": lambda: F.col("PULocationID").cast("int"),
    "dropoff_location_id": lambda: F.col("DOLocationID").cast("int"),
    "passenger_count": lambda: F.col("passenger_count").cast("int"),
    "trip_distance": lambda: money("trip_distance"),
    "fare_amount": lambda: money("fare_amount"),
    "tip_amount": lambda: money("tip_amount"),
    "total_amount": lambda: money("total_amount"),
    "payment_type": lambda: F.col("payment_type").cast("int"),
}

TRIP_COLUMNS = tuple(CONFORMED)


def conformed(*names: str) -> list[Column]:
    """Conformed columns by name (all of them when none are named)."""
    return [CONFORMED[n]().alias(n) for n in (names or TRIP_COLUMNS)]
