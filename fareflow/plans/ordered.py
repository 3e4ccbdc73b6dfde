"""Queries over a whole-table order: row numbers, running totals and row frames.

None of them uses a window without a partition key over trips; see
``operators.ordering`` for how the order is distributed. Repeated deliveries of
a record are collapsed first and expanded back with consecutive positions, so a
record delivered many times cannot pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators.ordering import (
    COPIES,
    block_window,
    collapse_copies,
    cumulative_sum,
    dense_numbers_with_max,
    expand_copies,
    framed,
    neighbour_values,
)
from fareflow.operators.zonejoin import bounded_broadcast
from fareflow.plans.trips import CLEAN_TRIPS_SQL, load_trips


def fare_desc_order() -> list:
    """Fare, highest first, ties in trip order."""
    return [F.col("fare_amount").desc(), F.col("source_file"), F.col("source_row")]


def pickup_order() -> list:
    """Pickup time, ties in trip order."""
    return [F.col("pickup_datetime"), F.col("source_file"), F.col("source_row")]


def _numbered_trips(trips: DataFrame, columns: tuple[str, ...], order, partition_by=(),
                    position_col: str = "_pos") -> DataFrame:
    """Trips (``columns``) with dense 1-based positions in ``order`` within each group."""
    records = collapse_copies(trips.select(*columns))
    numbered, most = dense_numbers_with_max(records, order, partition_by, weight=COPIES)
    return expand_copies(numbered, COPIES, "_start", position_col, max_copies=most).drop("_start")


def fare_row_numbers(trips: DataFrame) -> DataFrame:
    """Number every trip 1..N by fare, highest first, ties in trip order."""
    cols = ("source_file", "source_row", "pickup_datetime", "fare_amount")
    out = _numbered_trips(trips, cols, fare_desc_order(), position_col="fare_rank")
    return out.select(*cols, "fare_rank")


def run_fare_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_row_numbers(load_trips(spark, data_dir))


FARE_ROW_NUMBERS_SQL = CLEAN_TRIPS_SQL + """
SELECT source_file, source_row, pickup_datetime, fare_amount,
       ROW_NUMBER() OVER (ORDER BY fare_amount DESC, source_file, source_row) AS fare_rank
FROM trips
"""


def passenger_fare_numbers(trips: DataFrame) -> DataFrame:
    """Number trips by fare, highest first, within each passenger count."""
    cols = ("source_file", "source_row", "passenger_count", "fare_amount")
    out = _numbered_trips(trips, cols, fare_desc_order(), partition_by=("passenger_count",),
                          position_col="rank_in_group")
    return out.select(*cols, "rank_in_group")


def run_passenger_fare_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return passenger_fare_numbers(load_trips(spark, data_dir))


PASSENGER_FARE_NUMBERS_SQL = CLEAN_TRIPS_SQL + """
SELECT source_file, source_row, passenger_count, fare_amount,
       ROW_NUMBER() OVER (PARTITION BY passenger_count
                          ORDER BY fare_amount DESC, source_file, source_row) AS rank_in_group
FROM trips
"""


def running_fare_total(trips: DataFrame) -> DataFrame:
    """Cumulative fare revenue in pickup-time order; equal pickup times share a total.

    Fares are first summed per pickup time (the RANGE frame's peer groups), the
    running sum runs over those per-time totals, and each trip takes its time's
    value back through an equi-join.
    """
    per_time = trips.groupBy("pickup_datetime").agg(F.sum("fare_amount").alias("_fares"))
    running = cumulative_sum(per_time, ["_fares"], [F.col("pickup_datetime")], prefix="_run")
    totals = running.select("pickup_datetime", F.col("_run_fares").cast("double").alias("running_total"))
    return trips.select("source_file", "source_row", "pickup_datetime", "fare_amount") \
        .join(bounded_broadcast(totals), "pickup_datetime") \
        .select("source_file", "source_row", "pickup_datetime", "fare_amount", "running_total")


def run_running_fare_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_fare_total(load_trips(spark, data_dir))


RUNNING_FARE_TOTAL_SQL = CLEAN_TRIPS_SQL + """
SELECT source_file, source_row, pickup_datetime, fare_amount,
       CAST(SUM(fare_amount) OVER (ORDER BY pickup_datetime) AS DOUBLE) AS running_total
FROM trips
"""


def neighbor_fares(trips: DataFrame) -> DataFrame:
    """Each trip's fare with the previous and next trip's fare in pickup order.

    Copies of a record are adjacent in this order, so the lag and lead are taken
    per record and across range-partition edges (``neighbour_values``); no
    numbering of the trips is needed.
    """
    cols = ("source_file", "source_row", "pickup_datetime", "fare_amount")
    records = collapse_copies(trips.select(*cols))
    out = neighbour_values(records, ["pickup_datetime", "source_file", "source_row"],
                           "fare_amount", prev_col="prev_fare", next_col="next_fare")
    return out.select(*cols, "prev_fare", "next_fare")


def run_neighbor_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbor_fares(load_trips(spark, data_dir))


NEIGHBOR_FARES_SQL = CLEAN_TRIPS_SQL + """
SELECT source_file, source_row, pickup_datetime, fare_amount,
       LAG(fare_amount) OVER w AS prev_fare, LEAD(fare_amount) OVER w AS next_fare
FROM trips WINDOW w AS (ORDER BY pickup_datetime, source_file, source_row)
"""


def moving_avg_fare_trips(trips: DataFrame, rows: int = 7) -> DataFrame:
    """Mean fare of each trip and up to ``rows - 1`` trips before it in pickup order."""
    cols = ("source_file", "source_row", "pickup_datetime", "fare_amount")
    numbered = _numbered_trips(trips, cols, pickup_order())
    blocks = framed(numbered, "_pos", preceding=rows - 1, following=0)
    w = block_window("_pos").rowsBetween(-(rows - 1), 0)
    mean = F.sum("fare_amount").over(w).cast("double") / F.count(F.lit(1)).over(w)
    return blocks.select(*cols, "_halo", mean.alias("moving_avg_7")) \
        .filter(~F.col("_halo")).drop("_halo")


def run_moving_avg_fare_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return moving_avg_fare_trips(load_trips(spark, data_dir))


MOVING_AVG_FARE_TRIPS_SQL = CLEAN_TRIPS_SQL + """
SELECT source_file, source_row, pickup_datetime, fare_amount,
       CAST(SUM(fare_amount) OVER w AS DOUBLE) / COUNT(*) OVER w AS moving_avg_7
FROM trips
WINDOW w AS (ORDER BY pickup_datetime, source_file, source_row
             ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""
