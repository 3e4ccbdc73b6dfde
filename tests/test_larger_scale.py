"""The distributed recipes against DuckDB on the sf0.1 tables, with small advisory
partitions so that every range partitioning splits into many ranges.

Slower than the rest of the suite; runs when FAREFLOW_LARGER_TESTS is set.
"""

from __future__ import annotations

import os

import pytest
from oracle import assert_matches_sql

from fareflow.plans import analyses, ordered
from fareflow.sources import ingest, quality

pytestmark = pytest.mark.skipif(not os.environ.get("FAREFLOW_LARGER_TESTS"),
                                reason="set FAREFLOW_LARGER_TESTS to run")

CASES = {
    "fare_row_numbers": (ordered.run_fare_row_numbers, ordered.FARE_ROW_NUMBERS_SQL),
    "passenger_fare_numbers": (ordered.run_passenger_fare_numbers,
                               ordered.PASSENGER_FARE_NUMBERS_SQL),
    "running_fare_total": (ordered.run_running_fare_total, ordered.RUNNING_FARE_TOTAL_SQL),
    "neighbor_fares": (ordered.run_neighbor_fares, ordered.NEIGHBOR_FARES_SQL),
    "moving_avg_fare_trips": (ordered.run_moving_avg_fare_trips,
                              ordered.MOVING_AVG_FARE_TRIPS_SQL),
    "build_trip_tables": (ingest.run_build_trip_tables, ingest.BUILD_TRIP_TABLES_SQL),
    "file_load_reconciliation": (quality.run_file_load_reconciliation,
                                 quality.FILE_LOAD_RECONCILIATION_SQL),
    "top_trips_per_zone": (analyses.run_top_trips_per_zone, analyses.TOP_TRIPS_PER_ZONE_SQL),
}


@pytest.fixture()
def small_partitions(spark):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "256k")
    yield
    if before is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, before)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_at_sf01(spark, small_partitions, name):
    sf01 = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    run, sql = CASES[name]
    assert_matches_sql(run(spark, sf01), sf01, sql, False, name)
