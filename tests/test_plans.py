"""Physical plans: filters reach the Parquet scan, columns are pruned, zone joins
broadcast, top-n per zone limits before its shuffle, and no window without a
partition key runs over trip-level rows."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from fareflow.plans import analyses, ordered, reports


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("run", [reports.run_top_revenue_zones, analyses.run_trips_with_route,
                                 analyses.run_borough_flows,
                                 analyses.run_zone_coverage])
def test_zone_joins_broadcast_and_cleaning_reaches_the_scan(spark, sf001, run):
    plan = _plan(run(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "GreaterThan(fare_amount,0.0)" in plan and "LessThan(trip_distance,100.0)" in plan


def test_flagship_reads_only_its_columns(spark, sf001):
    plan = _plan(reports.run_top_revenue_zones(spark, sf001))
    trip_schema = [s for s in re.findall(r"ReadSchema: struct<([^>]*)>", plan) if "fare_amount" in s]
    assert trip_schema and all(len(s.split(",")) <= 4 for s in trip_schema)
    assert "TakeOrderedAndProject" in plan


def test_top_trips_per_zone_limits_before_the_shuffle(spark, sf001):
    plan = _plan(analyses.run_top_trips_per_zone(spark, sf001))
    tree = plan.split("\n\n")[0]
    lines = tree.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange" in line)
    assert any("WindowGroupLimit" in line for line in lines[exchange + 1:])


@pytest.mark.parametrize("run", [ordered.run_fare_row_numbers, ordered.run_neighbor_fares,
                                 ordered.run_moving_avg_fare_trips, ordered.run_running_fare_total,
                                 ordered.run_passenger_fare_numbers])
def test_whole_table_order_never_runs_in_one_task(spark, sf001, run):
    plan = _plan(run(spark, sf001))
    # A single-partition exchange may only feed the window over the small
    # per-partition totals, which is materialized before the query is planned.
    assert "Exchange SinglePartition" not in plan
    assert "SinglePartition" not in plan.split("\n\n")[0]


def test_broadcast_check_respects_each_bound(spark):
    from fareflow.operators.zonejoin import fits_broadcast

    df = spark.range(50)
    assert not fits_broadcast(df, max_rows=10)
    assert fits_broadcast(df, max_rows=100)
    assert fits_broadcast(df)
