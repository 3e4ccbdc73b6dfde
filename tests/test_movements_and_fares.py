"""Waits, shared rides, spells, taxis, travel times and fares against SQL or a plain search, on the data folders and at edges."""

from __future__ import annotations

import datetime as dt
import os
import statistics

import pytest
from oracle import assert_matches_sql, duck
from pyspark.sql import functions as F

from fareflow.plans import fares, movements
from fareflow.plans.trips import CLEAN_TRIPS_SQL
from fareflow.sources.tables import read_trip_records

SQL_CASES = {
    "next_pickup_waits": (movements.run_next_pickup_waits, movements.NEXT_PICKUP_WAITS_SQL,
                          "source_file string, source_row bigint, next_pickup timestamp_ntz, wait_minutes double"),
    "shareable_trips": (movements.run_shareable_trips, movements.SHAREABLE_TRIPS_SQL, "source_file string, source_row bigint, num_partners bigint"),
    "zone_busy_spells": (movements.run_zone_busy_spells, movements.ZONE_BUSY_SPELLS_SQL,
                         "pickup_location_id int, spell_start timestamp_ntz, spell_end timestamp_ntz, num_trips bigint, quiet_minutes double"),
    "taxis_needed_per_zone": (movements.run_taxis_needed_per_zone, movements.TAXIS_NEEDED_PER_ZONE_SQL,
                              "trip_date date, location_id int, taxis_needed bigint, taxis_left bigint"),
    "overcharged_trips": (fares.run_overcharged_trips, fares.OVERCHARGED_TRIPS_SQL,
                          "source_file string, source_row bigint, whole_miles int, fare_amount double, usual_fare double"),
    "fare_percentiles_by_borough": (fares.run_fare_percentiles_by_borough, fares.FARE_PERCENTILES_BY_BOROUGH_SQL,
                                    "borough string, fare_p50 double, fare_p90 double, fare_p99 double"),
    "revenue_subtotals": (fares.run_revenue_subtotals, fares.REVENUE_SUBTOTALS_SQL,
                          "pickup_month date, borough string, payment_type bigint, all_months boolean, all_boroughs boolean, "
                          "all_payments boolean, num_trips bigint, revenue double"),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", SQL_CASES)
def test_result_equals_sql(spark, sf001, name, folder):
    run, sql, schema = SQL_CASES[name]
    data_dir = os.path.join(os.path.dirname(sf001), folder)
    out = run(spark, data_dir)
    assert ", ".join(f"{n} {t}" for n, t in out.dtypes) == schema
    assert_matches_sql(out, data_dir, sql, ordered=False, label=f"{name} {folder}")


def _trips(spark, rides):
    """Made-up trips: (pickup location, pickup, dropoff location, dropoff), times as day hour:minute of January 2024."""
    def at(text):
        return dt.datetime.strptime(f"2024-01-{text}", "%Y-%m-%d %H:%M")
    return spark.createDataFrame([("f", i, p, at(a), d, at(b)) for i, (p, a, d, b) in enumerate(rides)],
                                 "source_file string, source_row long, pickup_location_id int, pickup_datetime timestamp_ntz, "
                                 "dropoff_location_id int, dropoff_datetime timestamp_ntz")


def test_the_next_pickup_may_be_at_once_or_weeks_later(spark):
    trips = _trips(spark, [(1, "01 10:00", 2, "01 10:30"), (2, "01 10:30", 3, "01 23:50"), (3, "20 00:00", 2, "20 01:00")])
    found = {r.source_row: r.wait_minutes for r in movements.next_pickup_waits(trips).collect()}
    assert found == {0: 0.0, 1: 18 * 1440 + 10.0, 2: None}


def test_waits_take_time_in_proportion_to_a_busy_day(spark):
    # One zone with a pickup each even second of a day. Were each row's minimum taken anew over the rest
    # of the day, the window would take time with the square of the day's trips.
    at = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("id") * 2)
    trips = spark.range(2000).select(F.lit("f").alias("source_file"), F.col("id").alias("source_row"), F.lit(1).alias("pickup_location_id"), at.alias("pickup_datetime"),
                                     F.lit(1).alias("dropoff_location_id"), (at + F.make_dt_interval(secs=F.lit(3))).alias("dropoff_datetime"))
    waits = movements.next_pickup_waits(trips)
    assert "unboundedfollowing" not in waits._jdf.queryExecution().toString().lower()
    assert {r.source_row: r.wait_minutes for r in waits.collect()} == {i: 1 / 60 if i < 1998 else None for i in range(2000)}


def test_five_minutes_apart_over_midnight_still_share(spark):
    trips = _trips(spark, [(1, "01 23:57", 2, "02 00:10"), (1, "02 00:02", 2, "02 00:20"), (1, "02 00:03", 2, "02 00:20"), (1, "02 00:03", 3, "02 00:20")])
    assert {r.source_row: r.num_partners for r in movements.shareable_trips(trips).collect()} == {0: 1, 1: 2, 2: 1, 3: 0}


def test_shared_trips_move_once_after_copies_are_dropped(spark):
    # Neither a second read of the trips nor a join back to them is needed to count around each pickup.
    plan = movements.shareable_trips(_trips(spark, [(1, "01 10:00", 2, "01 10:30")]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 2 and "Join" not in plan


def test_partners_with_repeats_missing_values_and_parts_of_a_second(spark):
    # Made-up trips on one route around 10:00, in microseconds; row 0 is delivered three times and row 5 also with another time.
    def trip(row, micros, start=1, end=2, file="f"):
        return file, row, start, end, None if micros is None else dt.datetime(2024, 1, 1, 10) + dt.timedelta(microseconds=micros)
    reach = 300_000_000
    rows = [*[trip(0, 0)] * 3, trip(1, reach), trip(2, reach + 1), trip(3, 0), trip(5, -reach), trip(5, -reach - 1), trip(None, 0), trip(4, 0, file=None),
            trip(6, 0, start=None), trip(7, 0, end=None), trip(8, None)]
    trips = spark.createDataFrame(rows, "source_file string, source_row long, pickup_location_id int, dropoff_location_id int, pickup_datetime timestamp_ntz")
    found = sorted((str(r.source_file), str(r.source_row), r.num_partners) for r in movements.shareable_trips(trips).collect())
    assert found == [("None", "4", 5), ("f", "0", 5), ("f", "1", 5), ("f", "2", 1), ("f", "3", 5), ("f", "5", 1), ("f", "5", 5), ("f", "None", 5)]
    assert movements.shareable_trips(trips.limit(0)).collect() == []


def test_spells_last_over_midnights(spark):
    rides = [(1, f"{day} {hour:02d}:{minute}", 2, "31 00:00") for day in ("01", "02", "03") for hour in range(24) for minute in ("00", "30")]
    found = movements.zone_busy_spells(_trips(spark, [*rides, (1, "04 00:01", 2, "31 00:00")])).orderBy("spell_start").collect()
    assert [(r.num_trips, r.spell_start.day, r.spell_end.day, r.quiet_minutes) for r in found] == [(144, 1, 3, 31.0), (1, 4, 4, None)]


def test_travel_times_equal_the_shortest_paths(spark, sf0001):
    rows = duck(sf0001).execute(CLEAN_TRIPS_SQL + """
        SELECT pickup_location_id, dropoff_location_id, epoch_us(dropoff_datetime) - epoch_us(pickup_datetime) FROM trips
        WHERE dropoff_datetime > pickup_datetime AND pickup_location_id <> dropoff_location_id""").fetchall()
    durations: dict = {}
    for a, b, micros in rows:
        durations.setdefault((a, b), []).append(micros)
    direct = {route: statistics.median_low(d) for route, d in durations.items()}
    best = {route: (micros, 1) for route, micros in direct.items()}
    places = sorted({p for route in direct for p in route})
    for via in places:
        for a in places:
            if (a, via) in best:
                for b in places:
                    if (via, b) in best and a != b:
                        chain = tuple(x + y for x, y in zip(best[a, via], best[via, b]))
                        best[a, b] = min(best.get((a, b), chain), chain)
    found = movements.run_zone_travel_times(spark, sf0001).collect()
    minutes = {route: (micros / 1e6 / 60, routes) for route, (micros, routes) in best.items()}
    assert {(r.from_location_id, r.to_location_id): (r.travel_minutes, r.num_routes) for r in found} == minutes
    assert {(r.from_location_id, r.to_location_id): r.direct_minutes for r in found if r.direct_minutes is not None} == {
        route: micros / 1e6 / 60 for route, micros in direct.items()}
    assert max(r.num_routes for r in found) > 2


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_predicted_fares_are_close_and_ignore_later_trips(spark, sf001, folder):
    data_dir = os.path.join(os.path.dirname(sf001), folder)
    con = duck(data_dir)
    median = con.execute(CLEAN_TRIPS_SQL + "SELECT MEDIAN(fare_amount) FROM trips WHERE pickup_datetime < '2024-06-01'").fetchone()[0]
    expected = con.execute(CLEAN_TRIPS_SQL + """SELECT source_file, source_row, CAST(fare_amount AS DOUBLE) FROM trips
        WHERE pickup_datetime >= '2024-06-01' AND pickup_datetime < '2024-07-01'""").fetchall()
    found = fares.run_predict_trip_fares(spark, data_dir).collect()
    assert sorted(tuple(r)[:3] for r in found) == sorted(expected)
    error = sum(abs(r.predicted_fare - r.fare_amount) for r in found)
    # Fares of equal distances differ so much that no rule on them gets below half.
    assert error <= 0.6 * sum(abs(float(median) - r.fare_amount) for r in found)
    records = read_trip_records(spark, data_dir)
    fewer = records.where("tpep_pickup_datetime < '2024-06-10'").selectExpr("*").collect()
    again = {(r.source_file, r.source_row): r.predicted_fare for r in fares.predict_trip_fares(spark.createDataFrame(fewer, records.schema)).collect()}
    known = {(r.source_file, r.source_row): r.predicted_fare for r in found}
    assert again and all(abs(known[k] - v) < 1e-6 for k, v in again.items())
