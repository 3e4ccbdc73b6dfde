"""Busy taxis and the demand forecast on rows worked out by hand, and the forecast's quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fareflow.plans.demand import forecast_zone_demand, run_forecast_zone_demand, taxis_in_use
from fareflow.plans.trips import load_trips


def test_trips_count_on_every_date_they_touch(spark):
    rides = [("2024-01-01 10:00:00", "2024-01-01 11:00:00"), ("2024-01-01 10:30:00", "2024-01-04 06:00:00"),
             ("2024-01-01 11:00:00", "2024-01-01 12:00:00"), ("2024-01-06 23:00:00", "2024-01-07 00:00:00"),
             ("2024-01-08 05:00:00", "2024-01-08 05:00:00")]
    trips = spark.createDataFrame(rides, "p string, d string").select(
        F.col("p").cast("timestamp_ntz").alias("pickup_datetime"), F.col("d").cast("timestamp_ntz").alias("dropoff_datetime"))
    found = [tuple(r) for r in taxis_in_use(trips).orderBy("trip_date").collect()]
    day = dt.datetime(2024, 1, 1)
    assert found == [(day.date(), 2, dt.datetime(2024, 1, 1, 10, 30), 15.5), (dt.date(2024, 1, 2), 1, dt.datetime(2024, 1, 2), 24.0),
                     (dt.date(2024, 1, 3), 1, dt.datetime(2024, 1, 3), 24.0), (dt.date(2024, 1, 4), 1, dt.datetime(2024, 1, 4), 6.0),
                     (dt.date(2024, 1, 6), 1, dt.datetime(2024, 1, 6, 23), 1.0)]


def test_forecast_beats_last_week_and_ignores_the_future(spark, sf001):
    start = dt.datetime(2024, 6, 24)
    trips = load_trips(spark, sf001)
    rows = {(r.pickup_location_id, r.pickup_hour): r for r in run_forecast_zone_demand(spark, sf001).collect()}
    week = dt.timedelta(days=7)
    counts: dict = {}
    for place, at in trips.select("pickup_location_id", "pickup_datetime").collect():
        key = place, at.replace(minute=0, second=0, microsecond=0)
        counts[key] = counts.get(key, 0) + 1
    places = {p for p, at in counts if at < start}
    assert set(rows) == {(p, start + dt.timedelta(hours=h)) for p in places for h in range(168)}
    assert all(r.actual_trips == counts.get(k, 0) and r.forecast_trips >= 0 for k, r in rows.items())
    error = sum((r.forecast_trips - r.actual_trips) ** 2 for r in rows.values())
    repeated = sum((counts.get((p, at - week), 0) - r.actual_trips) ** 2 for (p, at), r in rows.items())
    assert error <= 0.75 * repeated
    actual = sum(r.actual_trips for r in rows.values())
    assert abs(sum(r.forecast_trips for r in rows.values()) - actual) <= 0.25 * actual
    before = forecast_zone_demand(trips.filter(F.col("pickup_datetime") < F.lit(str(start)).cast("timestamp_ntz")))
    assert {(r.pickup_location_id, r.pickup_hour): r.forecast_trips for r in before.collect()} == {k: r.forecast_trips for k, r in rows.items()}
