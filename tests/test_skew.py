"""Hot groups: a record delivered so often that it holds a third of all rows, and a
pickup zone holding a third of all trips. Results stay whole and exact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from fareflow.operators import ordering
from fareflow.plans import analyses, ordered
from fareflow.plans.trips import clean_trips
from fareflow.sources import ingest

RAW = ("source_file string, source_row bigint, VendorID int, tpep_pickup_datetime timestamp_ntz, "
       "tpep_dropoff_datetime timestamp_ntz, passenger_count bigint, trip_distance double, "
       "store_and_fwd_flag string, PULocationID int, DOLocationID int, payment_type bigint, "
       "fare_amount double, tip_amount double, tolls_amount double, total_amount double, "
       "congestion_surcharge double")


def _hot_records(spark, n=600):
    # Made-up records: row 7 of the first file is delivered n // 2 times, and
    # pickup zone 148 takes every third record.
    base = dt.datetime(2024, 1, 5, 8, 0)
    rows = []
    for i in range(n):
        t = base + dt.timedelta(minutes=i % 97)
        zone = 148 if i % 3 == 0 else 1 + i % 40
        fare = float(5 + (i * 37) % 90)
        rows.append((f"trips_2024-01_{i % 4:03d}.parquet", i, 1, t, t + dt.timedelta(minutes=7),
                     1 + i % 6, 1.0 + (i % 13), "N", zone, 1 + i % 50, 1 + i % 3, fare, 1.0, 0.0,
                     fare + 2.5, 2.5))
    hot = rows[7]
    rows += [hot] * (n // 2)
    return spark.createDataFrame(rows, RAW)


def test_numbering_with_a_hot_copy_group_uses_chunks_and_stays_dense(spark, monkeypatch):
    monkeypatch.setattr(ordering, "COPY_CHUNK", 16)
    trips = clean_trips(_hot_records(spark))
    records = ordering.collapse_copies(trips.select("source_file", "source_row", "fare_amount"))
    numbered, most = ordering.dense_numbers_with_max(
        records, [F.col("fare_amount").desc(), F.col("source_file"), F.col("source_row")])
    assert most > 16
    got = ordering.expand_copies(numbered, max_copies=most, chunk=16)
    positions = sorted(r._pos for r in got.select("_pos").collect())
    assert positions == list(range(1, trips.count() + 1))


def test_fare_row_numbers_equal_a_plain_window_under_skew(spark):
    trips = clean_trips(_hot_records(spark))
    got = ordered.fare_row_numbers(trips)
    w = Window.orderBy(F.col("fare_amount").desc(), "source_file", "source_row")
    want = trips.select("source_file", "source_row", "pickup_datetime", "fare_amount",
                        F.row_number().over(w).alias("fare_rank"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_neighbor_fares_under_skew(spark):
    trips = clean_trips(_hot_records(spark))
    got = ordered.neighbor_fares(trips)
    w = Window.orderBy("pickup_datetime", "source_file", "source_row")
    want = trips.select("source_file", "source_row", "pickup_datetime", "fare_amount",
                        F.lag("fare_amount").over(w).alias("prev_fare"),
                        F.lead("fare_amount").over(w).alias("next_fare"))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_top_trips_per_zone_with_a_hot_zone(spark):
    trips = clean_trips(_hot_records(spark))
    zones = spark.createDataFrame([(i, f"Zone {i}", "Manhattan") for i in range(1, 200)],
                                  "LocationID bigint, Zone string, Borough string")
    got = analyses.top_trips_per_zone(trips, zones)
    hot = sorted((r.fare_rank, float(r.fare_amount)) for r in got.collect()
                 if r.pickup_location_id == 148)
    fares = sorted((float(r.fare_amount) for r in trips.filter("pickup_location_id = 148").collect()),
                   reverse=True)
    assert [f for _, f in hot] == fares[:3]


def test_load_caps_through_a_hot_copy_group(spark, scratch_dir):
    records = _hot_records(spark)
    source = ingest.records_by_file_month(records)
    out = ingest.build_trip_tables(spark, source, f"{scratch_dir}/t", months=1, first_cap=100)
    ids = sorted(r.trip_id for r in out.trips.collect())
    assert ids == list(range(1, 101))
    whole = ingest.build_trip_tables(spark, source, f"{scratch_dir}/w", months=1, first_cap=None)
    assert whole.trips.count() == clean_trips(records).count()
