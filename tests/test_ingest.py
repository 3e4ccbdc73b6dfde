"""Load behaviour on small record tables built here: cleaning bounds, caps across
copies, dense ids, skipped and failed months, reruns, appends and resumes, the
zone fallback, and the clustered layout."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fareflow.schema import TRIPS_SCHEMA
from fareflow.sources import ingest, tablestore
from fareflow.sources.layout import write_trips_clustered
from fareflow.sources.zones import SOURCE_FALLBACK, SOURCE_LOOKUP, load_zone_table

RAW = ("source_file string, source_row bigint, VendorID int, tpep_pickup_datetime timestamp_ntz, "
       "tpep_dropoff_datetime timestamp_ntz, passenger_count bigint, trip_distance double, "
       "store_and_fwd_flag string, PULocationID int, DOLocationID int, payment_type bigint, "
       "fare_amount double, tip_amount double, tolls_amount double, total_amount double, "
       "congestion_surcharge double")


def _rec(month, row, fare=10.0, dist=1.5, pax=1, copies=1, chunk="000", tip=1.0):
    t = dt.datetime(2024, int(month[-2:]), 3, 10, 0) + dt.timedelta(minutes=row)
    r = (f"trips_{month}_{chunk}.parquet", row, 1, t, t + dt.timedelta(minutes=9), pax, dist, "N",
         148, 236, 1, fare, tip, 0.0, (fare or 0) + 2.5, 2.5)
    return [r] * copies


def _records(spark, rows):
    return spark.createDataFrame(rows, RAW)


def _three_months():
    rows = []
    for m in ("2024-01", "2024-02", "2024-03"):
        rows += _rec(m, 0) + _rec(m, 1, fare=-5.0) + _rec(m, 2) + _rec(m, 3, copies=3)
        rows += _rec(m, 4, dist=0.0) + _rec(m, 5, pax=7) + _rec(m, 6) + _rec(m, 7, pax=None)
        rows += _rec(m, 8, chunk="001")
    return rows


def _ids_and_keys(df):
    return sorted((r.trip_id, r.pickup_datetime) for r in df.collect())


def test_cleaning_bounds_kept_and_dropped(spark, scratch_dir):
    rows = []
    kept = [(0.01, 1.0, 1), (499.99, 1.0, 1), (10.0, 0.01, 1), (10.0, 99.99, 6)]
    dropped = [(-5.0, 1.0, 1), (0.0, 1.0, 1), (500.0, 1.0, 1), (None, 1.0, 1), (10.0, 0.0, 1),
               (10.0, 100.0, 1), (10.0, None, 1), (10.0, 1.0, 0), (10.0, 1.0, 7), (10.0, 1.0, None)]
    for i, (f, d, p) in enumerate(kept + dropped):
        rows += _rec("2024-01", i, fare=f, dist=d, pax=p)
    source = ingest.records_by_file_month(_records(spark, rows))
    out = ingest.build_trip_tables(spark, source, f"{scratch_dir}/trips", months=1)
    assert out.trips.count() == len(kept)
    assert out.months == [("2024-01", "loaded", 4)]


def test_caps_cut_through_copies_and_ids_stay_dense(spark, scratch_dir):
    source = ingest.records_by_file_month(_records(spark, _three_months()))
    out = ingest.build_trip_tables(spark, source, f"{scratch_dir}/trips", months=3,
                                   first_cap=4, later_cap=2)
    rows = sorted(out.trips.collect(), key=lambda r: r.trip_id)
    assert [r.trip_id for r in rows] == list(range(1, 9))
    # January keeps rows 0, 2 and two of row 3's three copies; later months rows 0 and 2.
    minutes = [(r.pickup_datetime.month, r.pickup_datetime.minute) for r in rows]
    assert minutes == [(1, 0), (1, 2), (1, 3), (1, 3), (2, 0), (2, 2), (3, 0), (3, 2)]
    assert out.months == [("2024-01", "loaded", 4), ("2024-02", "loaded", 2),
                          ("2024-03", "loaded", 2)]
    assert out.trips.schema == TRIPS_SCHEMA


def test_no_cap_keeps_every_clean_copy_in_file_order(spark, scratch_dir):
    source = ingest.records_by_file_month(_records(spark, _three_months()))
    out = ingest.build_trip_tables(spark, source, f"{scratch_dir}/trips", months=1,
                                   first_cap=None)
    rows = sorted(out.trips.collect(), key=lambda r: r.trip_id)
    assert [r.pickup_datetime.minute for r in rows] == [0, 2, 3, 3, 3, 6, 8]


def test_missing_later_month_is_skipped_and_ids_stay_dense(spark, scratch_dir):
    rows = [r for r in _three_months() if "2024-02" not in r[0]]
    source = ingest.records_by_file_month(_records(spark, rows))
    out = ingest.build_trip_tables(spark, source, f"{scratch_dir}/trips", months=3,
                                   first_cap=4, later_cap=2)
    assert [m[:2] for m in out.months] == [("2024-01", "loaded"), ("2024-02", "skipped"),
                                           ("2024-03", "loaded")]
    assert sorted(r.trip_id for r in out.trips.collect()) == list(range(1, 7))


def test_missing_first_month_fails_and_keeps_the_old_table(spark, scratch_dir):
    trips_dir = f"{scratch_dir}/trips"
    good = ingest.records_by_file_month(_records(spark, _three_months()))
    first = ingest.build_trip_tables(spark, good, trips_dir, months=2, first_cap=4, later_cap=2)
    before = _ids_and_keys(first.trips)
    rows = [r for r in _three_months() if "2024-01" not in r[0]]
    bad = ingest.records_by_file_month(_records(spark, rows))
    with pytest.raises(ingest.LoadFailed):
        ingest.build_trip_tables(spark, bad, trips_dir, months=2)
    current = tablestore.current_month_version(spark, trips_dir)
    assert _ids_and_keys(tablestore.read_months(spark, current, TRIPS_SCHEMA)) == before


def test_unreadable_later_month_is_skipped(spark, scratch_dir):
    records = _records(spark, _three_months())

    def source(month):
        if month == "2024-02":
            return spark.read.parquet(f"{scratch_dir}/no-such-month.parquet")
        return ingest.records_by_file_month(records)(month)

    out = ingest.build_trip_tables(spark, source, f"{scratch_dir}/trips", months=3,
                                   first_cap=4, later_cap=2)
    assert [m[1] for m in out.months] == ["loaded", "skipped", "loaded"]


def test_rerun_gives_identical_tables(spark, scratch_dir):
    source = ingest.records_by_file_month(_records(spark, _three_months()))
    a = ingest.build_trip_tables(spark, source, f"{scratch_dir}/a", months=3, first_cap=4,
                                 later_cap=2)
    b = ingest.build_trip_tables(spark, source, f"{scratch_dir}/a", months=3, first_cap=4,
                                 later_cap=2)
    assert a.version_dir != b.version_dir
    assert sorted(a.trips.collect()) == sorted(b.trips.collect())


def test_append_numbers_on_from_the_largest_id(spark, scratch_dir):
    rows = _three_months() + _rec("2024-04", 0) + _rec("2024-04", 1, copies=2)
    source = ingest.records_by_file_month(_records(spark, rows))
    trips_dir = f"{scratch_dir}/trips"
    ingest.build_trip_tables(spark, source, trips_dir, months=3, first_cap=4, later_cap=2)
    appended, status = ingest.append_trip_month(spark, source, trips_dir, "2024-04", cap=None)
    assert sorted(r.trip_id for r in appended.collect()) == [9, 10, 11]
    assert status == ("2024-04", "loaded", 3)
    again, status = ingest.append_trip_month(spark, source, trips_dir, "2024-04")
    assert again.count() == 0 and status[1] == "skipped"
    missing, status = ingest.append_trip_month(spark, source, trips_dir, "2024-05")
    assert missing.count() == 0 and status == ("2024-05", "skipped", 0)


def test_resume_after_a_stop_equals_an_uninterrupted_load(spark, scratch_dir):
    source = ingest.records_by_file_month(_records(spark, _three_months()))
    whole = ingest.build_trip_tables(spark, source, f"{scratch_dir}/whole", months=3,
                                     first_cap=4, later_cap=2)
    trips_dir = f"{scratch_dir}/stopped"
    stopped = ingest.build_trip_tables(spark, source, trips_dir, months=1, first_cap=4)
    # A partial write of February left by the stop: files but no commit marker.
    partial = f"{stopped.version_dir}/2024-02.partial"
    ingest.numbered_month(source("2024-02"), 1, 999).write.parquet(partial)
    os.remove(os.path.join(partial.replace("file:", ""), "_SUCCESS"))
    resumed = ingest.resume_trip_load(spark, source, trips_dir, months=3, first_cap=4,
                                      later_cap=2)
    assert sorted(resumed.trips.collect()) == sorted(whole.trips.collect())
    assert [m[1] for m in resumed.months] == ["loaded"] * 3


def test_resume_with_nothing_loaded_is_a_fresh_build(spark, scratch_dir):
    source = ingest.records_by_file_month(_records(spark, _three_months()))
    out = ingest.resume_trip_load(spark, source, f"{scratch_dir}/t", months=2, first_cap=4,
                                  later_cap=2)
    assert sorted(r.trip_id for r in out.trips.collect()) == list(range(1, 7))


def test_months_out_of_range_are_rejected(spark, scratch_dir):
    source = ingest.records_by_file_month(_records(spark, _three_months()))
    for n in (0, 13):
        with pytest.raises(ValueError):
            ingest.build_trip_tables(spark, source, f"{scratch_dir}/t", months=n)


def test_zone_table_falls_back_when_the_lookup_is_missing_or_incomplete(spark, scratch_dir, sf001):
    fallback = spark.read.parquet(f"{sf001}/zone_fallback.parquet")
    zones_dir = f"{scratch_dir}/zones"
    used = load_zone_table(spark, f"{sf001}/zone_lookup.parquet", fallback, zones_dir)
    assert used.source == SOURCE_LOOKUP and used.zones.count() == 267
    assert used.key_problems.count() >= 1
    missing = load_zone_table(spark, f"{scratch_dir}/absent.csv", fallback, zones_dir)
    assert missing.source == SOURCE_FALLBACK and missing.zones.count() == 38
    lacking = f"{scratch_dir}/lacking.csv"
    spark.read.parquet(f"{sf001}/zone_lookup.parquet").drop("service_zone") \
        .write.option("header", True).csv(lacking)
    assert load_zone_table(spark, lacking, fallback, zones_dir).source == SOURCE_FALLBACK
    complete = f"{scratch_dir}/complete.csv"
    spark.read.parquet(f"{sf001}/zone_lookup.parquet").write.option("header", True).csv(complete)
    from_csv = load_zone_table(spark, complete, fallback, zones_dir)
    assert from_csv.source == SOURCE_LOOKUP and from_csv.zones.count() == 267
    assert tablestore.versions(spark, zones_dir) == ["v000001", "v000002", "v000003", "v000004"]


def test_clustered_files_hold_narrow_sorted_location_ranges(spark, scratch_dir, sf001):
    records = spark.read.parquet(f"{sf001}/trip_records.parquet")
    path = f"{scratch_dir}/clustered"
    written = write_trips_clustered(records, path, num_files=6)
    ranges = []
    for name in sorted(os.listdir(path)):
        if name.endswith(".parquet"):
            ids = pq.read_table(os.path.join(path, name), columns=["pickup_location_id"]) \
                .column(0).to_pylist()
            assert ids == sorted(ids)
            ranges.append((ids[0], ids[-1]))
    ranges.sort()
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 <= lo2
    assert written.count() == records.filter(
        (F.col("fare_amount") > 0) & (F.col("fare_amount") < 500) & (F.col("trip_distance") > 0)
        & (F.col("trip_distance") < 100) & F.col("passenger_count").between(1, 6)).count()


def test_cap_spanning_two_files_takes_the_first_files_in_name_order(spark, scratch_dir):
    rows = _three_months() + _rec("2024-01", 0, chunk="002") + _rec("2024-01", 1, chunk="001")
    source = ingest.records_by_file_month(_records(spark, rows))
    out = ingest.build_trip_tables(spark, source, f"{scratch_dir}/t", months=1, first_cap=7)
    got = sorted(out.trips.collect(), key=lambda r: r.trip_id)
    # File 000 holds six clean rows (row 3 three times); file 001's rows 1 and 8 follow.
    assert [r.trip_id for r in got] == list(range(1, 8))
    assert [r.pickup_datetime.minute for r in got] == [0, 2, 3, 3, 3, 6, 1]
    assert out.months == [("2024-01", "loaded", 7)]


def test_loads_keep_every_clean_record_by_default(spark, scratch_dir):
    source = ingest.records_by_file_month(_records(spark, _three_months()))
    kept = ingest.build_trip_tables(spark, source, f"{scratch_dir}/t", months=3).months
    clean = _records(spark, _three_months()).filter(
        (F.col("fare_amount") > 0) & (F.col("fare_amount") < 500) & (F.col("trip_distance") > 0)
        & (F.col("trip_distance") < 100) & F.col("passenger_count").between(1, 6)).count()
    assert sum(m[2] for m in kept) == clean


def test_a_passing_fault_stops_the_load_and_resuming_leaves_no_hole(spark, scratch_dir):
    good = ingest.records_by_file_month(_records(spark, _three_months()))

    def faulty(month):
        if month == "2024-02":
            raise OSError("disk full")  # made up for the test
        return good(month)

    with pytest.raises(OSError):
        ingest.build_trip_tables(spark, faulty, f"{scratch_dir}/t", months=3)
    resumed = ingest.resume_trip_load(spark, good, f"{scratch_dir}/t", months=3)
    whole = ingest.build_trip_tables(spark, good, f"{scratch_dir}/w", months=3)
    assert sorted(resumed.trips.collect()) == sorted(whole.trips.collect())


def test_a_lost_connection_leaves_no_month_out(spark, scratch_dir):
    good = ingest.records_by_file_month(_records(spark, _three_months()))

    def faulty(month):
        if month == "2024-02":
            raise OSError("FAILED_READ_FILE: connection reset")  # made up for the test
        return good(month)

    with pytest.raises(OSError):
        ingest.build_trip_tables(spark, faulty, f"{scratch_dir}/t", months=3)
    resumed = ingest.resume_trip_load(spark, good, f"{scratch_dir}/t", months=3)
    whole = ingest.build_trip_tables(spark, good, f"{scratch_dir}/w", months=3)
    assert sorted(resumed.trips.collect()) == sorted(whole.trips.collect())


def test_resuming_loads_a_month_that_was_missing_before(spark, scratch_dir):
    rows = _three_months()
    early = ingest.records_by_file_month(_records(spark, [r for r in rows if "2024-02" not in r[0]]))
    assert [m[1] for m in ingest.build_trip_tables(spark, early, f"{scratch_dir}/t", months=3).months] == ["loaded", "skipped", "loaded"]
    good = ingest.records_by_file_month(_records(spark, rows))
    resumed = ingest.resume_trip_load(spark, good, f"{scratch_dir}/t", months=3)
    whole = ingest.build_trip_tables(spark, good, f"{scratch_dir}/w", months=3)
    assert [m[1] for m in resumed.months] == ["loaded"] * 3
    assert sorted(resumed.trips.collect()) == sorted(whole.trips.collect())


def test_a_failed_load_does_not_touch_the_zones(spark, scratch_dir):
    rows = [r for r in _three_months() if "2024-01" not in r[0]]
    called = []
    with pytest.raises(ingest.LoadFailed):
        ingest.build_trip_tables(spark, ingest.records_by_file_month(_records(spark, rows)),
                                 f"{scratch_dir}/t", zones=lambda: called.append(1))
    assert not called


def test_monthly_files_without_record_identity(spark, scratch_dir):
    january = _records(spark, _three_months()).filter(F.col("source_file").contains("2024-01"))
    path = f"{scratch_dir}/files/2024-01"
    january.drop("source_file", "source_row").coalesce(1).write.parquet(path)
    out = ingest.build_trip_tables(spark, ingest.records_from_paths(spark, {"2024-01": [path]}),
                                   f"{scratch_dir}/t", months=1)
    assert out.months[0][1] == "loaded" and out.months[0][2] == out.trips.count() > 0


def test_monthly_files_with_type_drift_and_a_missing_month(spark, scratch_dir):
    records = _records(spark, _three_months())
    paths = {}
    for month in ("2024-01", "2024-03"):
        month_rows = records.filter(F.col("source_file").contains(month))
        if month == "2024-03":
            # This month's files store passenger_count as a double.
            month_rows = month_rows.withColumn("passenger_count",
                                               F.col("passenger_count").cast("double"))
        path = f"{scratch_dir}/files/{month}"
        month_rows.write.parquet(path)
        paths[month] = [path]
    source = ingest.records_from_paths(spark, paths)
    out = ingest.build_trip_tables(spark, source, f"{scratch_dir}/trips", months=3,
                                   first_cap=4, later_cap=2)
    assert [m[:2] for m in out.months] == [("2024-01", "loaded"), ("2024-02", "skipped"),
                                           ("2024-03", "loaded")]
    assert out.trips.schema == TRIPS_SCHEMA
    assert sorted(r.trip_id for r in out.trips.collect()) == list(range(1, 7))


def test_loaded_tables_read_back_through_their_current_versions(spark, scratch_dir, sf0001):
    source = ingest.records_by_file_month(spark.read.parquet(f"{sf0001}/trip_records.parquet"))
    assert ingest.read_trips_table(spark, f"{scratch_dir}/trips").count() == 0
    out = ingest.build_trip_tables(spark, source, f"{scratch_dir}/trips", months=2,
                                   zones=ingest.zone_loader(spark, sf0001, f"{scratch_dir}/zones"))
    assert ingest.read_trips_table(spark, f"{scratch_dir}/trips").count() == out.trips.count()
    assert ingest.read_zones_table(spark, f"{scratch_dir}/zones").count() == 267
