"""Loading and replacing delivered months: drifting layouts, unusable months, ids, and what readers see."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from oracle import duck
from pyspark.sql import functions as F

from fareflow.plans.catalog import register_loaded_tables
from fareflow.sources import deliveries, monthtable
from fareflow.sources.ingest import LoadFailed
from fareflow.sources.zones import SOURCE_LOOKUP, load_zone_table

VALUES = """tpep_pickup_datetime, tpep_dropoff_datetime, CAST(PULocationID AS INT), CAST(DOLocationID AS INT), CAST(passenger_count AS INT),
  CAST(trip_distance AS DECIMAL(12,2)), CAST(fare_amount AS DECIMAL(12,2)), CAST(tip_amount AS DECIMAL(12,2)),
  CAST(total_amount AS DECIMAL(12,2)), CAST(payment_type AS INT)"""
CLEAN = """fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100
  AND passenger_count IN (1, 2, 3, 4, 5, 6)"""


def _delivered(data_dir: str, months: list[str]) -> Counter:
    selects = [f"SELECT '2024-{m}', {VALUES} FROM read_parquet('{data_dir}/delivery_2024_{m}.parquet') WHERE {CLEAN}" for m in months]
    return Counter(duck(data_dir).execute(" UNION ALL ".join(selects)).fetchall())


def _values(trips) -> Counter:
    return Counter(tuple(r)[1:] for r in trips.collect())


def _source(spark, data_dir: str, *months: str):
    return deliveries.delivered_files(spark, {f"2024-{m}": f"{data_dir}/delivery_2024_{m}.parquet" for m in months})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivered_months_load_whole_whatever_their_layout(spark, scratch_dir, sf001, monkeypatch, folder):
    data_dir = os.path.join(os.path.dirname(sf001), folder)
    monkeypatch.setattr(deliveries, "BLOCK_ROWS", 300)
    lookup = f"{scratch_dir}/lookup.csv"
    spark.read.parquet(f"{data_dir}/zone_lookup.parquet").coalesce(1).write.options(
        header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(lookup)
    fallback = spark.read.parquet(f"{data_dir}/zone_fallback.parquet")
    months = [f"2024-0{m}" for m in range(1, 6)]
    out = deliveries.load_deliveries(spark, _source(spark, data_dir, "01", "02", "03", "04"), months, f"{scratch_dir}/trips",
                                     lambda: load_zone_table(spark, lookup, fallback, f"{scratch_dir}/zones"))
    rows = out.trips.collect()
    expected = _delivered(data_dir, ["01", "02", "04"])
    assert Counter(tuple(r)[1:] for r in rows) == expected and out.trips.schema == deliveries.MONTHLY_TRIPS_SCHEMA
    assert [r.trip_id for r in sorted(rows, key=lambda r: (r.file_month, r.trip_id))] == list(range(1, len(rows) + 1))
    kept = Counter(r.file_month for r in rows)
    assert [tuple(r) for r in out.status.orderBy("month").collect()] == [
        ("2024-01", "loaded", kept["2024-01"], None), ("2024-02", "loaded", kept["2024-02"], None),
        ("2024-03", "skipped", 0, "lacks fare_amount"), ("2024-04", "loaded", kept["2024-04"], None), ("2024-05", "skipped", 0, "not delivered")]
    assert out.zones.source == SOURCE_LOOKUP
    as_delivered = Counter(tuple(r) for r in spark.read.parquet(f"{data_dir}/zone_lookup.parquet").select(
        F.col("LocationID").cast("int"), "Zone", "Borough", "service_zone").collect())
    assert Counter(tuple(r) for r in out.zones.zones.collect()) == as_delivered
    register_loaded_tables(spark, scratch_dir)
    assert spark.sql("SELECT COUNT(*) FROM trips WHERE file_month = '2024-04'").first()[0] == kept["2024-04"]


def test_an_unusable_first_month_keeps_the_old_tables(spark, scratch_dir, sf0001):
    trips_dir, called = f"{scratch_dir}/trips", []
    before = _values(deliveries.load_deliveries(spark, _source(spark, sf0001, "01"), ["2024-01"], trips_dir).trips)
    for months in (["2024-03", "2024-01"], ["2024-05", "2024-01"]):
        with pytest.raises(LoadFailed):
            deliveries.load_deliveries(spark, _source(spark, sf0001, "01", "03"), months, trips_dir, lambda: called.append(1))
    assert _values(deliveries.read_monthly_trips(spark, trips_dir)) == before and not called


def test_damaged_files_are_skipped_but_other_faults_stop_the_load(spark, scratch_dir, sf0001):
    # A made-up file that is no Parquet file, and a made-up lost connection.
    broken = os.path.join(scratch_dir, "broken.parquet")
    with open(broken, "w") as f:
        f.write("no records here" * 10)
    paths = {"2024-01": f"{sf0001}/delivery_2024_01.parquet", "2024-02": broken}
    trips_dir = f"{scratch_dir}/trips"
    out = deliveries.load_deliveries(spark, deliveries.delivered_files(spark, paths), ["2024-01", "2024-02"], trips_dir)
    assert [(m.status, m.reason) for m in out.months] == [("loaded", None), ("skipped", "damaged file")]
    number = monthtable.current_manifest(spark, trips_dir).number

    def faulty(month):
        if month == "2024-02":
            raise OSError("FAILED_READ_FILE: connection reset")
        return deliveries.delivered_files(spark, paths)(month)
    with pytest.raises(OSError):
        deliveries.load_deliveries(spark, faulty, ["2024-01", "2024-02"], trips_dir)
    assert monthtable.current_manifest(spark, trips_dir).number == number


def test_replacing_a_month_leaves_all_others(spark, scratch_dir, sf0001):
    trips_dir = f"{scratch_dir}/trips"
    records = f"{sf0001}/trip_records.parquet"
    months = ["2024-01", "2024-02", "2024-03"]
    loaded = deliveries.load_deliveries(spark, deliveries.recorded_months(spark, records), months, trips_dir)
    others = sorted(r for r in loaded.trips.collect() if r.file_month != "2024-02")
    folders = monthtable.current_manifest(spark, trips_dir).months
    reader = deliveries.read_monthly_trips(spark, trips_dir)
    old = reader.where("file_month = '2024-02'").count()

    once = deliveries.replace_month(spark, _source(spark, sf0001, "02"), "2024-02", trips_dir).trips.collect()
    assert sorted(r for r in once if r.file_month != "2024-02") == others
    assert Counter(tuple(r)[1:] for r in once if r.file_month == "2024-02") == _delivered(sf0001, ["02"])
    assert len({r.trip_id for r in once}) == len(once)
    changed = monthtable.current_manifest(spark, trips_dir).months
    assert [m for m in months if changed[m].folder != folders[m].folder] == ["2024-02"]
    # A reader that started before still sees the old month whole.
    assert reader.where("file_month = '2024-02'").count() == old

    again = deliveries.replace_month(spark, _source(spark, sf0001, "02"), "2024-02", trips_dir)
    assert sorted(again.trips.collect()) == sorted(once)
    kept = deliveries.replace_month(spark, deliveries.delivered_files(spark, {"2024-02": f"{sf0001}/delivery_2024_03.parquet"}), "2024-02", trips_dir)
    assert kept.months[0].reason == "lacks fare_amount" and sorted(kept.trips.collect()) == sorted(once)


def test_only_one_of_two_jobs_commits_and_unfinished_manifests_are_ignored(spark, scratch_dir):
    before = monthtable.current_manifest(spark, scratch_dir)
    month = monthtable.Month("2024-01.x", 3, 3)
    assert monthtable.commit(spark, scratch_dir, before, {"2024-01": month}).number == 1
    with pytest.raises(monthtable.ChangedMeanwhile):
        monthtable.commit(spark, scratch_dir, before, {})
    with open(os.path.join(scratch_dir, monthtable.MANIFESTS, "stopped.draft"), "w") as f:
        f.write('{"2024-01": {"fold')
    current = monthtable.current_manifest(spark, scratch_dir)
    assert current.months == {"2024-01": month} and monthtable.commit(spark, scratch_dir, current, {}).number == 2
