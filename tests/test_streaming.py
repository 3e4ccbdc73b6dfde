"""Streaming jobs: restarts neither lose nor repeat a file, late records still count
in the daily totals, and hourly counts drop what comes too late for its month and
nothing else."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from fareflow.functions.cleaning import is_clean
from fareflow.plans.trips import clean_trips
from fareflow.streaming.ingest import run_stream_trip_ingest, start_trip_ingest
from fareflow.streaming.once import run_stream_trips_once
from fareflow.streaming.rollups import (
    counted_hours,
    daily_revenue_totals,
    hourly_pickups,
    latest_daily_revenue,
    on_time,
    run_stream_daily_revenue,
    run_stream_hourly_pickups_watermarked,
    start_daily_revenue,
    start_hourly_pickups,
)


def _split_files(spark, sf_dir, folder, parts=3):
    """Copy the trip records into ``parts`` files, one per group of source files."""
    records = spark.read.parquet(f"{sf_dir}/trip_records.parquet")
    files = sorted(r.source_file for r in records.select("source_file").distinct().collect())
    groups = [files[i::parts] for i in range(parts)]
    for i, group in enumerate(groups):
        records.filter(F.col("source_file").isin(group)).coalesce(1) \
            .write.parquet(f"{folder}/staging-{i}")
    return records, groups


def _land(folder, i):
    """Move staged file i into the watched folder as trip_records_<i>.parquet."""
    staging = f"{folder}/staging-{i}"
    part = [n for n in os.listdir(staging) if n.endswith(".parquet")][0]
    shutil.copy(os.path.join(staging, part), os.path.join(folder, "landing",
                                                          f"trip_records_{i}.parquet"))


def test_ingest_restarts_without_loss_or_repeats(spark, sf0001, scratch_dir):
    records, _ = _split_files(spark, sf0001, scratch_dir)
    os.makedirs(f"{scratch_dir}/landing")
    out, cp = f"{scratch_dir}/trips", f"{scratch_dir}/cp"
    _land(scratch_dir, 0)
    start_trip_ingest(spark, f"{scratch_dir}/landing", out, cp).awaitTermination()
    first = spark.read.parquet(out).count()
    _land(scratch_dir, 1)
    _land(scratch_dir, 2)
    start_trip_ingest(spark, f"{scratch_dir}/landing", out, cp,
                      max_files_per_trigger=1).awaitTermination()
    # A restart with nothing new changes nothing.
    start_trip_ingest(spark, f"{scratch_dir}/landing", out, cp).awaitTermination()
    got = spark.read.parquet(out)
    want = clean_trips(records)
    assert 0 < first < got.count()
    assert sorted(got.collect()) == sorted(want.collect())


def test_daily_revenue_counts_late_files_and_survives_restarts(spark, sf0001, scratch_dir):
    records, _ = _split_files(spark, sf0001, scratch_dir)
    os.makedirs(f"{scratch_dir}/landing")
    results, cp = f"{scratch_dir}/daily", f"{scratch_dir}/cp"
    for i in (2, 0):
        _land(scratch_dir, i)
        start_daily_revenue(spark, f"{scratch_dir}/landing", results, cp).awaitTermination()
    _land(scratch_dir, 1)
    start_daily_revenue(spark, f"{scratch_dir}/landing", results, cp).awaitTermination()
    start_daily_revenue(spark, f"{scratch_dir}/landing", results, cp).awaitTermination()
    got = sorted(latest_daily_revenue(spark, results).collect())
    want = sorted(daily_revenue_totals(clean_trips(records)).collect())
    assert [(r.trip_date, r.num_trips) for r in got] == [(r.trip_date, r.num_trips) for r in want]
    for g, w in zip(got, want):
        assert abs(g.revenue - w.revenue) < 1e-6


def test_a_stray_pickup_makes_no_other_record_late(spark, sf0001, scratch_dir):
    # Made-up pickups: the January file holds one of 2026, the February file one that comes too late.
    landed = [[("trips_2024-01_001.parquet", "2024-01-05 10:20:00"), ("trips_2024-01_001.parquet", "2026-07-01 00:00:00")],
              [("trips_2024-02_001.parquet", "2024-01-30 23:59:59"), ("trips_2024-02_001.parquet", "2024-01-31 00:00:00"),
               ("trips_2024-02_001.parquet", "2024-02-03 04:05:06"), ("trips_2024-02_001.parquet", "2024-02-03 04:59:59")]]
    record = spark.read.parquet(f"{sf0001}/trip_records.parquet").filter(is_clean()).limit(1) \
        .withColumn("PULocationID", F.lit(7).cast("long"))
    os.makedirs(f"{scratch_dir}/landing")
    results, cp = f"{scratch_dir}/hourly", f"{scratch_dir}/cp"
    for i, rows in enumerate(landed):
        values = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(at).cast("timestamp_ntz").alias("at")) for name, at in rows])
        record.withColumn("v", F.explode(values)).withColumn("source_file", F.col("v.name")) \
            .withColumn("tpep_pickup_datetime", F.col("v.at")).drop("v").coalesce(1).write.parquet(f"{scratch_dir}/staging-{i}")
        _land(scratch_dir, i)
        for _ in range(2):  # The second run finds nothing new.
            start_hourly_pickups(spark, f"{scratch_dir}/landing", results, cp).awaitTermination()
        if i == 0:
            assert counted_hours(spark, results, closed_only=True).count() == 0
    want = {dt.datetime(2024, 1, 5, 10): 1, dt.datetime(2026, 7, 1): 1, dt.datetime(2024, 1, 31): 1, dt.datetime(2024, 2, 3, 4): 2}
    assert {r.pickup_hour: r.num_trips for r in counted_hours(spark, results).collect()} == want
    assert [r.pickup_hour for r in counted_hours(spark, results, closed_only=True).collect()] == [dt.datetime(2024, 1, 5, 10)]


def _table_of_part_files(spark, sf_dir, folder):
    """The trip records as a table folder of several part files, which is how Spark writes tables."""
    records = spark.read.parquet(f"{sf_dir}/trip_records.parquet")
    records.repartition(3).write.parquet(f"{folder}/trip_records.parquet")
    return records


def test_daily_revenue_streams_a_table_of_part_files(spark, sf0001, scratch_dir):
    records = _table_of_part_files(spark, sf0001, scratch_dir)
    got = run_stream_daily_revenue(spark, scratch_dir)
    assert sorted(got.collect()) == sorted(daily_revenue_totals(clean_trips(records)).collect())


def test_hourly_pickups_stream_a_table_of_part_files(spark, sf0001, scratch_dir):
    records = _table_of_part_files(spark, sf0001, scratch_dir)
    got = run_stream_hourly_pickups_watermarked(spark, scratch_dir)
    want = hourly_pickups(on_time(clean_trips(records))).groupBy("pickup_hour", "pickup_location_id").agg(F.sum("num_trips"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_ingest_streams_a_table_of_part_files(spark, sf0001, scratch_dir):
    records = _table_of_part_files(spark, sf0001, scratch_dir)
    assert sorted(map(str, run_stream_trip_ingest(spark, scratch_dir).collect())) == sorted(map(str, clean_trips(records).collect()))


def test_trips_once_stream_a_table_of_part_files(spark, sf0001, scratch_dir):
    records = _table_of_part_files(spark, sf0001, scratch_dir)
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider, None)
    got = run_stream_trips_once(spark, scratch_dir)
    want = clean_trips(records).dropDuplicates(["source_file", "source_row"])
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert spark.conf.get(provider, None) == before
