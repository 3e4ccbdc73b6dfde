"""Changes between deliveries, the summary that follows them, and trips that a stream delivers once."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from fareflow.plans.trips import clean_trips
from fareflow.sources import monthtable, zonedays
from fareflow.sources.changes import delivery_changes
from fareflow.sources.deliveries import UnusableDelivery, clean_month, delivered_files
from fareflow.streaming.once import start_trips_once


def test_changes_lead_from_the_old_delivery_to_the_new_one(spark):
    # Made-up records with copies and nulls; the column names clash with those that are added.
    old = [(1, "a"), (1, "a"), (1, "a"), (2, None), (None, None), (None, None), (3, "c")]
    new = [(1, "a"), (2, None), (None, None), (4, "d"), (4, "d"), (3, "C")]
    schema = "n int, `odd name` string"
    found = {(r[0], r[1]): (r.copies_before, r.copies_after) for r in delivery_changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)).collect()}
    before, after = Counter(old), Counter(new)
    assert found == {r: (before[r], after[r]) for r in {*old, *new} if before[r] != after[r]}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refreshed_summary_equals_one_made_afresh(spark, sf001, folder):
    data_dir = os.path.join(os.path.dirname(sf001), folder)
    con = duckdb.connect()
    for name in ("trip_records", "delivery_2024_02"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    found = Counter(tuple(r) for r in zonedays.run_refresh_zone_days(spark, data_dir).collect())
    assert found == Counter(con.execute(zonedays.REFRESH_ZONE_DAYS_SQL).fetchall())


def test_only_changed_days_are_written_and_bad_deliveries_change_nothing(spark, sf0001, scratch_dir):
    summary = f"{scratch_dir}/summary"
    source = delivered_files(spark, {m: f"{sf0001}/delivery_{m.replace('-', '_')}.parquet" for m in ("2024-01", "2024-02", "2024-03")})
    both = [clean_month(source(m)).withColumn("file_month", F.lit(m)) for m in ("2024-01", "2024-02")]
    zonedays.build_zone_days(both[0].unionByName(both[1]), summary)
    first = monthtable.current_manifest(spark, summary)
    assert zonedays.refresh_zone_days(spark, source, "2024-02", summary) == []
    assert monthtable.current_manifest(spark, summary) == first
    # March lacks its fares, May was never delivered.
    for month in ("2024-03", "2024-05"):
        with pytest.raises(UnusableDelivery):
            zonedays.refresh_zone_days(spark, source, month, summary)
    one_day_less = f"{scratch_dir}/again.parquet"
    spark.read.parquet(f"{sf0001}/delivery_2024_02.parquet").where("to_date(tpep_pickup_datetime) <> '2024-02-10'").write.parquet(one_day_less)
    before = zonedays.read_zone_days(spark, summary).where("trip_date <> '2024-02-10'").collect()
    assert zonedays.refresh_zone_days(spark, delivered_files(spark, {"2024-02": one_day_less}), "2024-02", summary) == ["2024-02-10"]
    after = monthtable.current_manifest(spark, summary).months
    assert {d for d, entry in first.months.items() if after.get(d) != entry} == {"2024-02-10"}
    assert sorted(zonedays.read_zone_days(spark, summary).collect()) == sorted(before)


def test_stream_delivers_each_record_once_also_after_a_restart(spark, sf0001, scratch_dir):
    records = spark.read.parquet(f"{sf0001}/trip_records.parquet")
    landing, out, checkpoint = (f"{scratch_dir}/{n}" for n in ("landing", "trips", "checkpoint"))

    def run():
        start_trips_once(spark, landing, out, checkpoint, pattern="*.parquet", max_files_per_trigger=1).awaitTermination()
    for month in range(1, 7):
        # Each month arrives twice, its second half in another order and file.
        arrived = records.where(F.col("source_file").contains(f"2024-0{month}")).coalesce(1)
        arrived.write.mode("append").parquet(landing)
        if month % 2:
            run()
        arrived.orderBy("source_row").coalesce(1).write.mode("append").parquet(landing)
        run()
    expected = clean_trips(records).dropDuplicates(["source_file", "source_row"]).collect()
    assert sorted(map(str, spark.read.parquet(out).collect())) == sorted(map(str, expected))
