"""The distributed order recipes equal plain single-partition windows, for any
partition count, block size and copy chunk size."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fareflow.operators.ordering import ranged as ordering_ranged
from fareflow.operators.ordering import (
    COPIES,
    block_window,
    collapse_copies,
    cumulative_sum,
    dense_numbers,
    expand_copies,
    framed,
)


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is None, v if v is not None else 0) for v in r))


def _rows(n=300, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = rnd.randint(0, 40)
        group = rnd.choice([1, 2, 2, 3, None])
        value = rnd.randint(-5, 50)
        copies = rnd.choice([1, 1, 1, 2, 3, 9])
        rows += [(group, key, i, value)] * copies
    # one record with far more copies than the chunk size used below
    rows += [(2, 20, 10_000, 7)] * 40
    return rows


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(_rows(), "g int, k int, id int, v int")


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_dense_numbers_match_row_number(spark, table, parts):
    order = [F.col("k").desc(), F.col("id")]
    records = collapse_copies(table)
    numbered = dense_numbers(records, order, ["g"], num_partitions=parts)
    got = expand_copies(numbered, COPIES, "_start", "rn", chunk=4).drop("_start")
    want = table.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    key = ["g", "k", "id", "v", "rn"]
    assert _sorted(got.select(*key).collect()) == _sorted(want.select(*key).collect())


@pytest.mark.parametrize("parts", [1, 5])
def test_cumulative_sum_matches_range_window(spark, table, parts):
    per_key = table.groupBy("k").agg(F.sum("v").alias("v"))
    got = cumulative_sum(per_key, ["v"], [F.col("k")], num_partitions=parts, prefix="c_")
    want = table.withColumn("c_v", F.sum("v").over(Window.orderBy("k")))
    got_map = {r.k: r.c_v for r in got.collect()}
    for r in want.select("k", "c_v").distinct().collect():
        assert got_map[r.k] == r.c_v


@pytest.mark.parametrize("block_rows", [3, 4, 7, 1000])
def test_framed_lag_lead_and_moving_mean(spark, table, block_rows):
    order = [F.col("k"), F.col("id")]
    records = collapse_copies(table.drop("g"))
    numbered = expand_copies(dense_numbers(records, order, num_partitions=4), chunk=5).drop("_start")
    blocks = framed(numbered, "_pos", preceding=2, following=1, block_rows=block_rows)
    w = block_window("_pos")
    frame = w.rowsBetween(-2, 0)
    got = blocks.select("_pos", "_halo", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n"),
                        F.sum("v").over(frame).alias("s")).filter(~F.col("_halo")).drop("_halo")
    plain = Window.orderBy("_pos")
    want = numbered.select("_pos", F.lag("v").over(plain).alias("p"), F.lead("v").over(plain).alias("n"),
                           F.sum("v").over(plain.rowsBetween(-2, 0)).alias("s"))
    assert _sorted(got.collect()) == _sorted(want.collect())
    assert got.count() == table.count()


def test_framed_rejects_frames_wider_than_a_block(spark, table):
    with pytest.raises(ValueError):
        framed(table.withColumn("_pos", F.col("id")), "_pos", preceding=2, following=0, block_rows=2)


def test_numbering_holds_when_adaptive_execution_coalesces_ranges(spark, table):
    settings = {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "40",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
                "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        order = [F.col("k"), F.col("id")]
        records = collapse_copies(table)
        parts = {r._part for r in ordering_ranged(records, order).select("_part").collect()}
        assert len(parts) > 1
        got = expand_copies(dense_numbers(records, order)).drop("_start")
        want = table.withColumn("_pos", F.row_number().over(Window.orderBy(*order)))
        assert _sorted(got.collect()) == _sorted(want.select(*got.columns).collect())
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.mark.parametrize("parts", [1, 4, 13])
def test_neighbour_values_match_lag_and_lead(spark, table, parts):
    from fareflow.operators.ordering import neighbour_values

    records = collapse_copies(table.drop("g"))
    got = neighbour_values(records, ["k", "id"], "v", num_partitions=parts, chunk=5)
    w = Window.orderBy("k", "id")
    want = table.drop("g").select("k", "id", "v", F.lag("v").over(w).alias("prev"),
                                  F.lead("v").over(w).alias("next"))
    assert _sorted(got.collect()) == _sorted(want.collect())
