"""Exact rounding at sizes where a double or a rounded decimal quotient would slip."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from fareflow.functions import money


def _half_up(numerator: int, denominator: int, places: int) -> float:
    q = Decimal(numerator) / Decimal(denominator)
    return float(q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_floor_div_is_exact_for_large_operands(spark):
    cases = [(10**17 - 1, 10**7 + 1), (2 * 10**15 + 1, 2 * 10**6), (7, 7), (0, 5),
             (99_999_999_999_999_999, 3)]
    df = spark.createDataFrame([(str(a), str(b)) for a, b in cases], "a string, b string")
    got = df.select(money.floor_div(F.col("a").cast("decimal(38,0)"),
                                    F.col("b").cast("decimal(38,0)")).alias("q")).collect()
    assert [int(r.q) for r in got] == [a // b for a, b in cases]


def test_rounded_percent_matches_half_up_on_large_counts(spark):
    whole = 3_000_000_007
    parts = [1, 1_500_000_003, 2_999_999_999, 123_456_789, whole]
    df = spark.createDataFrame([(p, whole) for p in parts], "p bigint, w bigint")
    got = [r.x for r in df.select(money.rounded_percent_2(F.col("p"), F.col("w")).alias("x")).collect()]
    assert got == [_half_up(100 * p, whole, 2) for p in parts]


def test_rounded_mean_rounds_halves_away_from_zero(spark):
    # Means of exactly x.xx5 in both signs, and a mean of a large group.
    rows = [("a", "1.00"), ("a", "1.01"), ("b", "-1.00"), ("b", "-1.01"), ("c", "0.01")]
    rows += [("d", "0.01")] * 3 + [("d", "0.02")]
    df = spark.createDataFrame(rows, "g string, v string").withColumn("v", F.col("v").cast("decimal(12,2)"))
    got = {r.g: r.m for r in df.groupBy("g").agg(money.rounded_mean_2("v").alias("m")).collect()}
    assert got == {"a": 1.01, "b": -1.01, "c": 0.01, "d": 0.01}


def test_empty_input_gives_nulls_not_errors(spark):
    from fareflow.plans import reports
    from fareflow.schema import TRIPS_SCHEMA

    empty = spark.createDataFrame([], TRIPS_SCHEMA)
    row = reports.trip_summary(empty).first()
    assert row.total_trips == 0 and row.avg_fare is None and row.avg_tip is None
    assert reports.payment_distribution(empty).count() == 0
