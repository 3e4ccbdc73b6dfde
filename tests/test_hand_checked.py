"""Hand-checked results on eight made-up trips and five made-up zones.

Each case targets one mistake: revenue from the wrong column, a NULL tip taken
as zero, boundaries at 2 and 5 miles, an inner join losing a trip, a fare equal
to the mean, tied fares, a gap in dates, ROWS in place of RANGE, seven rows in
place of seven days, weekday numbering, the daylight-saving gap, NULL-skipping
concatenation, grouping by id in place of name, and by label in place of code.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fareflow.functions.text import concat_skip_nulls, concat_strict
from fareflow.plans import analyses, expressions, ordered, relational, reports
from fareflow.schema import TRIPS_SCHEMA

ZONES = [(1, "Manor Park", "Manhattan", "Yellow Zone"),
         (2, "Smith's Wharf", "Manhattan", "Yellow Zone"),
         (3, "Park Row", "Brooklyn", "Boro Zone"),
         (4, "Manor Park", "Manhattan", "Yellow Zone"),
         (5, None, "Queens", "Boro Zone")]

# (id, pickup, dropoff, pickup zone, dropoff zone, passengers, distance, fare, tip, total, payment)
TRIPS = [
    (1, "2024-01-01 08:00", "2024-01-01 08:10", 1, 2, 1, "1.99", "9.99", "1.00", "10.99", 1),
    (2, "2024-01-01 08:00", "2024-01-01 08:20", 1, 3, 2, "2.00", "10.00", None, "10.00", 2),
    (3, "2024-01-02 09:00", "2024-01-02 09:30", 2, 1, 2, "5.00", "30.00", "6.00", "36.00", 1),
    (4, "2024-01-07 23:50", "2024-01-08 00:10", 1, 2, 3, "5.01", "50.00", "0.00", "50.00", 3),
    (5, "2024-01-08 00:00", "2024-01-08 00:15", 3, 999, 6, "3.00", "20.00", "0.00", "20.00", 4),
    (6, "2024-01-08 12:00", "2024-01-08 12:40", 1, 1, 1, "9.00", "50.00", "10.00", "60.00", 1),
    (7, "2024-02-01 10:00", "2024-02-01 10:05", 999, 1, 1, "0.50", "5.00", "0.00", "5.00", 0),
    (8, "2024-03-10 02:30", "2024-03-10 03:10", 4, 2, 4, "12.00", "65.01", "5.00", "70.01", 5),
]


def _ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M")


def _dec(s):
    return None if s is None else Decimal(s)


@pytest.fixture(scope="module")
def trips(spark):
    rows = [("f.parquet", i, _ts(p), _ts(d), pu, do, pc, _dec(dist), _dec(fare), _dec(tip),
             _dec(total), pay) for i, p, d, pu, do, pc, dist, fare, tip, total, pay in TRIPS]
    schema = "source_file string, source_row bigint, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in TRIPS_SCHEMA.fields if f.name != "trip_id")
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def zones(spark):
    return spark.createDataFrame(ZONES, "LocationID bigint, Zone string, Borough string, "
                                        "service_zone string")


def _by_row(df, col):
    return {r.source_row: r[col] for r in df.collect()}


def test_fare_statistics_use_the_fare_column(trips):
    r = analyses.fare_statistics(trips).first()
    assert (r.num_trips, r.total_revenue, r.avg_fare, r.min_fare, r.max_fare) == \
        (8, 240.0, 30.0, 5.0, 65.01)


def test_null_tip_is_not_zero(trips):
    assert trips.filter("tip_amount IS NOT NULL").count() == 7
    paid = _by_row(analyses.total_paid(trips), "total_paid")
    assert paid[2] is None and paid[1] == Decimal("10.99")


def test_distance_boundaries_at_two_and_five_are_medium(trips):
    got = {r.category: r.num_trips for r in analyses.distance_categories(trips).collect()}
    assert got == {"Short": 2, "Medium": 3, "Long": 3}


def test_zone_coverage_keeps_trips_without_a_zone(trips, zones):
    r = analyses.zone_coverage(trips, zones).first()
    assert (r.valid_zone_trips, r.invalid_zone_trips) == (7, 1)


def test_a_fare_equal_to_the_mean_is_not_above_it(trips):
    for query in (analyses.above_average_fares, analyses.above_average_fares_cte):
        assert [r.source_row for r in query(trips).collect()] == [4, 6, 8]


def test_tied_fares_rank_in_trip_order(trips, zones):
    got = sorted((r.fare_rank, r.source_row) for r in
                 analyses.top_trips_per_zone(trips, zones).collect() if r.pickup_location_id == 1)
    assert got == [(1, 4), (2, 6), (3, 2)]


def test_previous_day_revenue_respects_calendar_gaps(trips):
    got = {r.trip_date: r.prev_revenue for r in analyses.day_over_day(trips).collect()}
    assert got[dt.date(2024, 1, 7)] is None
    assert got[dt.date(2024, 1, 8)] == 50.0


def test_running_total_shares_a_total_between_tied_times(trips):
    got = _by_row(ordered.running_fare_total(trips), "running_total")
    assert got[1] == got[2] == 19.99


def test_seven_day_mean_counts_days_not_rows(trips):
    days = {r.trip_date: r for r in analyses.strong_revenue_days(trips).collect()}
    # Revenue: 1 Jan 19.99, 2 Jan 30, 7 Jan 50, 8 Jan 70 (+ later days); 8 Jan's window
    # holds 2, 7 and 8 January.
    assert days[dt.date(2024, 1, 8)].avg_revenue_7d == pytest.approx((30 + 50 + 70) / 3)


def test_weekday_week_start_and_midnights(trips):
    parts = {r.source_row: r for r in expressions.trip_time_parts(trips).collect()}
    assert parts[4].pickup_dow == 0 and parts[4].day_name == "Sunday"
    trunc = {r.source_row: r for r in expressions.trip_time_truncations(trips).collect()}
    assert trunc[4].trunc_week == dt.datetime(2024, 1, 1)
    shifts = {r.source_row: r for r in expressions.trip_time_shifts(trips).collect()}
    assert shifts[4].days_crossed == 1


def test_daylight_saving_gap_truncates_on_the_wall_clock(spark, trips):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("America/New_York", "UTC", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            trunc = {r.source_row: r for r in expressions.trip_time_truncations(trips).collect()}
            assert trunc[8].trunc_hour == dt.datetime(2024, 3, 10, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_concatenation_with_and_without_null_skipping(zones):
    from pyspark.sql import functions as F

    row = zones.filter("LocationID = 5").select(
        concat_skip_nulls(F.col("Zone"), F.lit(" - "), F.col("Borough")).alias("a"),
        concat_strict(F.col("Zone"), F.lit(" - "), F.col("Borough")).alias("b")).first()
    assert (row.a, row.b) == (" - Queens", None)


def test_flagship_groups_ids_sharing_a_name(trips, zones):
    got = {r.zone_name: (r.num_trips, r.total_revenue)
           for r in reports.top_revenue_zones(trips, zones).collect()}
    assert got == {"Manor Park": (5, 185.0), "Smith's Wharf": (1, 30.0)}


def test_payment_report_groups_by_code(trips):
    rows = reports.payment_distribution(trips).collect()
    assert len(rows) == 6
    unknown = [r.percentage for r in rows if r.payment_method == "Unknown"]
    assert unknown == [12.5, 12.5]


def test_zone_search_takes_wildcards_literally(spark):
    from fareflow.plans.relational import zone_name_search

    # Made-up zone names with LIKE wildcard characters and mixed case.
    rows = [(1, "Upper West"), (2, "UPPER X"), (3, "Up%per"), (4, "Park_Side"), (5, "a\\b Park"),
            (6, None)]
    zones = spark.createDataFrame(rows, "LocationID bigint, Zone string")

    def ids(prefix, text):
        return sorted(r.location_id for r in zone_name_search(zones, prefix, text).collect())

    assert ids("Upper", "Park") == [1, 4, 5]
    assert ids("Up%", "zzz") == [3]
    assert ids("zzz", "k_S") == [4]
    assert ids("a\\b", "zzz") == [5]


def test_only_zones_above_the_threshold_are_high_volume(trips):
    assert [tuple(r) for r in analyses.high_volume_zones(trips, more_than=3).collect()] == [(1, 4, 119.99, 119.99 / 4)]
    assert analyses.high_volume_zones(trips, more_than=4).count() == 0


def test_low_fares_are_left_out_before_the_mean_is_compared(trips):
    # Two riders: 10.00 is not above 10, and the mean of 30.00 is not above 30.
    found = {r.passenger_count: r.avg_fare for r in relational.pricey_passenger_counts(trips).collect()}
    assert found == {1: 50.0, 3: 50.0, 4: 65.01}
