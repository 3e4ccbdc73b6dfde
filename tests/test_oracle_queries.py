"""Every query with a SQL statement of its result equals that SQL run by DuckDB.

Each case names the query's run function, its SQL, whether row order is part of
the result, and its column schema. Cases run on the sf0.01 tables and on the
small odd tables (NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

import pytest
from oracle import assert_matches_sql

from fareflow.plans import analyses as an
from fareflow.plans import ordered as od
from fareflow.plans import catalog as ct
from fareflow.plans import reports as rp
from fareflow.sources import ingest as ig
from fareflow.sources import layout as ly
from fareflow.sources import quality as qa
from fareflow.sources import zones as zn
from fareflow.streaming import ingest as si
from fareflow.streaming import rollups as ru

CASES = {
    "top_revenue_zones": (rp.run_top_revenue_zones, rp.TOP_REVENUE_ZONES_SQL, True,
                          "zone_name string, num_trips bigint, total_revenue double, "
                          "avg_fare double, avg_distance double"),
    "top_revenue_zones_by_borough": (rp.run_top_revenue_zones_by_borough,
                                     rp.TOP_REVENUE_ZONES_BY_BOROUGH_SQL, False,
                                     "borough string, zone_rank int, zone_name string, "
                                     "num_trips bigint, total_revenue double, avg_fare double, "
                                     "avg_distance double"),
    "table_counts": (rp.run_table_counts, rp.TABLE_COUNTS_SQL, False,
                     "table_name string, row_count bigint"),
    "trip_preview": (rp.run_trip_preview, rp.TRIP_PREVIEW_SQL, True,
                     "source_file string, source_row bigint, pickup_datetime timestamp_ntz, "
                     "passenger_count int, trip_distance decimal(12,2), fare_amount decimal(12,2), "
                     "tip_amount decimal(12,2), payment_type int"),
    "date_coverage": (rp.run_date_coverage, rp.DATE_COVERAGE_SQL, False,
                      "earliest_trip timestamp_ntz, latest_trip timestamp_ntz, days_of_data bigint"),
    "trip_summary": (rp.run_trip_summary, rp.TRIP_SUMMARY_SQL, False,
                     "total_trips bigint, avg_fare double, total_revenue double, "
                     "avg_distance double, avg_tip double"),
    "top_pickup_zones": (rp.run_top_pickup_zones, rp.TOP_PICKUP_ZONES_SQL, True,
                         "zone_name string, borough string, num_pickups bigint"),
    "payment_distribution": (rp.run_payment_distribution, rp.PAYMENT_DISTRIBUTION_SQL, True,
                             "payment_type int, payment_method string, num_trips bigint, "
                             "percentage double"),
    "busiest_zone_names": (rp.run_busiest_zone_names, rp.BUSIEST_ZONE_NAMES_SQL, True,
                           "zone_name string, trips bigint"),
}

TRIP_COLS = ("source_file string, source_row bigint, pickup_datetime timestamp_ntz, "
             "dropoff_datetime timestamp_ntz, pickup_location_id int, dropoff_location_id int, "
             "passenger_count int, trip_distance decimal(12,2), fare_amount decimal(12,2), "
             "tip_amount decimal(12,2), total_amount decimal(12,2), payment_type int")

CASES.update({
    "first_trips": (an.run_first_trips, an.FIRST_TRIPS_SQL, True,
                    "source_file string, source_row bigint, pickup_datetime timestamp_ntz, "
                    "fare_amount decimal(12,2)"),
    "total_paid": (an.run_total_paid, an.TOTAL_PAID_SQL, True,
                   "source_file string, source_row bigint, pickup_datetime timestamp_ntz, "
                   "fare_amount decimal(12,2), tip_amount decimal(12,2), total_paid decimal(13,2)"),
    "party_high_fares": (an.run_party_high_fares, an.PARTY_HIGH_FARES_SQL, True,
                         "source_file string, source_row bigint, pickup_datetime timestamp_ntz, "
                         "passenger_count int, fare_amount decimal(12,2)"),
    "party_fare_range": (an.run_party_fare_range, an.PARTY_FARE_RANGE_SQL, True, TRIP_COLS),
    "top_fares": (an.run_top_fares, an.TOP_FARES_SQL, True,
                  "source_file string, source_row bigint, pickup_datetime timestamp_ntz, "
                  "passenger_count int, trip_distance decimal(12,2), fare_amount decimal(12,2)"),
    "fare_statistics": (an.run_fare_statistics, an.FARE_STATISTICS_SQL, False,
                        "num_trips bigint, total_revenue double, avg_fare double, "
                        "min_fare double, max_fare double"),
    "by_passenger_count": (an.run_by_passenger_count, an.BY_PASSENGER_COUNT_SQL, True,
                           "passenger_count int, num_trips bigint, avg_fare double, "
                           "avg_distance double"),
    "payment_analysis": (an.run_payment_analysis, an.PAYMENT_ANALYSIS_SQL, True,
                         "payment_label string, num_trips bigint, avg_fare double, "
                         "avg_tip double, tip_pct double"),
    "high_volume_zones": (an.run_high_volume_zones, an.HIGH_VOLUME_ZONES_SQL, True,
                          "pickup_location_id int, num_trips bigint, total_revenue double, "
                          "avg_fare double"),
    "distance_categories": (an.run_distance_categories, an.DISTANCE_CATEGORIES_SQL, True,
                            "category string, num_trips bigint, avg_fare double"),
    "trips_with_zone": (an.run_trips_with_zone, an.TRIPS_WITH_ZONE_SQL, True,
                        "source_file string, source_row bigint, pickup_datetime timestamp_ntz, "
                        "zone_name string, borough string, fare_amount decimal(12,2)"),
    "trips_with_route": (an.run_trips_with_route, an.TRIPS_WITH_ROUTE_SQL, True,
                         "source_file string, source_row bigint, pickup_datetime timestamp_ntz, "
                         "pickup_zone string, dropoff_zone string, trip_distance decimal(12,2), "
                         "fare_amount decimal(12,2)"),
    "borough_top_zones": (an.run_borough_top_zones, an.BOROUGH_TOP_ZONES_SQL, True,
                          "borough string, zone_name string, num_trips bigint, avg_fare double, "
                          "total_revenue double"),
    "borough_flows": (an.run_borough_flows, an.BOROUGH_FLOWS_SQL, True,
                      "pickup_borough string, dropoff_borough string, num_trips bigint, "
                      "avg_fare double"),
    "zone_coverage": (an.run_zone_coverage, an.ZONE_COVERAGE_SQL, False,
                      "valid_zone_trips bigint, invalid_zone_trips bigint"),
    "above_average_fares": (an.run_above_average_fares, an.ABOVE_AVERAGE_FARES_SQL, True,
                            "source_file string, source_row bigint, pickup_datetime timestamp_ntz, "
                            "fare_amount decimal(12,2), above_avg double"),
    "above_average_fares_cte": (an.run_above_average_fares_cte, an.ABOVE_AVERAGE_FARES_CTE_SQL,
                                True, "source_file string, source_row bigint, "
                                "pickup_datetime timestamp_ntz, fare_amount decimal(12,2), "
                                "above_avg double"),
    "strong_revenue_days": (an.run_strong_revenue_days, an.STRONG_REVENUE_DAYS_SQL, True,
                            "trip_date date, num_trips bigint, revenue double, avg_trips_7d double, "
                            "avg_revenue_7d double"),
    "cumulative_trips": (an.run_cumulative_trips, an.CUMULATIVE_TRIPS_SQL, True,
                         "trip_date date, num_trips bigint, cumulative_trips bigint"),
    "day_over_day": (an.run_day_over_day, an.DAY_OVER_DAY_SQL, True,
                     "trip_date date, revenue double, prev_revenue double, change double, "
                     "pct_change double"),
    "zone_revenue_rank": (an.run_zone_revenue_rank, an.ZONE_REVENUE_RANK_SQL, True,
                          "revenue_rank int, zone_name string, borough string, "
                          "total_revenue double, num_trips bigint"),
    "top_trips_per_zone": (an.run_top_trips_per_zone, an.TOP_TRIPS_PER_ZONE_SQL, False,
                           "pickup_location_id int, zone_name string, source_file string, "
                           "source_row bigint, pickup_datetime timestamp_ntz, "
                           "fare_amount decimal(12,2), fare_rank int"),
    "profitable_routes": (an.run_profitable_routes, an.PROFITABLE_ROUTES_SQL, True,
                          "pickup_zone string, dropoff_zone string, total_revenue double, "
                          "num_trips bigint, avg_fare double"),
    "peak_hours": (an.run_peak_hours, an.PEAK_HOURS_SQL, True,
                   "day_name string, pickup_hour int, num_trips bigint, hour_rank int"),
    "zone_cohorts": (an.run_zone_cohorts, an.ZONE_COHORTS_SQL, False,
                     "cohort_week date, weeks_since int, active_zones bigint, num_trips bigint"),
})

CASES.update({
    "fare_row_numbers": (od.run_fare_row_numbers, od.FARE_ROW_NUMBERS_SQL, False,
                         "source_file string, source_row bigint, pickup_datetime timestamp_ntz, "
                         "fare_amount decimal(12,2), fare_rank bigint"),
    "passenger_fare_numbers": (od.run_passenger_fare_numbers, od.PASSENGER_FARE_NUMBERS_SQL, False,
                               "source_file string, source_row bigint, passenger_count int, "
                               "fare_amount decimal(12,2), rank_in_group bigint"),
    "running_fare_total": (od.run_running_fare_total, od.RUNNING_FARE_TOTAL_SQL, False,
                           "source_file string, source_row bigint, pickup_datetime timestamp_ntz, "
                           "fare_amount decimal(12,2), running_total double"),
    "neighbor_fares": (od.run_neighbor_fares, od.NEIGHBOR_FARES_SQL, False,
                       "source_file string, source_row bigint, pickup_datetime timestamp_ntz, "
                       "fare_amount decimal(12,2), prev_fare decimal(12,2), "
                       "next_fare decimal(12,2)"),
    "moving_avg_fare_trips": (od.run_moving_avg_fare_trips, od.MOVING_AVG_FARE_TRIPS_SQL, False,
                              "source_file string, source_row bigint, "
                              "pickup_datetime timestamp_ntz, fare_amount decimal(12,2), "
                              "moving_avg_7 double"),
})

LOADED = ("trip_id bigint, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
          "pickup_location_id int, dropoff_location_id int, passenger_count int, "
          "trip_distance decimal(12,2), fare_amount decimal(12,2), tip_amount decimal(12,2), "
          "total_amount decimal(12,2), payment_type int")

CASES.update({
    "quarantine_rejected_trips": (qa.run_quarantine_rejected_trips, qa.QUARANTINE_REJECTED_TRIPS_SQL,
                                  False, "source_file string, source_row bigint, reason string"),
    "late_trip_records": (qa.run_late_trip_records, qa.LATE_TRIP_RECORDS_SQL, False,
                          "source_file string, source_row bigint, file_month string, "
                          "tpep_pickup_datetime timestamp_ntz, months_off int"),
    "repeated_trip_records": (qa.run_repeated_trip_records, qa.REPEATED_TRIP_RECORDS_SQL, False,
                              "source_file string, source_row bigint, copies bigint"),
    "file_load_reconciliation": (qa.run_file_load_reconciliation, qa.FILE_LOAD_RECONCILIATION_SQL,
                                 False, "source_file string, rows_read bigint, clean_rows bigint, "
                                 "rejected_rows bigint, repeated_rows bigint, late_rows bigint"),
    "check_zone_keys": (qa.run_check_zone_keys, qa.CHECK_ZONE_KEYS_SQL, False,
                        "location_id bigint, n_rows bigint"),
    "load_zone_table": (zn.run_load_zone_table, zn.LOAD_ZONE_TABLE_SQL, False,
                        "location_id int, zone_name string, borough string, service_zone string"),
    "build_trip_tables": (ig.run_build_trip_tables, ig.BUILD_TRIP_TABLES_SQL, False, LOADED),
    "append_trip_month": (ig.run_append_trip_month, ig.APPEND_TRIP_MONTH_SQL, False, LOADED),
    "write_trips_clustered": (ly.run_write_trips_clustered, ly.WRITE_TRIPS_CLUSTERED_SQL, False,
                              "source_file string, source_row bigint, pickup_datetime timestamp_ntz, "
                              "pickup_location_id int, dropoff_location_id int, passenger_count int, "
                              "trip_distance decimal(12,2), fare_amount decimal(12,2), "
                              "tip_amount decimal(12,2), total_amount decimal(12,2), "
                              "payment_type int"),
    "stream_trip_ingest": (si.run_stream_trip_ingest, si.STREAM_TRIP_INGEST_SQL, False, TRIP_COLS),
    "stream_daily_revenue": (ru.run_stream_daily_revenue, ru.STREAM_DAILY_REVENUE_SQL, False,
                             "trip_date date, num_trips bigint, revenue double"),
    "ad_hoc_sql_over_trips": (ct.run_ad_hoc_sql_over_trips, ct.AD_HOC_SQL_OVER_TRIPS_SQL, False,
                              "borough string, num_trips bigint, revenue double"),
})


def _schema(df) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, sf001, name):
    run, sql, ordered, schema = CASES[name]
    df = run(spark, sf001)
    assert _schema(df) == schema
    assert_matches_sql(df, sf001, sql, ordered, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_on_odd_rows(spark, odd_dir, name):
    run, sql, ordered, _ = CASES[name]
    assert_matches_sql(run(spark, odd_dir), odd_dir, sql, ordered, name)
