"""Named views for ad hoc SQL.

The clean trips and the zones dimension are registered as session views named
``trips`` and ``zones`` (the loaded tables' names), so analysts can write
their own ``spark.sql`` over them. Views are lazy: each query is planned by
Catalyst against the underlying Parquet scans, with the same pruning and
pushdown as the DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareflow.plans.trips import load_trips, load_zones
from fareflow.sources.deliveries import read_monthly_trips
from fareflow.sources.ingest import read_zones_table
from fareflow.sources.zones import conform_zones

TRIPS_VIEW = "trips"
ZONES_VIEW = "zones"

# An example of the SQL users run over the views: trips and revenue per pickup borough.
BOROUGH_SUMMARY_SQL = """
SELECT z.borough, COUNT(*) AS num_trips, CAST(SUM(t.fare_amount) AS DOUBLE) AS revenue
FROM trips t LEFT JOIN zones z ON t.pickup_location_id = z.location_id
GROUP BY z.borough
"""


def register_views(trips: DataFrame, zones: DataFrame, trips_name: str = TRIPS_VIEW,
                   zones_name: str = ZONES_VIEW) -> None:
    """Register trips and zones as session views under the given names."""
    trips.createOrReplaceTempView(trips_name)
    zones.createOrReplaceTempView(zones_name)


def register_data_folder(spark: SparkSession, data_dir: str) -> None:
    """Register the clean trips and conformed zones of a data folder as views."""
    register_views(load_trips(spark, data_dir), conform_zones(load_zones(spark, data_dir)))


def register_loaded_tables(spark: SparkSession, table_root: str) -> None:
    """Register the trips and zones tables that a load of deliveries wrote under a folder as views."""
    register_views(read_monthly_trips(spark, f"{table_root}/trips"), read_zones_table(spark, f"{table_root}/zones"))


def run_ad_hoc_sql_over_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the views of a data folder and run the example borough summary over them."""
    register_data_folder(spark, data_dir)
    return spark.sql(BOROUGH_SUMMARY_SQL)


AD_HOC_SQL_OVER_TRIPS_SQL = """
SELECT z.Borough AS borough, COUNT(*) AS num_trips,
       CAST(SUM(CAST(t.fare_amount AS DECIMAL(12,2))) AS DOUBLE) AS revenue
FROM trip_records t LEFT JOIN zone_lookup z ON t.PULocationID = z.LocationID
WHERE fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100
  AND passenger_count >= 1 AND passenger_count <= 6
GROUP BY 1
"""
