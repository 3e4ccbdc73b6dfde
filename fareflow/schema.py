"""Schemas, table names and the fixed code lists of the trip data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw inputs, one Parquet table each under a data folder.
TRIP_RECORDS = "trip_records"
ZONE_LOOKUP = "zone_lookup"
ZONE_FALLBACK = "zone_fallback"

MONEY = T.DecimalType(12, 2)
MONEY_TYPE = "decimal(12,2)"

# The loaded trips table: one row per clean trip, numbered 1..N.
TRIPS_SCHEMA = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("dropoff_datetime", T.TimestampNTZType()),
    T.StructField("pickup_location_id", T.IntegerType()),
    T.StructField("dropoff_location_id", T.IntegerType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", MONEY),
    T.StructField("fare_amount", MONEY),
    T.StructField("tip_amount", MONEY),
    T.StructField("total_amount", MONEY),
    T.StructField("payment_type", T.IntegerType()),
])

# The zones dimension in its loaded form.
ZONES_SCHEMA = T.StructType([
    T.StructField("location_id", T.IntegerType()),
    T.StructField("zone_name", T.StringType()),
    T.StructField("borough", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

# Columns the zone lookup file must carry, with its original header names.
ZONE_LOOKUP_COLUMNS = ("LocationID", "Zone", "Borough", "service_zone")

# Payment codes and their labels in the load's payment report (other codes: Unknown).
PAYMENT_METHODS = {1: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Dispute"}
PAYMENT_METHOD_OTHER = "Unknown"

# Payment groups of the payment analysis (codes other than 1 and 2, and NULL: Other).
PAYMENT_LABELS = {1: "Credit", 2: "Cash"}
PAYMENT_LABEL_OTHER = "Other"

# Weekday names, Monday first, the order weekday reports use.
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
