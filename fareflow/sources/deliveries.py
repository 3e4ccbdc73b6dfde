"""Load monthly trip files as their provider delivers them, and replace single months.

Layouts drift between months: columns change their type, case and order, new ones appear, and
sometimes a needed one is missing. Columns are found by name whatever its case, cast to the
trips table's types, and all others are ignored. A month that is missing, damaged or lacks a
needed column is left out whole, with the reason. Any other error, such as a lost connection,
stops the load and leaves the table as it was, so no month is left out for a passing fault.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.functions.cleaning import TRIP_COLUMNS, conformed, is_clean
from fareflow.operators.zonejoin import BROADCAST_ROW_LIMIT
from fareflow.schema import TRIP_RECORDS, TRIPS_SCHEMA
from fareflow.session import ensure_checkpoint_dir, new_work_dir
from fareflow.sources import monthtable
from fareflow.sources.ingest import LOADED, SKIPPED, LoadFailed, is_damaged
from fareflow.sources.monthtable import Month
from fareflow.sources.quality import file_month
from fareflow.sources.tables import table_path
from fareflow.sources.zones import ZoneLoad

#: Columns that every delivery must have, in the spelling that the rest of the library uses.
NEEDED_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "passenger_count",
                  "trip_distance", "fare_amount", "tip_amount", "total_amount", "payment_type")
#: The trips table with the month of the delivery that each trip came in.
MONTHLY_TRIPS_SCHEMA = T.StructType([TRIPS_SCHEMA["trip_id"], T.StructField("file_month", T.StringType()),
                                     *[TRIPS_SCHEMA[name] for name in TRIP_COLUMNS]])
DELIVERY_STATUS_SCHEMA = "month string, status string, rows_kept bigint, reason string"
#: Rows of a file that are numbered together.
BLOCK_ROWS = 1 << 20
PLACE = ("_file", "_row")

DeliverySource = Callable[[str], DataFrame]


class UnusableDelivery(LookupError):
    """A month's delivery is missing, damaged or incomplete; the message says which."""


@dataclass(frozen=True)
class MonthStatus:
    """What became of one month: loaded with so many rows, or skipped for a reason."""

    month: str
    status: str
    rows_kept: int
    reason: str | None = None


@dataclass
class DeliveryLoad:
    """The trips table after a load, with the status of each month."""

    trips: DataFrame
    months: list[MonthStatus]
    zones: ZoneLoad | None = None

    @property
    def status(self) -> DataFrame:
        rows = [(m.month, m.status, m.rows_kept, m.reason) for m in self.months]
        return self.trips.sparkSession.createDataFrame(rows, DELIVERY_STATUS_SCHEMA)


def needed_columns(delivery: DataFrame) -> list[str]:
    """The delivery's own names of the needed columns; fails with those that it lacks."""
    names = {name.lower(): name for name in delivery.columns} | {name: name for name in delivery.columns}
    missing = [name for name in NEEDED_COLUMNS if name not in names and name.lower() not in names]
    if missing:
        raise UnusableDelivery(f"lacks {', '.join(missing)}")
    return [names.get(name, names.get(name.lower())) for name in NEEDED_COLUMNS]


def delivered_files(spark: SparkSession, paths: Mapping[str, str]) -> DeliverySource:
    """Deliveries in Parquet files or folders of their own, by month."""
    def source(month: str) -> DataFrame:
        if month not in paths:
            raise UnusableDelivery("not delivered")
        try:
            delivery = spark.read.parquet(paths[month])
        except AnalysisException as err:
            raise UnusableDelivery("not delivered") from err
        except Exception as err:
            if is_damaged(err):
                raise UnusableDelivery("damaged file") from err
            raise
        return delivery.select(*[F.col(f"`{own}`").alias(name) for own, name in zip(needed_columns(delivery), NEEDED_COLUMNS)], *_place())
    return source


def recorded_months(spark: SparkSession, path: str) -> DeliverySource:
    """Months out of one table of all trip records, by the month that each record's source_file names."""
    def source(month: str) -> DataFrame:
        records = spark.read.parquet(path).where(F.col("source_file").contains(month) & (file_month() == month))
        if records.isEmpty():
            raise UnusableDelivery("not delivered")
        return records.select(*NEEDED_COLUMNS, *_place())
    return source


def _place() -> list:
    """Each row's place in the files it is read from, which identifies it even among equal rows."""
    return [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]


def numbered_by_place(rows: DataFrame, first_id: int) -> tuple[DataFrame, int]:
    """rows with trip_id first_id + 1, first_id + 2, ... in the order of their files, and their number.

    Rows are counted in blocks of their files, and only these counts are put in order. Each
    block then numbers its own rows, so neither a sort of all rows nor a sample is needed.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.withColumn("_block", F.floor(F.col("_row") / BLOCK_ROWS))
    earlier = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy("_file", "_block").agg(F.count("*").alias("_size"))
              .withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).checkpoint())
    number, total = blocks.agg(F.count("*"), F.coalesce(F.sum("_size"), F.lit(0))).first()
    offsets = blocks.drop("_size")
    placed = rows.join(F.broadcast(offsets) if number <= BROADCAST_ROW_LIMIT else offsets, ["_file", "_block"])
    within = F.row_number().over(Window.partitionBy("_file", "_block").orderBy("_row"))
    return placed.withColumn("trip_id", F.lit(first_id) + F.col("_before") + within).drop(*PLACE, "_block", "_before"), total


def clean_month(delivery: DataFrame) -> DataFrame:
    """The delivery's clean records in the trips table's types; a passenger count must be a whole number."""
    whole = F.col("passenger_count") == F.floor("passenger_count")
    return delivery.where(is_clean() & whole).select(*PLACE, *conformed())


def _write(source: DeliverySource, trips_dir: str, month: str, first_id: int) -> Month:
    rows, total = numbered_by_place(clean_month(source(month)), first_id)
    rows = rows.withColumn("file_month", F.lit(month)).select(*MONTHLY_TRIPS_SCHEMA.names)
    return Month(monthtable.write_month(rows, trips_dir, month), total, first_id + total)


def _attempt(source: DeliverySource, trips_dir: str, month: str, first_id: int) -> tuple[Month | None, MonthStatus]:
    try:
        written = _write(source, trips_dir, month, first_id)
    except UnusableDelivery as err:
        return None, MonthStatus(month, SKIPPED, 0, str(err))
    except Exception as err:
        if is_damaged(err):
            return None, MonthStatus(month, SKIPPED, 0, "damaged file")
        raise
    return written, MonthStatus(month, LOADED, written.rows)


def load_deliveries(spark: SparkSession, source: DeliverySource, months: list[str], trips_dir: str,
                    zones: Callable[[], ZoneLoad] | None = None) -> DeliveryLoad:
    """Load months in order as the whole trips table, each clean record once for each time it was delivered.

    Trip ids run from 1 without gaps, earlier months first. Readers see the new table once all months
    are written. If the first month cannot be used, the load fails and the earlier trips and
    zones stay; a later one is skipped and reported. zones writes the zones table.
    """
    before = monthtable.current_manifest(spark, trips_dir)
    written, statuses, last_id = {}, [], 0
    for month in months:
        entry, status = _attempt(source, trips_dir, month, last_id)
        if entry is None and not statuses:
            raise LoadFailed(f"first month {month}: {status.reason}")
        statuses.append(status)
        if entry is not None:
            written[month], last_id = entry, entry.last_id
    zone_load = zones() if zones is not None else None
    monthtable.commit(spark, trips_dir, before, written)
    return DeliveryLoad(read_monthly_trips(spark, trips_dir), statuses, zone_load)


def replace_month(spark: SparkSession, source: DeliverySource, month: str, trips_dir: str) -> DeliveryLoad:
    """Put a new delivery of one month in the place of the old one, or add a month.

    Other months are neither read nor written, and their trips keep their ids; the month's own
    follow the largest of these, so a second run gives the same table. If the delivery
    cannot be used, the old month stays and the status says why.
    """
    before = monthtable.current_manifest(spark, trips_dir)
    entry, status = _attempt(source, trips_dir, month, before.last_id(without=month))
    if entry is not None:
        monthtable.commit(spark, trips_dir, before, {**before.months, month: entry})
    return DeliveryLoad(read_monthly_trips(spark, trips_dir), [status])


def read_monthly_trips(spark: SparkSession, trips_dir: str) -> DataFrame:
    """The trips of all months that are loaded now."""
    return monthtable.read_table(spark, trips_dir, MONTHLY_TRIPS_SCHEMA)


def run_replace_trip_month(spark: SparkSession, data_dir: str, month: str = "2024-02") -> DataFrame:
    """Load all months of a data folder's trip records, then replace one by its new delivery; return the trips table."""
    trips_dir = f"{new_work_dir(spark, 'replace')}/trips"
    records = table_path(data_dir, TRIP_RECORDS)
    months = [r[0] for r in spark.read.parquet(records).select(file_month().alias("month")).where("month is not null").distinct().orderBy("month").collect()]
    load_deliveries(spark, recorded_months(spark, records), months, trips_dir)
    delivery = table_path(data_dir, f"delivery_{month.replace('-', '_')}")
    return replace_month(spark, delivered_files(spark, {month: delivery}), month, trips_dir).trips
