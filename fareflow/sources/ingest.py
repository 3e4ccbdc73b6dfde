"""The trip load: clean, cap, number and store each month's trip records.

For each month, in order, the month's raw records are cleaned, the first
``cap`` clean records in (source_file, source_row) order are kept, and they are
numbered on from the largest trip id already loaded, so ids run 1..N densely in
(month, source_file, source_row) order. Each month is written by one job into
its own committed folder (``tablestore``), which makes a stopped load
resumable and a replaced table safe to read until its successor is complete.

Numbering and capping are distributed: repeated deliveries collapse into one
row with a count, a range-partitioned running sum of those counts gives each
record its first position, and records are expanded back into their copies.
No step gathers a month, a file or a group of copies into one task.

Months come from a callable ``month -> DataFrame of raw records``, so the same
load runs over one table of all records (selected by the month named in
``source_file``) or over separate monthly files.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.cleaning import conformed, is_clean
from fareflow.operators.ordering import (
    COPIES,
    collapse_copies,
    dense_numbers_with_max,
    expand_copies,
)
from fareflow.schema import TRIPS_SCHEMA, ZONE_FALLBACK, ZONE_LOOKUP
from fareflow.session import new_work_dir
from fareflow.sources import tablestore
from fareflow.sources.quality import file_month
from fareflow.sources.tables import read_trip_records, table_path
from fareflow.sources.zones import ZoneLoad, load_zone_table

LOG = logging.getLogger(__name__)

# Caps of the small example load; loads keep every clean record unless told otherwise.
FIRST_CAP = 100_000
LATER_CAP = 50_000
DEFAULT_YEAR = 2024
DEFAULT_MONTHS = 3

LOADED = "loaded"
SKIPPED = "skipped"

STATUS_SCHEMA = "month string, status string, rows_kept bigint"

MonthSource = Callable[[str], DataFrame]


class LoadFailed(RuntimeError):
    """The first month could not be loaded; the earlier tables are unchanged."""


class MonthMissing(LookupError):
    """A month has no source records."""


def is_damaged(err: Exception) -> bool:
    """Whether an error says that a source file is damaged, however often it is read."""
    return any(mark in str(err) for mark in ("is not a Parquet file", "expected magic number"))


def is_unusable(err: Exception) -> bool:
    """Whether a month cannot be loaded at all: missing files or columns, or damaged files.

    Other read errors, such as a lost connection, may pass and are no reason to leave a month out.
    """
    return isinstance(err, (MonthMissing, AnalysisException)) or is_damaged(err)


def months_of(year: int, n: int) -> list[str]:
    """'YYYY-01' .. 'YYYY-n' for n in 1..12."""
    if not 1 <= n <= 12:
        raise ValueError("months must be between 1 and 12")
    return [f"{year}-{m:02d}" for m in range(1, n + 1)]


def records_by_file_month(records: DataFrame) -> MonthSource:
    """Month source over one table of all raw records, by the month in ``source_file``.

    The month's text is also looked for as a plain substring, a filter that reaches
    the Parquet scan.
    """
    def source(month: str) -> DataFrame:
        found = records.filter(F.col("source_file").contains(month) & (file_month() == month))
        if found.isEmpty():
            raise MonthMissing(month)
        return found
    return source


def records_from_paths(spark: SparkSession, paths_by_month: dict[str, list[str]]) -> MonthSource:
    """Month source over separate monthly record files: month -> list of Parquet paths.

    A month without paths, or whose files cannot be read, fails when loaded
    and is reported as skipped (or fails the load if it is the first month).
    Files that do not carry ``source_file`` and ``source_row`` get them from
    their own name and row order.
    """
    def source(month: str) -> DataFrame:
        paths = paths_by_month.get(month)
        if not paths:
            raise MonthMissing(month)
        records = spark.read.parquet(*paths)
        places = {"source_file": "_metadata.file_name", "source_row": "_metadata.row_index"}
        return records.select("*", *[F.col(field).alias(name) for name, field in places.items()
                                     if name not in records.columns])
    return source


def numbered_month_with_count(raw: DataFrame, cap: int | None,
                              first_id: int) -> tuple[DataFrame, int]:
    """One month's clean records, capped and numbered ``first_id + 1, first_id + 2, ...``,
    with the number of rows kept.

    Keeps the first ``cap`` clean records in (source_file, source_row) order
    (all of them when ``cap`` is None); copies of a record are separate rows.
    """
    clean = raw.filter(is_clean()).select("source_file", "source_row", *conformed())
    records = collapse_copies(clean)
    order = [F.col("source_file"), F.col("source_row")]
    numbered, most, total = dense_numbers_with_max(records, order, weight=COPIES,
                                                   start_col="_start", with_total=True)
    if cap is not None:
        numbered = numbered.filter(F.col("_start") <= cap).withColumn(
            COPIES, F.least(F.col(COPIES), F.lit(cap) - F.col("_start") + 1))
    kept = total if cap is None else min(cap, total)
    rows = expand_copies(numbered, COPIES, "_start", "_pos", max_copies=most)
    out = rows.select((F.lit(first_id).cast("bigint") + F.col("_pos")).alias("trip_id"),
                      *[c.name for c in TRIPS_SCHEMA.fields if c.name != "trip_id"])
    return out, kept


def numbered_month(raw: DataFrame, cap: int | None, first_id: int) -> DataFrame:
    """One month's clean records, capped and numbered (see ``numbered_month_with_count``)."""
    return numbered_month_with_count(raw, cap, first_id)[0]


@dataclass
class TripLoad:
    """Outcome of a load: the trips and zones tables and a per-month status."""

    trips: DataFrame
    status: DataFrame
    version_dir: str
    zones: ZoneLoad | None = None
    months: list[tuple[str, str, int]] = field(default_factory=list)


def _write_month(spark: SparkSession, source: MonthSource, month: str, cap: int | None,
                 first_id: int, version_dir: str) -> int:
    path = f"{version_dir}/{tablestore.attempt_folder_name(month)}"
    rows, kept = numbered_month_with_count(source(month), cap, first_id)
    rows.write.mode("errorifexists").parquet(path)
    return kept


def _load_months(spark: SparkSession, source: MonthSource, months: list[str],
                 caps: list[int | None], version_dir: str, first_id: int,
                 must_load_first: bool) -> list[tuple[str, str, int]]:
    """Load months in order; one that is missing or unreadable is skipped with a warning.

    Any other error stops the load. The months before it stay committed, and a
    resumed load goes on from there.
    """
    status = []
    for i, (month, cap) in enumerate(zip(months, caps)):
        try:
            kept = _write_month(spark, source, month, cap, first_id, version_dir)
        except Exception as err:
            if not is_unusable(err):
                raise
            LOG.warning("month %s skipped: %s", month, str(err).splitlines()[0] if str(err) else type(err).__name__)
            if i == 0 and must_load_first:
                raise LoadFailed(f"first month {month} could not be loaded: {err}") from err
            status.append((month, SKIPPED, 0))
            continue
        first_id += kept
        status.append((month, LOADED, kept))
    return status


def _caps(n: int, first_cap: int | None, later_cap: int | None) -> list[int | None]:
    return [first_cap] + [later_cap] * (n - 1)


def _result(spark: SparkSession, version_dir: str, status: list, zones: ZoneLoad | None) -> TripLoad:
    trips = tablestore.read_months(spark, version_dir, TRIPS_SCHEMA)
    return TripLoad(trips, spark.createDataFrame(status, STATUS_SCHEMA), version_dir, zones, status)


def build_trip_tables(spark: SparkSession, source: MonthSource, trips_dir: str,
                      months: int = DEFAULT_MONTHS, year: int = DEFAULT_YEAR,
                      first_cap: int | None = None, later_cap: int | None = None,
                      zones: Callable[[], ZoneLoad] | None = None) -> TripLoad:
    """The whole load: zones (when given), then months 1..``months`` of ``year``.

    The trips table is written as a new version of ``trips_dir``; it replaces
    the earlier version only once its first month is committed. A first month
    that is missing or unreadable fails the load (``LoadFailed``) and leaves
    the earlier tables current; a later one is skipped and reported.
    """
    month_list = months_of(year, months)
    version_dir = tablestore.next_version_dir(spark, trips_dir)
    status = _load_months(spark, source, month_list, _caps(len(month_list), first_cap, later_cap),
                          version_dir, 0, must_load_first=True)
    # Only now, so that a failed load leaves the earlier zones table current too.
    zone_load = zones() if zones is not None else None
    return _result(spark, version_dir, status, zone_load)


def largest_trip_id(spark: SparkSession, version_dir: str | None) -> int:
    """Largest trip id of a trips table version; 0 when there is none or it is empty."""
    if version_dir is None:
        return 0
    top = tablestore.read_months(spark, version_dir, TRIPS_SCHEMA).agg(F.max("trip_id")).first()[0]
    return int(top or 0)


def append_trip_month(spark: SparkSession, source: MonthSource, trips_dir: str, month: str,
                      cap: int | None = None) -> tuple[DataFrame, tuple[str, str, int]]:
    """Append one month to the current trips table, numbering on from its largest id.

    Earlier months are not rewritten: the month is committed as a new folder of
    the current version. Returns the appended rows and the month's status; a
    month whose records cannot be read, or that is already loaded, is skipped
    and nothing is appended.
    """
    version_dir = tablestore.current_month_version(spark, trips_dir) \
        or tablestore.next_version_dir(spark, trips_dir)
    if month in tablestore.committed_months(spark, version_dir):
        return spark.createDataFrame([], TRIPS_SCHEMA), (month, SKIPPED, 0)
    first_id = largest_trip_id(spark, version_dir)
    status = _load_months(spark, source, [month], [cap], version_dir, first_id,
                          must_load_first=False)
    appended = tablestore.read_months(spark, version_dir, TRIPS_SCHEMA) \
        .filter(F.col("trip_id") > first_id)
    return appended, status[0]


def _usable(source: MonthSource, month: str) -> bool:
    try:
        source(month)
    except Exception as err:
        if not is_unusable(err):
            raise
        return False
    return True


def resume_trip_load(spark: SparkSession, source: MonthSource, trips_dir: str,
                     months: int = DEFAULT_MONTHS, year: int = DEFAULT_YEAR,
                     first_cap: int | None = None, later_cap: int | None = None,
                     zones: Callable[[], ZoneLoad] | None = None) -> TripLoad:
    """Finish a stopped load so that the table equals an uninterrupted load.

    Months committed by the stopped run are kept; a month it left partly
    written has no commit marker and is ignored, then loaded again under a new
    folder. New months are numbered on from the table's largest id. With no
    committed month at all, this is a fresh ``build_trip_tables``. So it is where a
    month was left out before and can be loaded now, as later ids depend on it.
    """
    month_list = months_of(year, months)
    version_dir = tablestore.current_month_version(spark, trips_dir)
    done = tablestore.committed_months(spark, version_dir) if version_dir else {}
    last_done = max((month_list.index(m) for m in done if m in month_list), default=-1)
    if last_done < 0 or any(_usable(source, m) for m in month_list[:last_done] if m not in done):
        return build_trip_tables(spark, source, trips_dir, months, year, first_cap, later_cap, zones)
    zone_load = zones() if zones is not None else None
    status = []
    for m in month_list[:last_done + 1]:
        kept = spark.read.schema(TRIPS_SCHEMA).parquet(done[m]).count() if m in done else 0
        status.append((m, LOADED if m in done else SKIPPED, kept))
    caps = _caps(len(month_list), first_cap, later_cap)[last_done + 1:]
    first_id = largest_trip_id(spark, version_dir)
    status += _load_months(spark, source, month_list[last_done + 1:], caps, version_dir,
                           first_id, must_load_first=False)
    return _result(spark, version_dir, status, zone_load)


def read_trips_table(spark: SparkSession, trips_dir: str) -> DataFrame:
    """The loaded trips table: every committed month of its current version."""
    version = tablestore.current_month_version(spark, trips_dir)
    if version is None:
        return spark.createDataFrame([], TRIPS_SCHEMA)
    return tablestore.read_months(spark, version, TRIPS_SCHEMA)


def read_zones_table(spark: SparkSession, zones_dir: str) -> DataFrame:
    """The loaded zones table: its current committed version."""
    return tablestore.read_current(spark, zones_dir)


# ---------------------------------------------------------------------------
# Runs over a data folder, writing into fresh folders of the shared work area


def zone_loader(spark: SparkSession, data_dir: str, zones_dir: str) -> Callable[[], ZoneLoad]:
    """A zone load over the lookup and fallback tables of a data folder, for ``zones=``."""
    def load() -> ZoneLoad:
        fallback = spark.read.parquet(table_path(data_dir, ZONE_FALLBACK))
        return load_zone_table(spark, table_path(data_dir, ZONE_LOOKUP), fallback, zones_dir)
    return load


def run_build_trip_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load zones and months 2024-01..2024-03 of a data folder; return the trips table."""
    work = new_work_dir(spark, "load")
    source = records_by_file_month(read_trip_records(spark, data_dir))
    result = build_trip_tables(spark, source, f"{work}/trips", first_cap=FIRST_CAP, later_cap=LATER_CAP,
                               zones=zone_loader(spark, data_dir, f"{work}/zones"))
    return result.trips


def run_load_every_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every clean record of months 2024-01..2024-03; return the trips table."""
    source = records_by_file_month(read_trip_records(spark, data_dir))
    return build_trip_tables(spark, source, f"{new_work_dir(spark, 'load')}/trips").trips


def run_resume_trip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load 2024-01 alone, as a load that then stops does, and resume it up to 2024-03."""
    work = new_work_dir(spark, "resume")
    source = records_by_file_month(read_trip_records(spark, data_dir))
    build_trip_tables(spark, source, f"{work}/trips", months=1, first_cap=FIRST_CAP)
    return resume_trip_load(spark, source, f"{work}/trips", first_cap=FIRST_CAP, later_cap=LATER_CAP).trips


def run_append_trip_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load 2024-01..2024-03, then append 2024-04; return the appended rows."""
    work = new_work_dir(spark, "append")
    source = records_by_file_month(read_trip_records(spark, data_dir))
    build_trip_tables(spark, source, f"{work}/trips", first_cap=FIRST_CAP, later_cap=LATER_CAP)
    appended, _ = append_trip_month(spark, source, f"{work}/trips", f"{DEFAULT_YEAR}-04", cap=LATER_CAP)
    return appended


def _load_sql(months: list[str], caps: list[int | None]) -> str:
    selects = []
    for i, (month, cap) in enumerate(zip(months, caps)):
        selects.append(f"""
  SELECT {i} AS m, * FROM (
    SELECT * FROM trip_records
    WHERE regexp_extract(source_file, '(\\d{{4}})-(\\d{{2}})', 0) = '{month}'
      AND fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100
      AND passenger_count >= 1 AND passenger_count <= 6
    ORDER BY source_file, source_row{f" LIMIT {cap}" if cap else ""})""")
    return "WITH k AS (" + "\n  UNION ALL".join(selects) + """
)
SELECT ROW_NUMBER() OVER (ORDER BY m, source_file, source_row) AS trip_id,
       tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       CAST(PULocationID AS INTEGER) AS pickup_location_id,
       CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       CAST(passenger_count AS INTEGER) AS passenger_count,
       CAST(trip_distance AS DECIMAL(12,2)) AS trip_distance,
       CAST(fare_amount AS DECIMAL(12,2)) AS fare_amount,
       CAST(tip_amount AS DECIMAL(12,2)) AS tip_amount,
       CAST(total_amount AS DECIMAL(12,2)) AS total_amount,
       CAST(payment_type AS INTEGER) AS payment_type
FROM k
"""


BUILD_TRIP_TABLES_SQL = _load_sql(months_of(DEFAULT_YEAR, DEFAULT_MONTHS),
                                  _caps(DEFAULT_MONTHS, FIRST_CAP, LATER_CAP))


LOAD_EVERY_TRIP_SQL = _load_sql(months_of(DEFAULT_YEAR, DEFAULT_MONTHS), [None] * DEFAULT_MONTHS)


def _append_sql() -> str:
    loaded = _load_sql(months_of(DEFAULT_YEAR, DEFAULT_MONTHS),
                       _caps(DEFAULT_MONTHS, FIRST_CAP, LATER_CAP))
    appended = _load_sql([f"{DEFAULT_YEAR}-04"], [LATER_CAP])
    return (f"WITH p AS (SELECT COALESCE(MAX(trip_id), 0) AS p FROM ({loaded})),\n"
            f"a AS ({appended})\n"
            "SELECT a.trip_id + p.p AS trip_id, a.* EXCLUDE (trip_id) FROM a, p")


APPEND_TRIP_MONTH_SQL = _append_sql()


def run_load_month_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load months 2024-01..2024-03 in full; return the per-month status."""
    work = new_work_dir(spark, "load_status")
    source = records_by_file_month(read_trip_records(spark, data_dir))
    return build_trip_tables(spark, source, f"{work}/trips").status


def _status_sql() -> str:
    parts = []
    for month in months_of(DEFAULT_YEAR, DEFAULT_MONTHS):
        parts.append(f"""
SELECT '{month}' AS month,
       CASE WHEN COUNT(*) > 0 THEN 'loaded' ELSE 'skipped' END AS status,
       CAST(COUNT(CASE WHEN fare_amount > 0 AND fare_amount < 500
            AND trip_distance > 0 AND trip_distance < 100 AND passenger_count >= 1
            AND passenger_count <= 6 THEN 1 END) AS BIGINT) AS rows_kept
FROM trip_records
WHERE regexp_extract(source_file, '(\\d{{4}})-(\\d{{2}})', 0) = '{month}'""")
    return "\nUNION ALL".join(parts)


LOAD_MONTH_STATUS_SQL = _status_sql()
