"""Continuous trip ingest that delivers each record once, although the provider repeats records.

Records arrive month by month, so a record's copies come while its month, or the next one, is still
arriving. The month in a file's name therefore serves as event time: once records of later months
have been seen, the identities of earlier months are forgotten, and what the stream remembers does
not grow for ever. Pickup times, which may be years off, decide nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareflow.plans.trips import IDENTITY, clean_trips
from fareflow.session import new_work_dir
from fareflow.sources.quality import file_month
from fareflow.streaming.ingest import TRIP_FILES, trip_record_stream

#: How long after the start of its month a record's copies are known: over the end of the next month.
REMEMBERED = "62 days"

#: The records remembered are kept on the executors' disks; two months of them need not fit into memory.
ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def trips_once(records: DataFrame, remembered: str = REMEMBERED) -> DataFrame:
    """Clean trips of a stream of raw records, each (source_file, source_row) once, with its first copy."""
    month = F.to_timestamp(F.concat(file_month(), F.lit("-01")), "yyyy-MM-dd")
    return (clean_trips(records).withColumn("_month", month).withWatermark("_month", remembered)
            .dropDuplicates([*IDENTITY, "_month"]).drop("_month"))


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """The session with these settings, which are put back afterwards."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def start_trips_once(spark: SparkSession, source_dir: str, trips_path: str, checkpoint: str, pattern: str = TRIP_FILES,
                     once: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start appending each clean trip of arriving files to trips_path when its first copy arrives.

    The checkpoint holds the files read and the records remembered, so a restart neither loses nor
    repeats a trip. With ``once`` the query stops when all files present are read.
    """
    trips = trips_once(trip_record_stream(spark, source_dir, pattern, max_files_per_trigger))
    writer = trips.writeStream.format("parquet").outputMode("append").option("path", trips_path).option("checkpointLocation", checkpoint)
    with _settings(spark, ON_DISK):  # A query keeps the settings it was started with.
        return (writer.trigger(availableNow=True) if once else writer).start()


def run_stream_trips_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the data folder's trip record files into a fresh trips table and return it."""
    work = new_work_dir(spark, "stream_once")
    start_trips_once(spark, data_dir, f"{work}/trips", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/trips")
