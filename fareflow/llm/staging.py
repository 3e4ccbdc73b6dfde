"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareflow.session import new_work_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write df as Parquet under the shared folder and read it back.

    Cuts lineage: a lost executor costs a re-read, not a recomputation.
    """
    spark: SparkSession = df.sparkSession
    path = f"{new_work_dir(spark, 'llm')}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
