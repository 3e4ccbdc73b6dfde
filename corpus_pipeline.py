"""Prepare a text corpus for training: filter by quality, drop near duplicates and benchmark
passages, replace personal data, and mix the sources.

STAGES holds the steps in order. Each takes (spark, docs, data_dir) and returns a
DataFrame that is written as Parquet and read again as the next step's docs. All but
the last return the columns of docs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm import decontaminate, mixing, neardup, surrogates, textquality
from fareflow.llm.staging import read_table, stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = textquality.learned(spark, docs, data_dir)
    return textquality.score_quality(docs, model).where(F.col("quality_score") >= textquality.MIN_SCORE).drop("quality_score")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group of near duplicates."""
    return neardup.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with surrogates in place of personal data."""
    return surrogates.without_personal_data(docs, surrogates.configured_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes, with the number of epochs for each."""
    mixed = mixing.sample_mix(mixing.measured(docs)).where("epochs > 0").select(F.col("doc_id").alias("mixed_id"), "epochs")
    return docs.join(mixed, F.col("doc_id").eqNullSafe(F.col("mixed_id"))).drop("mixed_id")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for number, (_, step) in enumerate(STAGES):
        docs = stage(step(spark, docs, data_dir), f"stage-{number}")
    return docs
