"""What changed between two deliveries of the same records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delivery_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each distinct record whose number of copies differs, with copies_before and copies_after.

    Records are compared in all columns of old, which new must have too; NULL equals NULL. Setting
    each listed record's copies in the old delivery to copies_after gives the new one. Copies are
    counted where they are read, so a record delivered very often costs no more than others.
    """
    columns = [F.col(f"`{name}`") for name in old.columns]
    both = old.select(*columns, F.lit(1).alias("copies_before"), F.lit(0).alias("copies_after")).unionByName(
        new.select(*columns, F.lit(0).alias("copies_before"), F.lit(1).alias("copies_after")))
    return (both.groupBy(*columns).agg(F.sum("copies_before").alias("copies_before"), F.sum("copies_after").alias("copies_after"))
            .where("copies_before <> copies_after"))
