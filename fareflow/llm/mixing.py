"""Mix sources to target weights with Efraimidis-Spirakis sampling.

Every source gets a token budget. Whole epochs over a source come first; what is
left of the budget is filled by weighted sampling without replacement: each
document draws the key -ln(u) / weight, and documents are taken in key order
until the budget is reached. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.llm.staging import read_table, stage

SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SEED = 17
#: Expected documents in one slice of a source's key range; slices are summed apart.
SLICE_ROWS = 4000


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def prose_weight(text: Column, size: Column) -> Column:
    """A quality weight from 0.05 to 1: lower the more symbols a text has for each word."""
    symbols = F.coalesce(F.regexp_count(text, F.lit(r"[#$%&*!|<>{}=\\]")), F.lit(0))
    return F.greatest(F.lit(0.05), 1 - symbols / F.greatest(size, F.lit(1)))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS,
                   share: float = 1.0, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """(source, source_rows, source_size, target) from (source, size) rows.

    Sources in code point order, null last, take the weights in turn and share
    the given part of all sizes. No target exceeds max_epochs times its source's
    size; the excess goes to the others by weight. With sources sorted by cap per
    unit of weight, the common level is the largest one found by capping a prefix.
    """
    sources = sizes.groupBy("source").agg(
        F.count("*").alias("source_rows"), F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    sources = sources.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    cap = F.col("source_size") * float(max_epochs)
    every = Window.partitionBy()
    by_cap = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(every) * share
             - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (sources.withColumn("level", level)
            .withColumn("level", F.max("level").over(every))
            .select("source", "source_rows", "source_size",
                    F.least(cap, F.greatest(F.lit(0.0), F.col("level") * F.col("weight"))).alias("target")))


def sample_mix(items: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = 1.0,
               max_epochs: float = MAX_EPOCHS, seed: int = SEED, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """How often each item is taken.

    items has (doc_id, source, size, weight); sizes are not null, weights are
    above 0. Returns (doc_id, source, size, source_size, target, epochs), epochs
    being the whole number of times the item is taken. A source's total misses its
    target by at most half of one item. Equal keys are ordered by doc_id; the draw
    depends on doc_id and seed alone, so reruns agree.

    A source of any size is summed in parallel: its key range is cut into slices of
    about slice_rows items, and each slice starts from the sum of those before it.
    Where to cut follows from the source's own weights, so a source of mostly low
    weights is cut as evenly as any other.
    """
    targets = source_targets(items, weights, share, max_epochs)
    spread = (items.groupBy("source", F.round(4 * F.log2("weight")).alias("band")).agg(F.count("*").alias("n"))
              .groupBy(F.col("source").alias("spread_source"))
              .agg(F.array_sort(F.collect_list(F.struct(F.pow(F.lit(2.0), F.col("band") / 4).alias("weight"), "n"))).alias("spread")))
    targets = targets.join(spread, F.col("source").eqNullSafe(F.col("spread_source"))).drop("spread_source")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    expected_before = F.aggregate("spread", F.lit(0.0), lambda s, w: s + w["n"] * (1 - F.exp(-w["weight"] * F.col("key"))))
    keyed = (items.withColumnRenamed("source", "item_source")
             .join(targets, F.col("item_source").eqNullSafe(F.col("source"))).drop("item_source")
             .withColumn("key", -F.log(uniform) / F.col("weight"))
             .withColumn("slice", F.floor(expected_before / slice_rows)).drop("spread")
             .withColumn("group", F.xxhash64(F.col("source").isNull(), "source")))
    starts = (keyed.groupBy("group", "slice").agg(F.sum("size").alias("slice_size"))
              .withColumn("start", F.sum("slice_size").over(
                  Window.partitionBy("group").orderBy("slice")) - F.col("slice_size"))
              .drop("slice_size"))
    within = Window.partitionBy("group", "slice").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    before = F.col("start") + F.sum("size").over(within) - F.col("size")
    whole = F.when(F.col("source_size") > 0,
                   F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    return (keyed.join(starts, ["group", "slice"])
            .withColumn("before", before).withColumn("whole", whole)
            .withColumn("epochs", F.col("whole") + F.when(
                (F.col("size") > 0) & (F.col("before") + F.col("size") / 2 <= rest), 1).otherwise(0))
            .select("doc_id", "source", "size", "source_size", "target", F.col("epochs").cast("long").alias("epochs")))


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size, weight) of documents, staged so that texts are read once."""
    sized = docs.select("doc_id", "source", "text", word_count(F.col("text")).alias("size"))
    return stage(sized.select("doc_id", "source", "size",
                              prose_weight(F.col("text"), F.col("size")).alias("weight")), "sizes")


def run_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each document, with its source's size and target."""
    mixed = sample_mix(measured(read_table(spark, data_dir, "documents")))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("epochs") * F.col("size")).alias("taken"))
