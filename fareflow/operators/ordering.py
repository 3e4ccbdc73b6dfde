"""Whole-table order without a single-task window.

A window with an ORDER BY but no PARTITION BY (global row numbers, running
totals, lag and lead, moving frames) makes Spark move every row into one task.
The functions here compute the same results with balanced, distributed work:

1. ``collapse_copies``: identical rows are interchangeable under any order, so
   they collapse into one row with a count first. Map-side partial aggregation
   shrinks a group of copies, however large, before anything is shuffled.
2. ``cumulative_sum``: rows are range-partitioned on the order and the
   partitioning is fixed by a reliable checkpoint. Per-partition totals form a
   table of at most (partitions + groups) rows; its prefix sums become offsets
   that are joined back, and each partition adds its own local running sum.
3. ``expand_copies``: a collapsed row is expanded back into its copies with
   consecutive positions. Rows with very many copies are first cut into chunks
   that are spread over tasks, so one record cannot overload one task.
4. ``framed``: for row frames (a moving mean of k rows) numbered rows are cut
   into fixed-size blocks; the few rows a frame needs from a neighbour block are
   copied into it ("halo" rows), the window runs per block, and the halo copies
   are dropped.
5. ``neighbour_values``: the previous and next value (lag and lead) need no
   numbering: a lag/lead within each range partition, plus each partition's
   first and last value carried across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from fareflow.operators.zonejoin import BROADCAST_ROW_LIMIT
from fareflow.session import ensure_checkpoint_dir

COPIES = "_copies"
PART = "_part"

# Rows per block for framed windows; frames must be narrower than a block.
BLOCK_ROWS = 1 << 20
# Copies expanded by one task at most; larger groups are spread over tasks.
COPY_CHUNK = 1 << 16


def collapse_copies(df: DataFrame, count_col: str = COPIES) -> DataFrame:
    """One row per distinct row, with the number of times it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def ranged(df: DataFrame, order: Sequence[Column | str], num_partitions: int | None = None,
           part_col: str = PART) -> DataFrame:
    """Range-partition ``df`` on ``order``, tag rows with their partition index, and
    checkpoint so every later use sees the same partitioning.

    Partition indexes then follow the order: every row of partition i sorts
    before every row of partition i + 1. Without ``num_partitions`` the count
    follows adaptive execution: it starts from the session's initial shuffle
    partition number and coalesces neighbouring ranges to the advisory
    partition size, so it grows with the data and ranges stay in order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    if num_partitions:
        spread = df.repartitionByRange(num_partitions, *order)
    else:
        spread = df.repartitionByRange(*order)
    return spread.withColumn(part_col, F.spark_partition_id()).checkpoint(eager=True)


def _running_sums(df: DataFrame, values: Sequence[str], order: Sequence[Column | str],
                  partition_by: Sequence[str], inclusive: bool, prefix: str,
                  num_partitions: int | None) -> tuple[DataFrame, Row]:
    """Running sums plus one row of statistics of the offsets table: its row count,
    and per value the largest value and the total."""
    partition_by = list(partition_by)
    parted = ranged(df, [*partition_by, *order], num_partitions)

    # Per-partition totals and their prefix sums: at most (partitions + groups)
    # rows, materialized once so that later uses neither recompute nor re-plan them.
    totals = parted.groupBy(PART, *partition_by).agg(
        *[F.sum(v).alias(f"_total_{v}") for v in values],
        *[F.max(v).alias(f"_max_{v}") for v in values])
    before = Window.partitionBy(*partition_by).orderBy(PART) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(PART, *partition_by, *[
        F.coalesce(F.sum(f"_total_{v}").over(before), F.lit(0)).alias(f"_offset_{v}")
        for v in values], *[f"_max_{v}" for v in values],
        *[f"_total_{v}" for v in values]).checkpoint(eager=True)

    end = 0 if inclusive else -1
    local = Window.partitionBy(PART, *partition_by).orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, end)
    with_local = parted.select("*", *[
        F.coalesce(F.sum(v).over(local), F.lit(0)).alias(f"_local_{v}") for v in values])

    # The offsets table has one row per (partition, group) present; its size is
    # read from the materialized table and checked before it is broadcast.
    stats = offsets.agg(F.count(F.lit(1)).alias("rows"),
                        *[F.max(f"_max_{v}").alias(f"max_{v}") for v in values],
                        *[F.sum(f"_total_{v}").alias(f"total_{v}") for v in values]).first()
    o = offsets.select(*[F.col(c).alias(f"_o{c}") for c in [PART, *partition_by]],
                       *[f"_offset_{v}" for v in values])
    if stats["rows"] <= BROADCAST_ROW_LIMIT:
        o = F.broadcast(o)
    # Group keys may be NULL, so they are matched null-safely.
    cond = F.col(PART) == F.col(f"_o{PART}")
    for c in partition_by:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_o{c}"))
    joined = with_local.join(o, cond, "inner")
    out = joined.select(*df.columns, *[
        (F.col(f"_offset_{v}") + F.col(f"_local_{v}")).alias(f"{prefix}{v}") for v in values])
    return out, stats


def cumulative_sum(df: DataFrame, values: Sequence[str], order: Sequence[Column | str],
                   partition_by: Sequence[str] = (), inclusive: bool = True,
                   prefix: str = "_cum_", num_partitions: int | None = None) -> DataFrame:
    """Running sums of ``values`` in ``order`` within each ``partition_by`` group.

    Rows must be unique on (partition_by, order), so that the order is total;
    collapse copies first. Adds ``{prefix}{value}`` for each value: the sum over
    rows up to and including (``inclusive``) or strictly before the row.
    """
    return _running_sums(df, values, order, partition_by, inclusive, prefix, num_partitions)[0]


def dense_numbers_with_max(df: DataFrame, order: Sequence[Column | str],
                           partition_by: Sequence[str] = (), weight: str = COPIES,
                           start_col: str = "_start", num_partitions: int | None = None,
                           with_total: bool = False):
    """``dense_numbers`` plus the largest ``weight`` of any row (0 when there are no rows),
    and with ``with_total`` also the sum of all weights.

    Both come from the small materialized table of per-partition totals.
    """
    numbered, stats = _running_sums(df, [weight], order, partition_by, False, "_before_",
                                    num_partitions)
    out = numbered.withColumn(start_col, F.col(f"_before_{weight}") + 1) \
        .drop(f"_before_{weight}")
    largest, total = int(stats[f"max_{weight}"] or 0), int(stats[f"total_{weight}"] or 0)
    if with_total:
        return out, largest, total
    return out, largest


def dense_numbers(df: DataFrame, order: Sequence[Column | str], partition_by: Sequence[str] = (),
                  weight: str = COPIES, start_col: str = "_start",
                  num_partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` within each group, each row taking ``weight`` numbers.

    ``start_col`` is the first number of a row; its copies take the following ones.
    """
    return dense_numbers_with_max(df, order, partition_by, weight, start_col, num_partitions)[0]


def expand_copies(df: DataFrame, count_col: str = COPIES, start_col: str = "_start",
                  position_col: str = "_pos", chunk: int = COPY_CHUNK,
                  max_copies: int | None = None) -> DataFrame:
    """Expand each row into ``count_col`` rows numbered ``start .. start + count - 1``.

    Rows with more than ``chunk`` copies are cut into chunks and shuffled to
    spread the expansion over tasks; ordinary rows expand where they are. When
    ``max_copies`` (the largest count, if known) is within ``chunk``, the
    expansion is a single in-place explode.
    """
    count = F.col(count_col)
    cols = [c for c in df.columns if c != count_col]
    in_place = F.explode(F.sequence(F.lit(0).cast("bigint"), count - 1)).alias("_k")

    if max_copies is not None and max_copies <= chunk:
        expanded = df.select(*cols, in_place)
    else:
        # Two branches read the rows; materialize them once instead of twice.
        ensure_checkpoint_dir(df.sparkSession)
        df = df.checkpoint(eager=True)
        small = df.filter(count <= chunk).select(*cols, in_place)
        big = df.filter(count > chunk).select(
            *cols, count.alias("_n"),
            F.explode(F.sequence(F.lit(0).cast("bigint"), count - 1, F.lit(chunk).cast("bigint")))
            .alias("_chunk_start"))
        big = big.repartition(F.col(start_col), F.col("_chunk_start"))
        big = big.select(*cols, F.explode(F.sequence(
            F.col("_chunk_start"), F.least(F.col("_chunk_start") + chunk, F.col("_n")) - 1))
            .alias("_k"))
        expanded = small.unionByName(big)
    return expanded.withColumn(position_col, F.col(start_col) + F.col("_k")).drop("_k")


def framed(df: DataFrame, position_col: str, preceding: int, following: int,
           block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Prepare numbered rows for a row-frame window that runs per block.

    Adds ``_block`` and ``_halo``: each row appears in its own block, and rows
    within ``preceding`` of a block's end (or ``following`` of its start) appear
    again, as halo rows, in the next (previous) block. A window partitioned by
    ``_block`` and ordered by ``position_col`` then sees every row it needs;
    keep the rows where ``_halo`` is false.
    """
    if preceding >= block_rows or following >= block_rows:
        raise ValueError("frame must be narrower than a block")
    pos = F.col(position_col) - 1
    block = F.floor(pos / block_rows).cast("bigint")
    offset = pos % block_rows
    targets = F.array(
        F.struct(block.alias("b"), F.lit(False).alias("h")),
        F.when(offset >= block_rows - preceding,
               F.struct((block + 1).alias("b"), F.lit(True).alias("h"))),
        F.when(offset < following,
               F.struct((block - 1).alias("b"), F.lit(True).alias("h"))),
    )
    exploded = df.select("*", F.explode(F.filter(targets, lambda t: t.isNotNull())).alias("_t"))
    return exploded.select(*df.columns, F.col("_t.b").alias("_block"), F.col("_t.h").alias("_halo"))


def block_window(position_col: str) -> Window:
    """The per-block window over rows prepared by ``framed``."""
    return Window.partitionBy("_block").orderBy(position_col)


def neighbour_values(df: DataFrame, order: Sequence[str], value: str, count_col: str = COPIES,
                     prev_col: str = "prev", next_col: str = "next",
                     num_partitions: int | None = None, chunk: int = COPY_CHUNK) -> DataFrame:
    """Expand collapsed rows into their copies, each with the previous and next value
    in ``order`` (ascending columns), as LAG and LEAD over the expanded rows give.

    Rows must be unique on ``order``. Copies of a row are adjacent, so only a
    row's first copy looks back to the row before and only its last copy looks
    ahead. Row-level lag and lead run within each range partition; each
    partition's first and last value (a table of one row per partition, a
    proven bound, broadcast) supply the neighbours across partition edges.
    """
    parted = ranged(df, [F.col(c) for c in order], num_partitions)
    key = F.struct(*[F.col(c) for c in order])
    boxed = F.struct(F.col(value).alias("v"))
    edges = parted.groupBy(PART).agg(F.min_by(boxed, key).alias("_first"),
                                     F.max_by(boxed, key).alias("_last"),
                                     F.max(count_col).alias("_most"))
    before = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(PART).rowsBetween(1, Window.unboundedFollowing)
    carried = edges.select(PART, "_most",
                           F.last("_last", ignorenulls=True).over(before).alias("_edge_prev"),
                           F.first("_first", ignorenulls=True).over(after).alias("_edge_next")) \
        .checkpoint(eager=True)
    most = carried.agg(F.max("_most")).first()[0] or 0

    w = Window.partitionBy(PART).orderBy(*order)
    local = parted.select("*", F.lag(boxed).over(w).alias("_lag"),
                          F.lead(boxed).over(w).alias("_lead"))
    joined = local.join(F.broadcast(carried.drop("_most")), PART)
    rows = joined.select(
        *df.columns,
        F.when(F.col("_lag").isNull(), F.col("_edge_prev.v")).otherwise(F.col("_lag.v"))
        .alias("_row_prev"),
        F.when(F.col("_lead").isNull(), F.col("_edge_next.v")).otherwise(F.col("_lead.v"))
        .alias("_row_next"),
        F.lit(0).cast("bigint").alias("_zero"), F.col(count_col).alias("_row_copies"))
    copies = expand_copies(rows, count_col, "_zero", "_copy_index", chunk=chunk, max_copies=most)
    first_copy = F.col("_copy_index") == 0
    last_copy = F.col("_copy_index") == F.col("_row_copies") - 1
    out_cols = [c for c in df.columns if c != count_col]
    return copies.select(
        *out_cols,
        F.when(first_copy, F.col("_row_prev")).otherwise(F.col(value)).alias(prev_col),
        F.when(last_copy, F.col("_row_next")).otherwise(F.col(value)).alias(next_col))
