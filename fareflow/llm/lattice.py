"""Near-duplicate embeddings by E8 lattice hashing.

Each table projects the unit vectors to twice eight random directions and rounds each
eight to the nearest point of the E8 lattice, the densest packing in eight
dimensions; the two points name a cell. A vector also probes the two cells next to
its own, in which one of the points is the nearest of the lattice's other half.
Vectors that meet in a cell are compared in double precision, in blocks of bounded
size by matrix products. A link counts in the first table where its vectors meet, and
a block returns link counts and what connects its vectors, so rows grow with the
vectors and not with the square of a group's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.components import connected_components, connecting_pairs
from fareflow.llm.staging import read_table, stage
from fareflow.llm.textscan import mix

MIN_COSINE = 0.9
#: With these, a pair of cosine 0.9 misses every table with a chance of about 1 in 200, and closer pairs less often.
TABLES = 28
#: Lattice cells for each unit of length; larger: smaller cells, fewer candidates, more tables needed.
SCALE = 0.5
#: Vectors of a cell that one task compares with as many others; smaller cells share a task.
BLOCK_VECTORS = 1000
#: Vectors compared with a block at a time; bounds the memory that a block full of links takes.
CHUNK_VECTORS = 200
SEED = 7
#: Projections are sums of whole numbers, exact in any order, so that a vector's cells are the same wherever they are computed.
_UNIT_STEPS, _DIRECTION_STEPS = 2.0 ** 22, 2.0 ** 16


def _even_points(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum: where the sum is odd, the worst coordinate rounds the other way."""
    near = np.rint(x)
    error = (x - near).reshape(-1, 8)
    flat = near.reshape(-1, 8)
    odd = np.flatnonzero(flat.sum(axis=1) % 2 != 0)
    worst = np.abs(error[odd]).argmax(axis=1)
    flat[odd, worst] += np.where(error[odd, worst] >= 0, 1, -1)
    return flat.reshape(x.shape)


def lattice_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 point of each row of eight, and the nearest in the lattice's other half; both doubled."""
    whole, half = _even_points(x), _even_points(x - 0.5) + 0.5
    closer = (((x - whole) ** 2).sum(axis=-1) <= ((x - half) ** 2).sum(axis=-1))[..., None]
    return (2 * np.where(closer, whole, half)).astype(np.int64), (2 * np.where(closer, half, whole)).astype(np.int64)


def _units(column: pa.Array, rows: np.ndarray, size: int) -> np.ndarray:
    """Unit vectors in double precision of some rows, all of one size, of a list column without nulls."""
    values = np.asarray(column.take(pa.array(rows)).flatten()).astype(np.float64).reshape(-1, size)
    values /= np.abs(values).max(axis=1)[:, None]
    return values / np.sqrt((values ** 2).sum(axis=1))[:, None]


class _Cells:
    """The cells of unit vectors: (vectors, tables, 3), the vector's own cell first, then the two it probes."""

    def __init__(self, tables: int, scale: float, seed: int):
        self.tables, self.scale, self.seed = tables, scale, seed
        self.directions: dict[int, np.ndarray] = {}

    def __call__(self, units: np.ndarray) -> np.ndarray:
        size = units.shape[1]
        if size not in self.directions:
            drawn = np.random.default_rng([self.seed, size]).normal(size=(size, self.tables * 16))
            self.directions[size] = np.rint(drawn * self.scale * _DIRECTION_STEPS)
        places = np.rint(units * _UNIT_STEPS) @ self.directions[size] / (_UNIT_STEPS * _DIRECTION_STEPS)
        factors = (mix(np.arange(1, 17, dtype=np.uint64)) | np.uint64(1)).reshape(2, 8)
        near, beside = ((points.astype(np.uint64) * factors).sum(axis=-1) for points in lattice_points(places.reshape(-1, self.tables, 2, 8)))
        table = mix(np.arange(1, self.tables + 1, dtype=np.uint64) + np.uint64(size * 1000))
        cells = [near[..., 0] + near[..., 1], beside[..., 0] + near[..., 1], near[..., 0] + beside[..., 1]]
        return np.stack([mix(x + table) for x in cells], axis=-1).view(np.int64)


def _hashed(cells_of: _Cells):
    """Arrow function: size and cells of each vector."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 2000):
                batch = whole.slice(at, 2000)
                sizes = np.asarray(batch.column("embedding").value_lengths())
                for size in np.unique(sizes):
                    rows = np.flatnonzero(sizes == size)
                    cells = cells_of(_units(batch.column("embedding"), rows, int(size))).reshape(len(rows), -1)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array(rows)), pa.array(np.full(len(rows), size, dtype=np.int32)), pa.array(list(cells), pa.list_(pa.int64()))],
                        names=["id", "dims", "cells"])
    return scan


def _first_meetings(cells: np.ndarray, table: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs (a, b) of rows of cells meet in no earlier table."""
    left = np.arange(len(a))
    for t in range(table):
        one, other = cells[a[left], t], cells[b[left], t]
        left = left[~((one[:, :1] == other).any(axis=1) | (other[:, :1] == one).any(axis=1))]
    return left


def _compared(cells_of: _Cells, min_cosine: float):
    """Arrow function over one block: (a, null, links) for each linked vector and (a, b, 0) for pairs that connect them."""
    def compare(block: pa.Table) -> pa.Table:
        ids, cell, own, copies, second = (block.column(x).to_numpy() for x in ("id", "cell", "own", "copies", "second"))
        table, crossed = block.column("table")[0].as_py(), block.column("crossed")[0].as_py()
        vectors = block.column("embedding").combine_chunks()
        units = _units(vectors, np.arange(len(ids)), len(vectors[0]))
        rows = np.flatnonzero(~second) if crossed else np.arange(len(ids))
        others = np.flatnonzero(second) if crossed else rows
        names, first_row, name = np.unique(ids, return_index=True, return_inverse=True)
        links, near = np.zeros(len(names)), np.zeros((len(names), len(names)), dtype=bool)
        cells, known = np.empty((len(ids), cells_of.tables, 3), dtype=np.int64), np.zeros(len(ids), dtype=bool)
        for start in range(0, len(rows), CHUNK_VECTORS):
            a, b = np.nonzero(units[rows[start:start + CHUNK_VECTORS]] @ units[others].T >= min_cosine)
            a, b = rows[a + start], others[b]
            meet = (cell[a] == cell[b]) & (own[a] | own[b]) & (ids[a] != ids[b]) & (crossed | (a < b))
            a, b = a[meet], b[meet]
            a, b = np.where(own[a], a, b), np.where(own[a], b, a)
            fresh = np.zeros(len(ids), dtype=bool)
            fresh[a] = fresh[b] = True
            fresh &= ~known
            if fresh.any():
                cells[fresh] = cells_of(units[fresh])
                known |= fresh
            # Each may probe the other's own cell; then the pair counts where the smaller id is at home.
            twice = ~own[b] & (cells[b, table, :1] == cells[a, table, 1:]).any(axis=1) & (ids[a] > ids[b])
            a, b = a[~twice], b[~twice]
            first = _first_meetings(cells, table, a, b)
            a, b = name[a[first]], name[b[first]]
            links += np.bincount(a, copies[first_row[b]], len(names)) + np.bincount(b, copies[first_row[a]], len(names))
            near[a, b] = near[b, a] = True
        some = np.flatnonzero(links)
        linked, links = names[some], links[some]
        root, member = connecting_pairs(near[np.ix_(some, some)])
        return pa.table({"a": np.concatenate([linked, linked[root]]),
                         "b": pa.array(np.concatenate([linked, linked[member]]), pa.int64(), mask=np.arange(len(linked) + len(root)) < len(linked)),
                         "links": np.concatenate([links, np.zeros(len(root))]).astype(np.int64)})
    return compare


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, tables: int = TABLES,
                 scale: float = SCALE, seed: int = SEED, block: int = BLOCK_VECTORS) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of (vec_id, embedding).

    n_links counts the other vectors with at least min_cosine; component_id is the
    smallest vec_id reachable over such links. A vector that is null, empty, zero or
    holds a null or non-finite value links with nothing, and so do vectors of
    different length. Equal vectors are compared once and counted as often as they
    occur, so a vector repeated in a third of all rows costs as much as a single one.
    """
    value = F.col("embedding")
    usable = value.isNotNull() & (F.size(value) > 0) & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    kind = "array<float>" if dict(vectors.dtypes)["embedding"] == "array<float>" else "array<double>"
    sound = vectors.select("vec_id", value.cast(kind).alias("embedding")).where(F.coalesce(usable, F.lit(False)) & F.col("vec_id").isNotNull())
    groups = stage(sound.groupBy("embedding").agg(F.min("vec_id").cast("long").alias("id"), F.count("*").alias("copies")), "vectors")

    cells_of = _Cells(tables, scale, seed)
    hashed = stage(groups.select("id", "embedding").mapInArrow(_hashed(cells_of), "id long, dims int, cells array<long>"), "cells")
    visits = hashed.select("id", "dims", F.posexplode("cells").alias("at", "cell")).select(
        "id", "dims", "cell", (F.col("at") / 3).cast("int").alias("table"), (F.col("at") % 3 == 0).alias("own"))
    shared = visits.groupBy("cell").agg(F.count("*").alias("size"), F.max("own").alias("home")).where("size > 1 and home").drop("home")
    visits = stage(visits.join(shared, "cell"), "visits")

    # Cells of some size are cut into blocks, and each pair of blocks is a group; small cells of a table are put together.
    small = F.col("size") <= block // 4
    together = max(1, 2 * visits.count() // (tables * block))
    blocks = F.when(small, 1).otherwise(F.ceil(F.col("size") / block)).cast("int")
    part = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    paired = (visits.withColumn("blocks", blocks).withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("id", "cell", "own", "table", (F.col("part") != F.col("other")).alias("crossed"), (F.col("part") > F.col("other")).alias("second"),
                      F.struct("dims", "table", small.alias("small"), F.when(small, F.pmod("cell", F.lit(together))).otherwise(F.col("cell")).alias("cell"),
                               F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y")).alias("block")))
    found = stage(paired.join(groups, "id").groupBy("block").applyInArrow(_compared(cells_of, min_cosine), "a long, b long, links long"), "links")

    near = found.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("near"))
    labels = connected_components(found.where("b is not null").select("a", "b")).select(F.col("vertex").alias("id"), "component")
    classes = (groups.join(near, "id", "left").join(labels, "id", "left")
               .select("embedding", (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    members = sound.select("vec_id", "embedding").join(classes, "embedding").select(F.col("vec_id").alias("member"), "n_links", "component_id").distinct()
    return vectors.select("vec_id").join(members, F.col("vec_id") == F.col("member"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").cast("long").alias("component_id"))


def run_link_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every embedding its number of near duplicates, its component and whether it is the one to keep."""
    linked = link_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))
