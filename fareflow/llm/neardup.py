"""Near-duplicate documents by MinHash.

A document is the set of its word shingles. Many universal hash functions each
keep their minimum over the set; bands of minima make buckets in which similar
sets meet. Within a bucket, members are compared with one leader first, which links
a group of any size with as many comparisons as it has members. In buckets that still
hold several components, a document too much of which no other one shares cannot link
and leaves; the others are compared in full with all that are not in the largest component, in blocks
of a few thousand sets by matrix products, and only what connects them is returned. Low bits of the minima screen the
leaders' candidates; the full sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.components import connected_components, connecting_pairs
from fareflow.llm.staging import read_table, stage
from fareflow.llm.textscan import mix, shingle_sets, text_blocks

SHINGLE_WORDS = 5
PERCENT = 80
HASHES = 128
BAND_HASHES = 5
#: Sets of a bucket that one task compares with as many others.
BLOCK_SETS = 2000
#: Shingles of at most this many sets in a block are counted pair by pair, others by matrix product.
RARE_OWNERS = 24
SEED = 11


def _hash_functions() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(SEED)
    return (rng.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1),
            rng.integers(0, 1 << 32, HASHES, dtype=np.uint32))


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """The minimum of every hash function over each non-empty set: (sets, HASHES)."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]]).astype(np.int64)
    out = np.empty((len(sets), HASHES), dtype=np.uint32)
    for i, (factor, shift) in enumerate(zip(*_hash_functions())):
        out[:, i] = np.minimum.reduceat(values * factor + shift, starts)
    return out


def _signatures(size: int):
    """Arrow function: set size, set hashes, sketch bits and band hashes of each text."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_hash", pa.list_(pa.int64())),
                        ("bits", pa.list_(pa.int64())), ("bands", pa.list_(pa.int64()))])
    bands = HASHES // BAND_HASHES
    factors = mix(np.arange(1, BAND_HASHES + 1, dtype=np.uint64)) | np.uint64(1)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column("text")):
                sets = shingle_sets(data, offsets, size)
                full = [i for i, s in enumerate(sets) if len(s)]
                columns = [[None] * len(sets) for _ in range(3)]
                if full:
                    low = minima([sets[i] for i in full])
                    bits = np.packbits((low & 1).astype(bool), axis=1).view(np.int64)
                    groups = low[:, :bands * BAND_HASHES].reshape(-1, bands, BAND_HASHES).astype(np.uint64)
                    keys = mix((groups * factors).sum(axis=2) + mix(np.arange(1, bands + 1, dtype=np.uint64))).view(np.int64)
                    for k, i in enumerate(full):
                        s = sets[i]
                        columns[0][i] = np.array([s.sum(), np.bitwise_xor.reduce(mix(s))]).view(np.int64)
                        columns[1][i], columns[2][i] = bits[k], keys[k]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(sets)).cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                     *(pa.array(c, pa.list_(pa.int64())) for c in columns)], schema=schema)
    return scan


def _similar(size: int, percent: int):
    """Arrow function: keep the pairs of texts whose full sets are similar enough."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, np.ndarray] = {}
        for batch in batches:
            keep = []
            for i, (a, b) in enumerate(zip(batch.column("a").to_pylist(), batch.column("b").to_pylist())):
                if b not in known:
                    known = {b: _text_set(batch.column("right"), i, size)}
                one, other = _text_set(batch.column("left"), i, size), known[b]
                both = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * both >= percent * (len(one) + len(other) - both))
            mask = pa.array(keep, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(mask), batch.column("b").filter(mask)], names=["a", "b"])
    return scan


def _text_set(column: pa.Array, row: int, size: int) -> np.ndarray:
    _, data, offsets = next(text_blocks(column.slice(row, 1)))
    return shingle_sets(data, offsets, size)[0]


def _may_link(percent: int) -> Column:
    """Whether sizes and sketch bits of (n, s) and (m, t) allow the similarity, six deviations wide."""
    share = (1 - percent / 100) / 2
    allowed = HASHES * share + 6 * (HASHES * share * (1 - share)) ** 0.5
    distance = sum((F.bit_count(F.get("s", F.lit(i)).bitwiseXOR(F.get("t", F.lit(i)))) for i in range(HASHES // 64)), F.lit(0))
    return (100 * F.least("n", "m") >= percent * F.greatest("n", "m")) & (distance <= allowed)


def _shingles(size: int):
    """Arrow function: (id, shingles) of each text."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column("text")):
                sets = [s.view(np.int64) for s in shingle_sets(data, offsets, size)]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(row, len(sets)), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])
    return scan


def _connections(percent: int):
    """Arrow function: (a, b) pairs that connect the sets of one pair of blocks as their links do."""
    def linked(sets: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(x) for x in sets], dtype=np.float32)
        owner = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
        _, column, owners = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        both = np.zeros((len(sets), len(sets)), dtype=np.float32)
        both[np.arange(len(sets)), np.arange(len(sets))] = sizes
        rare = np.flatnonzero((owners[column] > 1) & (owners[column] <= RARE_OWNERS))
        rare = rare[np.argsort(column[rare], kind="stable")]
        for step in range(1, RARE_OWNERS):
            pair = np.flatnonzero(column[rare[step:]] == column[rare[:-step]])
            one, other = owner[rare[pair]], owner[rare[pair + step]]
            np.add.at(both, (one, other), 1)
            np.add.at(both, (other, one), 1)
        common = owners > RARE_OWNERS
        keep = common[column]
        owner, column = owner[keep], (np.cumsum(common) - 1)[column[keep]]
        for start in range(0, int(column.max(initial=-1)) + 1, 4096):
            part = (column >= start) & (column < start + 4096)
            held = np.zeros((len(sets), 4096), dtype=np.float32)
            held[owner[part], column[part] - start] = 1
            product = held @ held.T
            np.fill_diagonal(product, 0)
            both += product
        return 100 * both >= percent * (sizes[:, None] + sizes - both)

    def connect(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        links = linked([x.values.to_numpy() for x in table.column("shingles")])
        root, member = connecting_pairs(links)
        return pa.table({"a": ids[root], "b": ids[member]})
    return connect


def _mixed(members: DataFrame) -> DataFrame:
    """Members of the buckets that hold several components, with the bucket's smallest set size."""
    several = members.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.min("n").alias("smallest"))
    return members.drop("smallest").join(several.where("x < y").select("bucket", "smallest"), "bucket")


def _largest_components(members: DataFrame) -> DataFrame:
    """Each bucket's largest component, and into how many blocks all members and those of the other components go."""
    parts = members.groupBy("bucket", "component").agg(F.count("*").alias("part")).groupBy("bucket").agg(
        F.sum("part").alias("whole"), F.max(F.struct("part", "component")).alias("main"))
    return parts.select("bucket", F.col("main.component").alias("largest"), F.ceil(F.col("whole") / BLOCK_SETS).alias("all_blocks"),
                        F.ceil((F.col("whole") - F.col("main.part")) / BLOCK_SETS).alias("other_blocks"))


def _meeting_places() -> Column:
    """The (bucket, x, y) block pairs that a member joins.

    Members of the largest component need not be compared with one another. So everyone has a
    block x and goes to all y, and members of other components also have a block y and go to all x.
    """
    def place(x: Column, y: Column) -> Column:
        return F.struct("bucket", x.alias("x"), y.alias("y"))

    def every(blocks: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)
    own_x, own_y = (F.pmod(F.xxhash64("id"), F.col(blocks)) for blocks in ("all_blocks", "other_blocks"))
    across = F.transform(every("other_blocks"), lambda y: place(own_x, y))
    along = F.transform(every("all_blocks"), lambda x: place(x, own_y))
    return F.when(F.col("component") == F.col("largest"), across).otherwise(F.array_union(across, along))


def _with_leaders(members: DataFrame, rank: Column) -> DataFrame:
    """Each member beside the member of its bucket that ranks highest, if they are in different components."""
    other = F.struct(F.col("id").alias("b"), F.col("n").alias("m"), F.col("s").alias("t"), F.col("component").alias("other"))
    leaders = members.groupBy("bucket").agg(F.max_by(other, F.struct(rank, -F.col("id"))).alias("leader")).select("bucket", "leader.*")
    return members.join(leaders, "bucket").where(F.col("component") != F.col("other"))


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of (doc_id, text).

    Links documents whose sets of ``size``-word shingles (ASCII letters
    lower-cased) have a Jaccard similarity of at least percent / 100; component_id is
    the smallest doc_id reachable. A text with fewer words is one shingle; null and
    empty texts, and rows with a null doc_id, link with nothing. Equal sets are
    compared once, however many documents share them.
    """
    signed = stage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _signatures(size), "doc_id long, n_shingles long, set_hash array<long>, bits array<long>, bands array<long>"), "signatures")
    sets = stage(signed.where("set_hash is not null and doc_id is not null").groupBy("set_hash").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("bits").alias("s"), F.first("bands").alias("bands")), "sets")
    members = sets.select("id", "n", "s", F.col("id").alias("component"), F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = stage(members.join(shared, "bucket"), "members")
    popular = members.groupBy("id").agg(F.sum("members").alias("popular"))
    texts = stage(docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(popular.select("id"), "id"), "texts")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs that are links; sets are compared in full."""
        pairs = pairs.where(_may_link(percent)).select(F.col("id").alias("a"), "b").distinct()
        both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("left")), "a")
                .join(texts.select(F.col("id").alias("b"), F.col("text").alias("right")), "b"))
        return stage(both.select("a", "b", "left", "right").mapInArrow(_similar(size, percent), "a long, b long"), "links")

    links = confirmed(_with_leaders(members.join(popular, "id"), F.col("popular")))
    labels = connected_components(links)
    apart = stage(_mixed(members.drop("component").join(labels.withColumnRenamed("vertex", "id"), "id", "left")
                         .withColumn("component", F.coalesce("component", "id"))), "apart")
    shingles = (texts.join(apart.select("id").distinct(), "id").select("id", "text")
                .mapInArrow(_shingles(size), "id long, shingles array<long>"))
    unshared = (shingles.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle")
                .agg(F.count("*").alias("owners"), F.min("id").alias("id")).where("owners = 1")
                .groupBy("id").agg(F.count("*").alias("unshared")))
    common = F.col("n") - F.coalesce("unshared", F.lit(0))
    partner = F.greatest("smallest", F.ceil(F.col("n") * percent / 100))
    apart = stage(_mixed(apart.join(unshared, "id", "left").where(100 * common >= percent * (F.col("n") + partner - common))), "apart")
    paired = apart.join(_largest_components(apart), "bucket").select("id", F.explode(_meeting_places()).alias("blocks"))
    found = paired.join(shingles, "id").groupBy("blocks").applyInArrow(_connections(percent), "a long, b long")
    labels = connected_components(links.unionByName(found))
    classes = sets.join(labels.withColumnRenamed("vertex", "id"), "id", "left").select("set_hash", F.coalesce("component", "id").alias("component"))
    return signed.join(classes, "set_hash", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents, with their columns, without those that repeat one with a smaller doc_id.

    Rows with a null doc_id stay.
    """
    repeats = near_duplicates(docs, size, percent).where("component_id < doc_id").select(F.col("doc_id").alias("repeat_id"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id")
    return rows.join(repeats, F.col("doc_id") == F.col("repeat_id"), "left_anti").select("row.*")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with 85% of their three-word shingles in common, and the one of each group to keep."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), size=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
