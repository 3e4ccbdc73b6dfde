"""Pack tokenised documents into as few sequences of fixed capacity as possible, with a grouping genetic algorithm.

A solution is a set of sequences, and crossover works on whole sequences: the best filled
ones of one parent are put into the other, whose sequences that hold the same documents are
dissolved, and the documents left over go where they fit best. Documents of equal length are
interchangeable, so solutions are lists of lengths and documents are assigned at the end.

Documents are dealt evenly by length to islands of bounded size, which Spark works on in
parallel. Well-filled sequences of each island's best solution migrate to the next
island, where all islands having the same mix of lengths makes them useful. Sequences that stay
partly empty are packed anew in fewer islands, until one island holds them all.
"""

from __future__ import annotations

import random
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.llm.staging import read_table, stage
from fareflow.llm.tokens import encoder

CAPACITY = 1024
END_ID = 2
TOKENIZER = "$TOKENIZER_DIR/byte_bpe_50k.json"
#: Documents of one island, and of one bucket that is dealt to all islands in turn.
ISLAND_ITEMS = 4096
BUCKET_ITEMS = 1 << 20
POPULATION = 6
GENERATIONS = 12
MIGRATIONS = 2
#: Texts encoded at once; what they have in common is looked up once.
TEXT_BYTES = 1 << 23

Bin = tuple[int, ...]


def placed_best(bins: list[Bin], items: list[int], capacity: int) -> list[Bin]:
    """bins with each item, in the given order, put where the least room is left; new bins open where none fits."""
    filled = list(bins)
    room = sorted((capacity - size, i) for i, size in enumerate(map(sum, bins)) if size < capacity)
    for item in items:
        at = bisect_left(room, (item, -1))
        if at < len(room):
            left, i = room.pop(at)
        else:
            left, i = capacity, len(filled)
            filled.append(())
        filled[i] += (item,)
        if left > item:
            insort(room, (left - item, i))
    return filled


def _usable(bins: list[Bin], left: Counter) -> list[Bin]:
    """The bins, in order, whose items are all still left; takes them from left."""
    kept = []
    for b in bins:
        for taken, length in enumerate(b):
            if not left[length]:
                for length in b[:taken]:
                    left[length] += 1
                break
            left[length] -= 1
        else:
            kept.append(b)
    return kept


def _falling(items: Counter, rng: random.Random | None = None) -> list[int]:
    """The items from long to short; with a random source, in about that order."""
    return sorted(items.elements(), key=(lambda x: -x * rng.uniform(0.5, 1)) if rng else None, reverse=not rng)


def crossed(injected: list[Bin], host: list[Bin], items: Counter, capacity: int, rng: random.Random | None = None) -> list[Bin]:
    """A solution with the injected bins, the host's bins that share no item with them, and the rest fitted best."""
    left = Counter(items)
    bins = _usable(injected, left)
    bins += _usable(host, left)
    return placed_best(bins, _falling(left, rng), capacity)


def _cost(bins: list[Bin]) -> tuple[int, int]:
    """Fewer bins first, then bins filled as unevenly as possible, which leaves the most room in one place."""
    return len(bins), -sum(size * size for size in map(sum, bins))


def evolved(own: list[Bin], guests: list[Bin], capacity: int, rng: random.Random,
            population: int = POPULATION, generations: int = GENERATIONS) -> list[Bin]:
    """The best solution found for the items of own, never worse than own; stops early where none can be better."""
    items = Counter(length for b in own for length in b)
    total = sum(length * n for length, n in items.items())
    least = -(-total // capacity)
    fitted = placed_best([], _falling(items), capacity)
    people = [(_cost(bins), bins) for bins in (own, fitted)]

    def join(bins: list[Bin]) -> None:
        people.append((_cost(bins), bins))

    if guests:
        join(crossed(guests * (1 + len(own) // len(guests)), fitted, items, capacity))
    cost = itemgetter(0)
    best = min(people, key=cost)
    while len(best[1]) > least and len(people) < population:
        join(placed_best([], _falling(items, rng), capacity))
        best = min(best, people[-1], key=cost)
    for turn in range(generations * population):
        if len(best[1]) <= least:
            break
        (_, one), (_, other) = rng.sample(people, 2)
        ranked = sorted(one, key=sum, reverse=True)
        child = crossed(rng.sample(ranked[:len(ranked) // 2 + 1], len(ranked) // 4 + 1), other, items, capacity,
                        rng if turn % 2 else None)
        people.remove(max(people, key=cost))
        join(child)
        best = min(best, people[-1], key=cost)
    return best[1]


def _island(capacity: int, seed: int) -> Callable:
    """Arrow function over one island: its best solution, one row for each bin."""
    def solve(key: tuple, table: pa.Table) -> pa.Table:
        island = key[0].as_py()
        guest = table.column("guest").to_pylist()
        bins = [tuple(b) for b in table.column("lengths").to_pylist()]
        own = [b for b, g in zip(bins, guest) if not g]
        found = evolved(own, sorted(b for b, g in zip(bins, guest) if g), capacity, random.Random(f"{seed} {island}")) if own else []
        return pa.table({"island": pa.array([island] * len(found), pa.int64()), "bin": pa.array(range(len(found)), pa.int64()),
                         "lengths": pa.array([list(b) for b in found], pa.list_(pa.int32()))})
    return solve


def _solved(items: DataFrame, islands: int, capacity: int) -> DataFrame:
    """(island, bin, lengths) for (island, item, length) rows, after migrations between neighbouring islands."""
    room = F.aggregate("lengths", F.lit(capacity), lambda a, x: a - x)
    seen = items.select("island", F.array("length").alias("lengths"), F.lit(False).alias("guest"))
    for migration in range(MIGRATIONS + 1):
        # Islands are small but slow to solve, so they are spread by number, not by size.
        bins = stage(seen.repartition(islands, "island").groupBy("island").applyInArrow(_island(capacity, migration), "island long, bin long, lengths array<int>"), "bins")
        spare = bins.groupBy("island").agg(F.sum(room).alias("room")).where(F.col("room") >= capacity)
        if islands == 1 or spare.isEmpty():
            break
        elite = bins.where(room == 0).select(F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"), "lengths", F.lit(True).alias("guest"))
        seen = bins.select("island", "lengths", F.lit(False).alias("guest")).unionByName(elite)
    return bins


def _dealt(items: DataFrame, count: int, islands: int) -> DataFrame:
    """items with an island each, every length spread evenly over the islands."""
    bucket = F.pmod(F.xxhash64("item"), F.lit(-(-count // BUCKET_ITEMS)))
    turn = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("item"))
    return items.withColumn("bucket", bucket).withColumn(
        "island", F.pmod(turn + F.xxhash64("length", "bucket"), F.lit(islands)).cast("long")).drop("bucket")


def _assigned(items: DataFrame, bins: DataFrame) -> DataFrame:
    """(item, length, island, bin, offset, room): each item in a place of its length."""
    in_bin = Window.partitionBy("island", "bin")
    places = bins.select("island", "bin", F.posexplode("lengths").alias("at", "length")).withColumn(
        "offset", F.sum("length").over(in_bin.orderBy("at")) - F.col("length")).withColumn("filled", F.sum("length").over(in_bin))
    places = places.withColumn("turn", F.row_number().over(Window.partitionBy("island", "length").orderBy("bin", "at")))
    return items.withColumn("turn", F.row_number().over(Window.partitionBy("island", "length").orderBy("item"))).join(
        places, ["island", "length", "turn"]).select("item", "length", "island", "bin", "offset", "filled")


def pack(items: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """(item, sequence_id, offset) for (item, length) rows with distinct items and lengths from 1 to capacity.

    The items of a sequence follow one another from offset 0 without gaps. An item that fills a
    sequence alone gets one of its own, with a negative id.
    """
    items = items.select("item", F.col("length").cast("int").alias("length"))
    settled = items.where(F.col("length") == capacity).select("item", (-1 - F.col("item")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    pending, spare, spare_bins, level = items.where(F.col("length") < capacity), None, 0, 0
    while True:
        count = pending.count()
        islands = max(1, -(-count // ISLAND_ITEMS))
        dealt = stage(_dealt(pending, max(1, count), islands), "dealt")
        placed = stage(_assigned(dealt, _solved(dealt, islands, capacity)).select(
            "item", "length", "filled", (F.lit(level << 56) + F.col("island") * (1 << 20) + F.col("bin")).alias("sequence_id"),
            F.col("offset").cast("long").alias("offset")), "placed")
        partly, first = F.col("filled") < capacity, F.col("offset") == 0
        if spare is not None and placed.where(first).count() >= spare_bins:
            return settled.unionByName(spare)
        spare, spare_bins = placed.where(partly).select(settled.columns), placed.where(partly & first).count()
        settled = settled.unionByName(placed.where(~partly).select(settled.columns))
        if islands == 1 or spare_bins < 2:
            return settled.unionByName(spare)
        pending, level = placed.where(partly).select("item", "length"), level + 1


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in turn, of about TEXT_BYTES of text at once or a single longer text."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    edges = [0, *(np.flatnonzero(np.diff(size // TEXT_BYTES)) + 1).tolist(), batch.num_rows]
    return (batch.slice(start, end - start) for start, end in zip(edges, edges[1:]) if end > start)


def _cut(path: str, capacity: int, end_id: int):
    """Arrow function: each document's pieces with their ids."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).ids_of_texts
        for part in (part for batch in batches for part in _slices(batch)):
            ids, ends = encode(part.column("text"))
            ids = np.insert(ids, ends, end_id).astype("<u4")
            lengths = np.diff(ends, prepend=0) + 1
            pieces = -(-lengths // capacity)
            owner = np.repeat(np.arange(len(lengths)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            end = (lengths[owner] - 1) % capacity + 1 + piece * capacity
            start = np.maximum(end - capacity, 0)
            places = np.append(0, np.cumsum(end - start) * 4).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(end - start, pa.int64()), pa.BinaryArray.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(places), pa.py_buffer(ids)])],
                ["doc_id", "piece", "start", "length", "ids"])
    return cut


def cut_documents(docs: DataFrame, tokenizer: str = TOKENIZER, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, ids): documents as token ids, closed by end_id, in pieces of at most capacity.

    Only longer documents are cut; all their pieces but the first are full. A null text counts as
    empty and gives a piece with end_id alone. ids are little-endian unsigned 32-bit numbers. Rows
    with equal or null doc_ids are documents of their own; other columns are ignored.
    """
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        _cut(tokenizer, capacity, end_id), f"doc_id {kind}, piece int, start long, length long, ids binary")


def pack_documents(docs: DataFrame, tokenizer: str = TOKENIZER, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The pieces of all documents (see ``cut_documents``) with the sequence_id and offset where each belongs."""
    pieces = stage(cut_documents(docs, tokenizer, capacity, end_id).withColumn("item", F.monotonically_increasing_id()), "pieces")
    return pieces.join(pack(pieces.select("item", "length"), capacity), "item")


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, doc_ids, ids): the packed sequences themselves, ready for training."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.col("parts.doc_id").alias("doc_ids"), F.reduce("parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"])).alias("ids"))


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = stage(cut_documents(read_table(spark, data_dir, "documents")).withColumn("item", F.monotonically_increasing_id())
                   .select("*", F.crc32("ids").alias("ids_crc32")), "pieces").drop("ids")
    return pieces.join(pack(pieces.select("item", "length")), "item").select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
