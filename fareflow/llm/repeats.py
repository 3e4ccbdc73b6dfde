"""Remove long strings that an earlier document already holds.

Every window of ``length`` bytes has an anchor: the 16-byte string in it with the
smallest hash. Equal windows have equal anchors, so only the surroundings of anchors
that several documents share can hold repeated strings, and whole equal surroundings
are settled by their hash. Where surroundings differ, a suffix array over just these
pieces decides. It is built column by column for all pieces at once: each round puts
one more symbol in front of every piece, and inserts the new suffixes into the sorted
collection by its Burrows-Wheeler transform while updating the common prefixes. The
number of rounds is the length of a piece, not of the longest document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.staging import read_table
from fareflow.llm.textscan import mix, prefix_hashes, run_hashes, text_blocks

LENGTH = 50
ANCHOR_BYTES = 16
#: Texts of about this many bytes are combined before anchors are sent to other executors.
COMBINE_BYTES = 24 << 20
#: Pieces sorted in one collection, but for an anchor with more of them.
COLLECTION_PIECES = 8000
#: Bytes of text whose strings are compared in one group.
BUCKET_BYTES = 16 << 20

_PACKED = "bucket int, docs binary, doc binary, position binary, anchor binary, around binary"
_PLACES = "doc_id long, position int, anchor long"


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """pick (minimum or maximum) over every run of width values."""
    span = 1
    while 2 * span <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return pick(values[:-rest], values[rest:]) if rest else values


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start, hash and hash of the surroundings of every anchor in a block of texts."""
    none = (np.zeros(0, dtype=np.int64),) * 2 + (np.zeros(0, dtype=np.uint64),) * 2
    if len(data) < length:
        return none
    sums = prefix_hashes(data)
    grams = run_hashes(sums, np.arange(len(data) - ANCHOR_BYTES + 1), ANCHOR_BYTES)
    window = length - ANCHOR_BYTES + 1
    least = _sliding(grams, window, np.minimum)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    crossing = owner[:len(least)] != owner[length - 1:]
    least[crossing] = 0
    padded = np.zeros(len(least) + 2 * (window - 1), dtype=np.uint64)
    padded[window - 1:window - 1 + len(least)] = least
    place = np.flatnonzero((_sliding(padded, window, np.maximum) == grams) & (grams > 0))
    text = owner[place]
    start = np.maximum(place - (length - ANCHOR_BYTES), offsets[text])
    end = np.minimum(place + length, offsets[text + 1])
    around = mix(run_hashes(sums, start, end - start) + ((place - start) * 1000 + end - start).astype(np.uint64))
    return text, place - offsets[text], grams[place], around


def _packed_bytes(values: np.ndarray, size: int) -> bytes:
    """The low size bytes of each value, all first bytes first, so that little-used ones compress."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T).tobytes()


def _unpacked(rows: list[bytes], size: int) -> list[np.ndarray]:
    """Inverse of _packed_bytes for each row."""
    out = []
    for row in rows:
        planes = np.frombuffer(row, dtype=np.uint8).reshape(size, -1)
        values = np.zeros((planes.shape[1], 8), dtype=np.uint8)
        values[:, :size] = planes.T
        out.append(values.view("<u8").ravel())
    return out


def _anchor_rows(length: int, buckets: int):
    """Arrow function: anchors packed by bucket; of equal surroundings only the smallest doc_id is sent on.

    The others are repeats whatever other executors find, and go to negative buckets.
    """
    def packed(bucket: int, doc: np.ndarray, position: np.ndarray, anchor: np.ndarray, around: np.ndarray) -> tuple:
        docs, number = np.unique(doc, return_inverse=True)
        return (bucket, docs.tobytes(), _packed_bytes(number, 4), _packed_bytes(position, 4),
                _packed_bytes(anchor >> np.uint64(32), 4), _packed_bytes(around, 7))

    def combined(found: list[tuple]) -> Iterator[pa.RecordBatch]:
        doc, position, anchor, around = (np.concatenate(x) for x in zip(*found))
        if not len(doc):
            return
        order = np.lexsort((doc, around))
        fresh = np.flatnonzero(np.append(True, np.diff(around[order]) != 0))
        first = np.repeat(doc[order][fresh], np.diff(np.append(fresh, len(order))))
        later = np.zeros(len(doc), dtype=bool)
        later[order] = doc[order] > first
        rows = [packed(-1 - int(anchor[0] % np.uint64(buckets)), *(x[later] for x in (doc, position, anchor, around)))] if later.any() else []
        doc, position, anchor, around = (x[~later] for x in (doc, position, anchor, around))
        bucket = (anchor % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            rows.append(packed(int(bucket[part[0]]), doc[part], position[part], anchor[part], around[part]))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 5)],
                                         names=["bucket", "docs", "doc", "position", "anchor", "around"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for row, data, offsets in text_blocks(batch.column("text")):
                text, *rest = anchors(data, offsets, length)
                found.append((ids[row + text], *rest))
                size += len(data)
                if size >= COMBINE_BYTES:
                    yield from combined(found)
                    found, size = [], 0
        if found:
            yield from combined(found)
    return scan


def _places(table: pa.Table) -> pa.Table:
    """Of one bucket, anchors that other documents share.

    Without an anchor value: all windows around it are in an earlier document. With
    one: the surroundings must be compared with others of the same anchor.
    """
    rows = table.to_pydict()
    docs = [np.frombuffer(x, dtype=np.int64) for x in rows["docs"]]
    doc = np.concatenate([d[x] for d, x in zip(docs, _unpacked(rows["doc"], 4))])
    position, anchor, around = (np.concatenate(_unpacked(rows[n], size)) for n, size in (("position", 4), ("anchor", 4), ("around", 7)))
    bucket = rows["bucket"][0]
    if bucket < 0:
        asked = np.zeros(len(doc), dtype=bool)
    else:
        order = np.lexsort((doc, around, anchor))
        doc, position, anchor, around = (x[order] for x in (doc, position, anchor, around))
        new_anchor = np.append(True, np.diff(anchor) != 0)
        starts = np.flatnonzero(new_anchor | np.append(True, np.diff(around) != 0))
        repeated = doc > np.repeat(doc[starts], np.diff(np.append(starts, len(doc))))
        groups = np.flatnonzero(new_anchor)
        sizes = np.diff(np.append(groups, len(doc)))
        mixed = np.repeat(np.add.reduceat(np.isin(np.arange(len(doc)), starts, assume_unique=True).astype(np.int64), groups) > 1, sizes)
        several = np.repeat(np.minimum.reduceat(doc, groups) < np.maximum.reduceat(doc, groups), sizes)
        keep = repeated | (mixed & several)
        doc, position, anchor, asked = doc[keep], position[keep], anchor[keep], ~repeated[keep]
    value = (np.int64(max(bucket, 0)) << 32) | anchor.astype(np.int64)
    return pa.table({"doc_id": doc, "position": position.astype(np.int32), "anchor": pa.array(value, mask=~asked)})


def _pieces(length: int):
    """Arrow function: the bytes around each asked anchor, filled up with 255 (never in UTF-8) beyond the text's ends."""
    before = length - ANCHOR_BYTES

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, places in zip(*(batch.column(c) for c in ("doc_id", "text", "places"))):
                data = b"\xff" * before + text.as_py().encode() + b"\xff" * length
                places = places.values
                at = places.field("position").to_numpy()
                pieces = [data[a:a + before + length] for a in at.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [places.field("anchor"), pa.array(np.full(len(at), doc_id.as_py())), pa.array(at - np.int32(before)), pa.array(pieces, pa.binary())],
                    names=["anchor", "doc_id", "start", "piece"])
    return cut


def sorted_columns(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sort strings of one length by ever longer suffixes; yields (order, common) after each round.

    symbols holds one string a row. A round puts one more symbol in front of every
    string's suffix. The suffixes that start with a symbol keep the order in which that
    symbol stood before the shorter ones, which is the collection's Burrows-Wheeler
    transform; common is how many symbols each suffix shares with the one sorted before
    it: one more than the smallest such number between their old places.
    """
    columns = np.ascontiguousarray(symbols.T)
    order = np.arange(len(symbols))
    common = np.zeros(len(symbols), dtype=np.uint8)
    for column in columns[::-1]:
        transform = column[order]
        moved = np.argsort(transform, kind="stable")
        same = np.flatnonzero(transform[moved[1:]] == transform[moved[:-1]]) + 1
        between = np.stack([moved[same - 1] + 1, moved[same] + 1], axis=1).ravel()
        longer = np.zeros(len(order), dtype=np.uint8)
        if len(same):
            longer[same] = np.minimum.reduceat(np.append(common, np.uint8(0)), between)[::2] + np.uint8(1)
        order, common = order[moved], longer
        yield order, common


def earlier_windows(symbols: np.ndarray, doc: np.ndarray, length: int) -> np.ndarray:
    """(string, window start): whether a string of a smaller doc holds the same window there."""
    width = symbols.shape[1]
    hits = np.zeros((len(symbols), width - length + 1), dtype=bool)
    for size, (order, common) in enumerate(sorted_columns(symbols), 1):
        if size >= length:
            classes = np.flatnonzero(np.append(True, common[1:] < length))
            owners = doc[order]
            earliest = np.repeat(np.minimum.reduceat(owners, classes), np.diff(np.append(classes, len(order))))
            hits[order, width - size] = owners > earliest
    return hits


def _compared(length: int):
    """Arrow function: runs of bytes whose windows an earlier document has around the same anchor."""
    def spans(pieces: pa.Array, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        width = 2 * length - ANCHOR_BYTES
        symbols = np.frombuffer(b"".join(pieces.to_pylist()), dtype=np.uint8).reshape(-1, width)
        hits = earlier_windows(symbols, doc, length)
        filled = symbols == 255
        hits &= ~(filled[:, :hits.shape[1]] | filled[:, length - 1:])
        edges = np.diff(np.pad(hits, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        piece, first = np.nonzero(edges == 1)
        last = np.nonzero(edges == -1)[1]
        return doc[piece], start[piece] + first, start[piece] + last - 1 + length

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("anchor").combine_chunks()
        anchor, doc, start = (table.column(c).to_numpy() for c in ("anchor", "doc_id", "start"))
        pieces = table.column("piece").combine_chunks()
        found, begin = [], 0
        for end in [*(np.flatnonzero(np.diff(anchor)) + 1).tolist(), len(anchor)]:
            if end - begin >= COLLECTION_PIECES or end == len(anchor):
                found.append(spans(pieces[begin:end], doc[begin:end], start[begin:end]))
                begin = end
        return pa.table({n: pa.array(np.concatenate(x), t) for n, x, t in zip(("doc_id", "start", "stop"), zip(*found), (pa.int64(), pa.int32(), pa.int32()))})
    return compare


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join overlapping spans and cut them out."""
    for batch in batches:
        sizes, runs, kept = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            data = (text.as_py() or "").encode()
            sizes.append(len(data))
            merged: list[dict] = []
            if spans.is_valid:
                start, stop = (spans.values.field(n).to_numpy() for n in ("start", "stop"))
                order = np.argsort(start, kind="stable")
                start, stop = start[order], np.maximum.accumulate(np.minimum(stop[order], len(data)))
                cuts = np.flatnonzero(start[1:] > stop[:-1]) + 1
                merged = [{"start": int(a), "stop": int(b)} for a, b in zip(start[np.append(0, cuts)], stop[np.append(cuts, len(stop)) - 1])]
            runs.append(merged)
            edges = [0, *(x for r in merged for x in (r["start"], r["stop"])), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(runs, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, removed, kept) for every (doc_id, text) row.

    Texts are UTF-8 bytes, so ``kept`` is binary: a cut may split a character. Removed
    is every byte of a string of ``length`` bytes that also starts in a document with a
    smaller doc_id, judged on the input. Nothing is removed from null and empty texts
    nor from rows with a null doc_id; rows with equal ids count as one document.
    """
    texts = docs.select("doc_id", "text")
    stored = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + stored // BUCKET_BYTES)
    if texts.schema["doc_id"].dataType.typeName() != "long":
        texts = texts.withColumn("doc_id", F.col("doc_id").cast("long"))
    named = texts.where("doc_id is not null and text is not null")
    other = texts.where("doc_id is null or text is null").withColumn("spans", F.lit(None).cast("array<struct<start:int,stop:int>>"))
    places = named.mapInArrow(_anchor_rows(length, buckets), _PACKED).groupBy("bucket").applyInArrow(_places, _PLACES)
    before = length - ANCHOR_BYTES
    asked = places.where("anchor is not null").groupBy("doc_id").agg(F.collect_list(F.struct("position", "anchor")).alias("places"))
    compared = (named.join(asked, "doc_id").select("doc_id", "text", "places")
                .mapInArrow(_pieces(length), "anchor long, doc_id long, start int, piece binary")
                .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(buckets))).applyInArrow(_compared(length), "doc_id long, start int, stop int"))
    spans = places.where("anchor is null").select(
        "doc_id", F.greatest(F.col("position") - before, F.lit(0)).alias("start"), (F.col("position") + length).alias("stop")).unionByName(compared)
    by_doc = spans.groupBy(F.col("doc_id").alias("span_id")).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    cut = named.join(by_doc, F.col("doc_id") == F.col("span_id"), "left").select("doc_id", "text", "spans")
    return cut.unionByName(other).mapInArrow(
        _without, "doc_id long, n_bytes long, removed array<struct<start:int,stop:int>>, kept binary")


def run_remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what stays."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["stop"] - r["start"])
    return cleaned.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"))
