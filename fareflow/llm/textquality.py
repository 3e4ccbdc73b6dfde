"""Document quality by histogram gradient-boosted trees.

Statistics of the whole text (shares of kinds of characters, word lengths,
repetition) are binned to bytes; boosted trees are grown level by level from
histograms of gradients, and flattened into arrays that are walked for a whole
batch at once. Trees are fitted on a bounded sample of the labelled rows; scoring
runs over all documents in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.staging import read_table
from fareflow.llm.textscan import span_hashes, text_blocks, word_bounds

#: At most about this many labelled documents are used to fit the trees.
SAMPLE_ROWS = 40_000
#: Documents are kept from this score on.
MIN_SCORE = 0.7
BINS = 64

#: Kinds of bytes whose shares are features.
BYTE_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789",
    "stop": b".,;:", "mark": b"!?", "symbol": b"#$%&*@^~+=_", "bar": b"|<>{}[]\\/", "quote": b"\"'`()-",
    "line": b"\n", "beyond_ascii": bytes(range(128, 256)),
}
FEATURES = (*BYTE_KINDS, "log_bytes", "log_words", "word_length", "distinct_words", "commonest_word",
            "repeated_next", "capital_starts", "symbol_ends", "bytes_per_line", "long_words")


def _table(members: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=np.uint8)
    table[list(members)] = 1
    return table


_KINDS = [_table(b) for b in BYTE_KINDS.values()]
_CAPITAL, _SYMBOL = _table(BYTE_KINDS["upper"]), _table(b"!?#$%&*@^~+=_|<>{}")


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """(texts, features) of a block of texts; an empty text has zeros."""
    def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total = np.zeros(len(values) + 1)
        np.cumsum(values, out=total[1:])
        return total[bounds[1:]] - total[bounds[:-1]]

    size = np.diff(offsets).astype(np.float64)
    starts, ends, first = word_bounds(data, offsets)
    count = np.diff(first).astype(np.float64)
    per_byte, per_word = np.maximum(size, 1), np.maximum(count, 1)
    columns = [sums(kind[data], offsets) / per_byte for kind in _KINDS]
    lines = columns[list(BYTE_KINDS).index("line")] * per_byte + 1
    lengths = ends - starts
    hashes = span_hashes(data, starts, ends)
    owner = np.repeat(np.arange(len(count)), np.diff(first))
    order = np.lexsort((hashes, owner))
    sorted_hash, sorted_owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (sorted_hash[1:] != sorted_hash[:-1]) | (sorted_owner[1:] != sorted_owner[:-1])
    runs = np.diff(np.append(np.flatnonzero(fresh), len(hashes)))
    most = np.zeros(len(count))
    np.maximum.at(most, sorted_owner[fresh], runs)
    again = np.zeros(len(hashes))
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    columns += [np.log1p(size), np.log1p(count), sums(lengths, first) / per_word,
                np.bincount(sorted_owner[fresh], minlength=len(count)) / per_word, most / per_word, sums(again, first) / per_word,
                sums(_CAPITAL[data[starts]], first) / per_word, sums(_SYMBOL[data[ends - 1]], first) / per_word,
                size / lines, sums(lengths > 15, first) / per_word]
    return np.stack(columns, axis=1)


@dataclass
class Trees:
    """Boosted trees as arrays of (tree, node); the children of node i are 2i + 1 and 2i + 2."""

    edges: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        binned = _binned(features, self.edges)
        total = np.full(len(features), self.base)
        rows = np.arange(len(features))
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            node = np.zeros(len(features), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (binned[rows, feature[node]] > cut[node])
            total += value[node]
        return 1 / (1 + np.exp(-total))


def _binned(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(e, x) for e, x in zip(edges, features.T)], axis=1).astype(np.uint8)


def fit_trees(features: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
              ridge: float = 2.0, least_rows: int = 10) -> Trees:
    """Fit boosted trees on logistic loss. Without rows, or with one label only, all scores are that label's share."""
    width = features.shape[1]
    share = float(np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3))
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = np.quantile(features, quantiles, axis=0).T if len(labels) else np.zeros((width, BINS - 1))
    nodes = 2 ** (depth + 1) - 1
    model = Trees(edges, np.zeros((trees, nodes), dtype=np.int64), np.full((trees, nodes), BINS, dtype=np.int64),
                  np.zeros((trees, nodes)), float(np.log(share / (1 - share))), depth)
    if not len(labels) or labels.min() == labels.max():
        return model
    binned = _binned(features, edges).astype(np.int64)
    slots = binned + np.arange(width) * BINS
    total = np.full(len(labels), model.base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(labels), dtype=np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            place = ((node - first)[:, None] * width * BINS + slots).ravel()
            g, h, n = (np.bincount(place, np.repeat(x, width), count * width * BINS).reshape(count, width, BINS).cumsum(axis=2)
                       for x in (gradient, curve, np.ones(len(labels))))
            rest = [x[:, :, -1:] - x for x in (g, h, n)]
            gain = g ** 2 / (h + ridge) + rest[0] ** 2 / (rest[1] + ridge) - g[:, :, -1:] ** 2 / (h[:, :, -1:] + ridge)
            gain[(n < least_rows) | (rest[2] < least_rows)] = 0
            flat = gain.reshape(count, -1)
            best = flat.argmax(axis=1)
            split = flat[np.arange(count), best] > 1e-9
            model.feature[t, first:first + count] = np.where(split, best // BINS, 0)
            model.cut[t, first:first + count] = np.where(split, best % BINS, BINS)
            node = 2 * node + 1 + (binned[np.arange(len(node)), model.feature[t][node]] > model.cut[t][node])
        leaf = node - (2 ** depth - 1)
        top, bottom = np.bincount(leaf, gradient, 2 ** depth), np.bincount(leaf, curve, 2 ** depth)
        model.value[t, 2 ** depth - 1:] = rate * top / (bottom + ridge)
        total += model.value[t][node]
    return model


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_blocks(batch.column("text")):
            yield pa.RecordBatch.from_arrays(
                [batch.column("label").slice(row, len(offsets) - 1), pa.array(list(text_features(data, offsets)), pa.list_(pa.float64()))],
                names=["label", "features"])


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Fit on (doc_id, text) and (doc_id, quality); rows without a label or with a null one are not used.

    At most about sample_rows labelled rows are drawn, by a hash of doc_id, so that
    the sample fits the driver whatever the size of the corpus.
    """
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    share = min(1.0, sample_rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select("doc_id", "text").join(known, "doc_id").select("label", "text").mapInArrow(_featured, "label double, features array<double>").toArrow()
    features = np.asarray(rows.column("features").combine_chunks().flatten()).reshape(-1, len(FEATURES))
    return fit_trees(features, np.asarray(rows.column("label")))


def score_quality(docs: DataFrame, model: Trees) -> DataFrame:
    """docs with a column ``quality_score``, from 0 to 1, higher for text like that labelled 1.

    Null and empty texts are scored from zero statistics. Other columns pass through.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.scores(text_features(data, offsets)) for _, data, offsets in text_blocks(batch.column(text))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                                             names=[*batch.schema.names, "quality_score"])
    text = docs.columns.index("text")
    schema = docs.schema
    return docs.mapInArrow(scan, type(schema)([*schema.fields]).add("quality_score", "double"))


def _held_out() -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def learned(spark: SparkSession, docs: DataFrame, data_dir: str) -> Trees:
    """The classifier fitted on the labelled documents outside the held-out quarter."""
    return fit_quality(docs, read_table(spark, data_dir, "labels").where(~_held_out()))


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether its label was held out of the fit."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs.select("doc_id", "text"), learned(spark, docs, data_dir))
    return scored.select("doc_id", _held_out().alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= MIN_SCORE).cast("int").alias("predicted"))
