"""Find stretches of text that repeat with a fixed period, and collapse them to one period.

A run is a stretch of words in which every word equals the word one period before, at least
min_repeats periods and min_length words long, that cannot be extended. Periods are handled by
octave, from b up to 2b. For an octave the text is cut into overlapping tiles, one around every
b-th word. A tile is solved on its own: Z-functions that start at its middle boundary tell for
all periods of the octave at once how far the text repeats to the right and to the left. The
resulting fragments are shuffled by document and period and stitched into whole runs.

Most tiles hold no repetition. A hash of the b words after each boundary, compared with that
of the b words one period on, finds the others without a loop, so the work on ordinary text
is a few numpy operations for every word and octave.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.staging import stage
from fareflow.llm.textscan import span_hashes, text_blocks, word_bounds

MIN_LENGTH = 24
MIN_REPEATS = 3
#: Multipliers that join the hashes of two neighbouring halves of a block of words.
_JOIN = np.uint64(0xD1342543DE82EF95)


def z_function(s: list) -> list[int]:
    """For each position of s the length of the longest common prefix of s and its rest from there."""
    n, left, right = len(s), 0, 0
    z = [0] * n
    z[0] = n
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and s[k] == s[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def _tile_fragments(words: np.ndarray, boundary: int, b: int, periods: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(period, start, end) around a boundary, for those of the periods that no shorter period explains.

    words[i] equals words[i + period] for start <= i < end. A fragment reaches at most
    2b words to the right of the boundary and b to the left.
    """
    ahead = z_function(words[boundary:boundary + 4 * b].tolist())
    before = words[max(0, boundary - b):boundary][::-1].tolist()
    behind = z_function([*before, -1, *words[max(0, boundary - b):boundary + 2 * b][::-1].tolist()])
    for p in periods.tolist():
        if any(p % q == 0 and ahead[q] >= p - q for q in _divisors(p, ahead, b)):
            continue
        at = len(before) + 1 + 2 * b - p
        yield p, boundary - behind[at], boundary + min(ahead[p], 2 * b)


def _divisors(p: int, ahead: list[int], b: int) -> range | tuple[int, ...]:
    """The periods below p that may explain it.

    From b on, the first 2b words have a shortest period, and a shorter period that
    explains p is a multiple of it.
    """
    if p < b:
        return range(1, p // 2 + 1)
    shortest = next((q for q in range(1, p // 2 + 1) if ahead[q] + q >= 2 * b), None)
    return () if shortest is None else (shortest,)


def fragments(words: np.ndarray, min_length: int, longest: int) -> np.ndarray:
    """Rows (period, start, end) that cover every run in an array of word hashes.

    longest is the number of words of the longest text in the array; texts must be
    separated by values that occur once.
    """
    b = 1 << max(0, ((min_length + 2) // 3).bit_length() - 1)
    blocks, size = words.astype(np.uint64), 1
    while size < b:
        blocks, size = blocks[:-size] * _JOIN + blocks[size:], 2 * size
    found, first = [], True
    while len(blocks) > b and (first or MIN_REPEATS * b <= longest):
        tiles = -(-len(blocks) // b)
        grid = np.zeros((tiles + 1) * b, dtype=np.uint64)
        grid[:len(blocks)] = blocks
        grid = grid.reshape(tiles + 1, b)
        same = grid[1:] == grid[:-1, :1]
        if first:
            shorter = grid[:-1] == grid[:-1, :1]
            shorter[:, 0] = False
            same = np.hstack([shorter, same])
        for tile in np.flatnonzero(same.any(axis=1)).tolist():
            periods = np.flatnonzero(same[tile]) + (0 if first else b)
            if tile * b + b <= len(words):
                found += _tile_fragments(words, tile * b, b, periods)
        if len(blocks) <= b:
            break
        blocks, b, first = blocks[:-b] * _JOIN + blocks[b:], 2 * b, False
    return np.array(found, dtype=np.int64).reshape(-1, 3)


def _scanned(min_length: int):
    """Arrow function: the words of each text joined by one space, and its fragments."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column("text")):
                starts, ends, first = word_bounds(data, offsets)
                counts = np.diff(first)
                # One value that occurs nowhere else follows each text.
                place = np.arange(len(starts)) + np.repeat(np.arange(len(counts)), counts)
                words = np.empty(len(starts) + len(counts), dtype=np.uint64)
                words[first[1:] + np.arange(len(counts))] = np.arange(len(counts), dtype=np.uint64)
                words[place] = span_hashes(data, starts, ends)
                found = fragments(words.view(np.int64), min_length, int(counts.max(initial=0)))
                text_start = first[:-1] + np.arange(len(counts))
                owner = np.searchsorted(text_start, found[:, 1], side="right") - 1
                order = np.argsort(owner, kind="stable")
                found, owner = found[order], owner[order]
                shift = text_start[owner]
                pieces = pa.StructArray.from_arrays(
                    [pa.array(found[:, 0]), pa.array(found[:, 1] - shift), pa.array(found[:, 2] - shift)], ["period", "start", "end"])
                borders = np.searchsorted(owner, np.arange(len(counts) + 1)).astype(np.int32)
                raw = data.tobytes()
                texts = [b" ".join(raw[a:z].split()) for a, z in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(counts)), pa.array(texts, pa.binary()).cast(pa.string()),
                     pa.array(counts.astype(np.int64)), pa.ListArray.from_arrays(pa.array(borders), pieces)],
                    ["doc_id", "text", "n_words", "fragments"])
    return scan


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: each text without the words that a run repeats after its first period."""
    for batch in batches:
        texts = []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
            words = text.encode().split()
            change = np.zeros(len(words) + 1, dtype=np.int64)
            for run in runs:
                change[run["start"] + run["period"]] += 1
                change[run["start"] + run["length"]] -= 1
            texts.append(b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]))
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.binary()).cast(pa.string()))


def stitched(parts: DataFrame, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """(row, start, length, period) of whole runs from (row, period, start, end) fragments that meet or overlap."""
    before = Window.partitionBy("row", "period").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("row", "period").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    fresh = F.coalesce((F.col("start") > F.max("end").over(before)).cast("int"), F.lit(1))
    whole = (parts.withColumn("fresh", fresh).withColumn("island", F.sum("fresh").over(upto))
             .groupBy("row", "period", "island").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    length = F.col("end") - F.col("start") + F.col("period")
    return whole.select("row", "start", length.alias("length"), "period").where(
        (F.col("length") >= min_length) & (F.col("length") >= F.col("period") * min_repeats))


def collapse_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """(doc_id, text, n_words, runs) for each row of docs: the collapsed text and the runs found.

    Words are separated by ASCII white space and compared whole, case included. text holds
    the kept words joined by one space: a word goes if any run contains it after that
    run's first period. runs holds (start, length, period) by start, then period, in words
    from 0. A null or empty text has no words, no runs and an empty text. Every row is
    handled on its own, also where doc_ids repeat or are null; other columns are ignored.
    min_repeats must be at least 3.
    """
    if min_repeats < MIN_REPEATS:
        raise ValueError(f"min_repeats must be at least {MIN_REPEATS}")
    kind = dict(docs.dtypes)["doc_id"]
    part = "struct<period:bigint,start:bigint,end:bigint>"
    scanned = stage(docs.select("doc_id", "text").mapInArrow(
        _scanned(min_length), f"doc_id {kind}, text string, n_words long, fragments array<{part}>")
        .withColumn("row", F.monotonically_increasing_id()), "scanned")
    some = F.size("fragments") > 0
    parts = scanned.where(some).select("row", F.inline("fragments"))
    runs = (stitched(parts, min_length, min_repeats).groupBy(F.col("row").alias("run_row"))
            .agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs")))
    none = F.array().cast("array<struct<start:bigint,length:bigint,period:bigint>>")
    ordered = F.transform("runs", lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period")))
    looked = scanned.where(some).join(runs, F.col("row") == F.col("run_row"), "left").select(
        "doc_id", "text", "n_words", F.coalesce(ordered, none).alias("runs"))
    schema = f"doc_id {kind}, text string, n_words long, runs array<struct<start:bigint,length:bigint,period:bigint>>"
    return scanned.where(~some).select("doc_id", "text", "n_words", none.alias("runs")).unionByName(
        looked.mapInArrow(_collapsed, schema))


def run_digest(collapsed: DataFrame) -> DataFrame:
    """One row per document with its number of runs, the run with most repeats, and digests of all runs and the text."""
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda a, r: F.when(
        r["length"] * a["period"] > a["length"] * r["period"], r).otherwise(a))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    milli: Column = F.expr("1000 * best.length div best.period")
    return collapsed.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        milli.alias("exponent_milli"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
