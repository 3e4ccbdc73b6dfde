"""Find benchmark passages in documents by winnowing.

Both sides are cut into k-grams of words and hashed; of each window of
consecutive k-grams the smallest hash (the leftmost of equals) is kept as a
fingerprint. Two texts that share ``length`` words in a row always keep a common
fingerprint there, so joining fingerprints misses no such passage. Each match
names a diagonal, document position minus benchmark position, along which the
words themselves are then compared. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.staging import read_table, stage

PASSAGE_WORDS = 10
GRAM_WORDS = 5
#: Benchmark fingerprints up to this number are sent to every executor (about 32 bytes each).
BROADCAST_ROWS = 500_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A fingerprint is 33 bits of hash above 31 bits of position, so that equal hashes sort by position.
_POSITION_BITS = 31


def words(text: Column) -> Column:
    """Lower-cased (A-Z only) runs of ASCII letters, digits and non-ASCII characters; null has none."""
    plain = F.octet_length(text) == F.char_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _gram_codes(hashes: Column, size: int) -> Column:
    """One long for each run of size words: hash bits above the run's position."""
    def code(i: Column) -> Column:
        gram = F.xxhash64(*[F.get(hashes, i + j) for j in range(size)])
        return F.shiftleft(F.shiftrightunsigned(gram, _POSITION_BITS), _POSITION_BITS).bitwiseOR(i.cast("long"))
    positions = F.sequence(F.lit(0), F.size(hashes) - size)
    return F.when(F.size(hashes) >= size, F.transform(positions, code)).otherwise(F.array().cast("array<bigint>"))


def _winnowed(codes: Column, window: int) -> Column:
    """The distinct minima of every window of consecutive codes."""
    starts = F.sequence(F.lit(0), F.size(codes) - window)
    least = F.transform(starts, lambda i: F.least(*[F.get(codes, i + j) for j in range(window)]))
    return F.when(F.size(codes) >= window, F.array_distinct(least)).otherwise(F.array().cast("array<bigint>"))


def _fingerprints(texts: DataFrame, key: str, length: int, gram: int, short: list[int]) -> DataFrame:
    """(key, size, hash, position): winnowed k-grams (size 0), and all runs of each short size."""
    hashed = texts.select(key, F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    hashed = hashed.select(key, "hashes", _gram_codes(F.col("hashes"), gram).alias("codes"))
    parts = [hashed.select(key, F.lit(0).alias("size"), F.explode(_winnowed(F.col("codes"), length - gram + 1)).alias("code"))]
    parts += [hashed.select(key, F.lit(n).alias("size"), F.explode(_gram_codes(F.col("hashes"), n)).alias("code"))
              for n in short]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole.select(key, "size", F.shiftrightunsigned("code", _POSITION_BITS).alias("hash"),
                        F.col("code").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).cast("int").alias("position"))


def _hit_starts(doc: Column, item: Column, diagonal: Column, length: int) -> Column:
    """Document positions on a diagonal at which a whole window of the item's words stands."""
    span = F.least(F.size(item), F.lit(length))
    starts = F.filter(F.sequence(F.lit(0), F.size(item) - span), lambda i: F.when(
        i + diagonal >= 0, F.slice(item, i + 1, span) == F.slice(doc, i + diagonal + 1, span)).otherwise(False))
    return F.transform(starts, lambda i: i + diagonal)


def mark_passages(docs: DataFrame, benchmark: DataFrame, length: int = PASSAGE_WORDS,
                  gram: int = GRAM_WORDS) -> DataFrame:
    """Documents with what they share with the benchmark.

    docs needs doc_id and text, benchmark item_id and text; other columns of docs
    are kept inside ``row``. Returns row, n_words, n_hit (words inside a shared
    window of ``length`` words; an item with fewer words is one window) and items
    (sorted distinct item_ids as strings). Null or empty texts have no words and
    share nothing; with an empty benchmark nothing is hit. Documents with equal or
    null ids are each compared with their own words.
    """
    items = stage(benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0).distinct(), "items")
    short = sorted(r.n for r in items.select(F.size("words").alias("n")).where(F.col("n") < length).distinct().collect())
    marks = stage(_fingerprints(items.select(F.struct("item_id", "words").alias("item"), "words"), "item", length, gram, short)
                  .where((F.col("size") == 0) | (F.size("item.words") == F.col("size"))), "marks")
    hashes = marks.select("size", "hash", F.col("position").alias("item_position"), F.xxhash64("item").alias("item_key"))
    if marks.count() <= BROADCAST_ROWS:
        hashes = F.broadcast(hashes)
    texts = docs.select("doc_id", words(F.col("text")).alias("words"))
    found = (_fingerprints(texts, "doc_id", length, gram, short).join(hashes, ["size", "hash"])
             .select("doc_id", "item_key", (F.col("position") - F.col("item_position")).alias("diagonal")).distinct())
    hits = (found.join(items.select(F.xxhash64(F.struct("item_id", "words")).alias("item_key"), "item_id",
                                    F.col("words").alias("item_words")), "item_key")
            .groupBy(F.col("doc_id").alias("hit_id"))
            .agg(F.collect_list(F.struct("item_id", "item_words", "diagonal")).alias("hits")))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text").join(
        hits, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left")
    checked = rows.select("row", words(F.col("text")).alias("words"), "hits").select(
        "row", F.size("words").alias("n_words"),
        F.filter(F.transform("hits", lambda h: F.struct(
            h["item_id"].cast("string").alias("id"), F.least(F.size(h["item_words"]), F.lit(length)).alias("span"),
            _hit_starts(F.col("words"), h["item_words"], h["diagonal"], length).alias("starts"))),
            lambda h: F.size(h["starts"]) > 0).alias("hits"))
    covered = F.flatten(F.transform("hits", lambda h: F.flatten(F.transform(
        h["starts"], lambda s: F.sequence(s, s + h["span"] - 1)))))
    return checked.select(
        "row", F.col("n_words").cast("long").alias("n_words"),
        F.when(F.col("hits").isNull(), 0).otherwise(F.size(F.array_distinct(covered))).cast("long").alias("n_hit"),
        F.coalesce(F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["id"]))),
                   F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with their columns, that share no passage with the benchmark."""
    return mark_passages(docs, benchmark).where("n_hit = 0").select("row.*")


def run_decontaminate(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the words inside benchmark passages, and which items these are from."""
    marked = mark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return marked.select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
