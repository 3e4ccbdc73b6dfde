"""Rebuild conversations from messages that quote one another.

Quote marks at the start of lines give each passage its level. Passages are
normalised and hashed; a quoted passage belongs to the latest earlier message that
wrote it itself, since other conversations may hold the same words. A message answers
the author of most of what it quotes at the first level, or at the next level where
that one is known to nobody, as when the message between is missing. Following these
links to their ends gives conversations, in reply order and without quotes.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.staging import stage

#: Quote marks at the start of a line, with or without spaces between them.
_MARKS = re.compile(r"[ \t]*((?:>[ \t]?)*)(.*)", re.S)
#: The line that mail programs put above a quotation.
_INTRODUCTION = re.compile(r"^(?:On|Am|Le|El)\b.{0,200}\b(?:wrote|schrieb|a écrit|escribió)\s*:$")

PASSAGES = "message_id long, text string, passages array<struct<level:int,passage:string>>"


def split_quotes(text: str) -> tuple[str, list[tuple[int, str]]]:
    """The message without quotes, and its passages as (level, text on one line).

    A passage is a run of lines of one level without an empty line in it.
    """
    own: list[str] = []
    passages: list[tuple[int, list[str]]] = []
    last = -1
    for line in text.splitlines():
        marks, rest = _MARKS.match(line).groups()
        level = marks.count(">")
        if level == 0 and _INTRODUCTION.match(rest.strip()):
            last = -1
            continue
        if level == 0:
            own.append(line)
        if not rest.strip():
            last = -1
        elif level == last:
            passages[-1][1].append(rest)
        else:
            passages.append((level, [rest]))
            last = level
    return "\n".join(own).strip(), [(level, " ".join(" ".join(lines).split()).lower()) for level, lines in passages]


def _split(batches):
    for batch in batches:
        done = [split_quotes(t or "") for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([
            batch.column("message_id"), pa.array([t for t, _ in done], pa.string()),
            pa.array([[{"level": n, "passage": p} for n, p in ps] for _, ps in done], pa.list_(pa.struct([("level", pa.int32()), ("passage", pa.string())])))],
            names=["message_id", "text", "passages"])


def quoted_authors(passages: DataFrame) -> DataFrame:
    """(message_id, level, size, author) for each quoted passage that an earlier message wrote; author is the latest.

    passages has (message_id, level, passage, size), level 0 for what a message wrote
    itself. Rows are cut into ranges by passage and id, so that a passage which very many
    messages hold spreads over several; its last author is carried from range to range.
    """
    ranged = stage(passages.repartitionByRange("passage", "message_id").select(
        "*", F.when(F.col("level") == 0, F.col("message_id")).alias("own"), F.spark_partition_id().alias("range")), "passages")
    ends = ranged.groupBy("range").agg(F.min("passage").alias("first"), F.max(F.struct("passage", "own")).alias("last"))
    ends = ends.select("range", F.explode(F.array(
        F.struct(F.col("first").alias("passage"), F.lit(None).cast("long").alias("own"), F.lit(True).alias("opens")),
        F.struct(F.col("last.passage").alias("passage"), F.col("last.own").alias("own"), F.lit(False).alias("opens")))).alias("end")).select("range", "end.*")
    before = Window.partitionBy("passage").orderBy("range").rangeBetween(Window.unboundedPreceding, -1)
    carried = ends.withColumn("carried", F.max("own").over(before)).where("opens and carried is not null").select("range", "passage", "carried")
    earlier = Window.partitionBy("range", "passage").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn("near", F.max("own").over(earlier)).where("level > 0")
            .join(F.broadcast(carried), ["range", "passage"], "left")
            .select("message_id", "level", "size", F.coalesce("near", "carried").alias("author")).where("author is not null"))


def link_conversations(messages: DataFrame) -> DataFrame:
    """(conversation_id, depth, message_id, parent_id, text) in reply order.

    messages has (message_id, text); ids grow with time. conversation_id is the id of
    the first message, depth the number of replies that lead to a message. A null or
    empty text is a message without passages; one that quotes nothing known starts a
    conversation. Of equally quoted authors the latest is answered. Rows with a null
    id are left out and repeated ones count once.
    """
    split = stage(messages.where("message_id is not null").select(F.col("message_id").cast("long").alias("message_id"), "text")
                  .dropDuplicates(["message_id"]).mapInArrow(_split, PASSAGES), "messages")
    passages = split.select("message_id", F.explode("passages").alias("p")).select(
        "message_id", "p.level", F.sha2("p.passage", 256).alias("passage"), F.length("p.passage").alias("size"))
    answered = (quoted_authors(passages).groupBy("message_id", "level", "author").agg(F.sum("size").alias("quoted"))
                .groupBy("message_id").agg(F.max_by("author", F.struct(-F.col("level"), "quoted", "author")).alias("parent_id")))
    links = stage(split.select("message_id").join(answered, "message_id", "left").select(
        "message_id", "parent_id", F.coalesce("parent_id", "message_id").alias("root"),
        F.col("parent_id").isNotNull().cast("long").alias("depth"), F.col("parent_id").isNull().alias("settled")), "replies")
    while not links.where("not settled").isEmpty():
        above = links.select(F.col("message_id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"), F.col("settled").alias("ends"))
        moved = links.where("not settled").join(above, "root").select(
            "message_id", "parent_id", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), F.col("ends").alias("settled"))
        links = stage(links.where("settled").unionByName(moved), "replies")
    return (links.join(split.select("message_id", "text"), "message_id")
            .select(F.col("root").alias("conversation_id"), "depth", "message_id", "parent_id", "text")
            .orderBy("conversation_id", "depth", "message_id"))
