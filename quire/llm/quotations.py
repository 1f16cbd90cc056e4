"""Conversations ordered by reply, with quoted text linked to its original and taken out."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import ensure_checkpoint_dir

_MARKS = re.compile(r"(?:[ \t]{0,3}>)+ ?")
PASSAGE = pa.struct([("level", pa.int32()), ("line", pa.int64())])


def quote_levels(text: str) -> list[tuple[int, str]]:
    """(level, line) of every line: the number of ``>`` marks before it, and what follows them."""
    found = []
    for line in text.split("\n"):
        marks = _MARKS.match(line)
        found.append((marks[0].count(">"), line[marks.end():]) if marks else (0, line))
    return found


def line_key(line: str) -> int | None:
    """Hash of a line without regard to case, white space and quotation marks; None if nothing is left."""
    plain = "".join(line.lower().split()).strip("\"'")
    return int.from_bytes(hashlib.blake2b(plain.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True) if plain else None


def parsed(messages: DataFrame) -> DataFrame:
    """conv_id, turn, role, text without quoted lines, and passages: level and hash of every distinct line."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, passages = [], []
            for text in batch.column(3).to_pylist():
                lines = quote_levels(text or "")
                texts.append(None if text is None else "\n".join(line for level, line in lines if not level).strip())
                keys = dict.fromkeys((level, line_key(line)) for level, line in lines)
                passages.append([{"level": level, "line": key} for level, key in keys if key is not None])
            yield pa.record_batch([*batch.columns[:3], pa.array(texts, pa.string()), pa.array(passages, pa.list_(PASSAGE))], ["conv_id", "turn", "role", "text", "passages"])

    columns = [F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string")]
    return messages.select(*columns).mapInArrow(parse, "conv_id long, turn long, role string, text string, passages array<struct<level:int,line:long>>")


def reply_order(messages: DataFrame) -> DataFrame:
    """Every message without its quotes, and where it stands: conv_id, turn, role, text, reply_to, thread, depth.

    A line at quote level 1 belongs to the first message of the conversation that wrote it at level 0, a line at level
    2 to that message's own original, and so on.  A message replies to the earlier message that wrote most of its
    level-1 lines, the latest of equals; if it quotes nothing known, it begins a thread.  ``thread`` is the turn of the
    thread's first message and ``depth`` the number of replies from there, so (conv_id, thread, turn) orders
    conversations by reply.  Null texts stay null; messages without conv_id or turn link to nothing.  Rows that repeat
    a conv_id and turn are read as one message and each get its place.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    rows = parsed(messages).checkpoint()
    lines = rows.select("conv_id", "turn", F.explode("passages").alias("p")).select("conv_id", "turn", "p.level", "p.line")
    written = lines.filter("level = 0").groupBy("conv_id", "line").agg(F.min("turn").alias("source")).checkpoint()
    quoted = lines.filter("level = 1").select("conv_id", "turn", "line").distinct()
    replies = (quoted.join(written, ["conv_id", "line"]).filter("source < turn").groupBy("conv_id", "turn", "source").count()
               .groupBy("conv_id", "turn").agg(F.max_by("source", F.struct("count", "source")).alias("reply_to")))
    # Each round doubles the distance that ``thread`` looks back along the replies; those at a thread's start rest.
    links = replies.select("conv_id", "turn", "reply_to", F.col("reply_to").alias("thread"), F.lit(1).alias("depth"), F.lit(True).alias("open")).checkpoint()
    while links.filter("open").limit(1).count():
        above = links.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("higher"), F.col("depth").alias("more"))
        moved = (links.filter("open").join(above, ["conv_id", "thread"], "left")
                 .select("conv_id", "turn", "reply_to", F.coalesce("higher", "thread").alias("thread"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("higher").isNotNull().alias("open")))
        links = links.filter("not open").unionByName(moved).checkpoint()
    return (rows.join(links.drop("open"), ["conv_id", "turn"], "left")
            .select("conv_id", "turn", "role", "text", "reply_to", F.coalesce("thread", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth")))
