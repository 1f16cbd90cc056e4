"""Mixing sources to target weights by a low-discrepancy schedule of equal blocks of words."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import ensure_checkpoint_dir, new_run_root

GOLDEN = 0.6180339887498949
BLOCK_WORDS = 256
BUCKETS = 4096
MOST_BROADCAST = 100_000
ROW = "_mix_row"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def document_sizes(docs: DataFrame) -> DataFrame:
    """row, doc_id, source and size: the words (runs outside space and \\x09-\\x0D) of the text; null has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = pc.count_substring_regex(batch.column(2).fill_null(""), r"[^\x20\x09-\x0D]+").cast(pa.int64())
            yield pa.record_batch([batch.column(0), batch.column(1), size, batch.column(3)], ["doc_id", "source", "size", "row"])

    columns = [F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string"), F.col(ROW)]
    return docs.select(*columns).mapInArrow(count, "doc_id long, source string, size long, row long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """source, source_size, target: ``share`` of all words dealt to the sources by weight.

    Sources take the weights in turn by code point, null last.  No target exceeds ``most`` times its source's words;
    what a source can't take goes to the others by weight.  So each target is the lower of that cap and level *
    weight, for one level: sources are capped in ascending order of cap / weight until the rest can take its share.
    The windows run over one row for each source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    every = Window.partitionBy()
    table = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
             .withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most))
             .withColumn("all_words", F.sum("source_size").over(every)))
    ordered = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("cap").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
    level = (F.col("all_words") * float(share) - capped) / rest
    table = table.withColumn("level", F.when(level * F.col("weight") <= F.col("cap"), level))
    level = F.coalesce(F.first("level", ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, 0)), F.lit(float("inf")))
    return table.select("source", "source_size", F.least("cap", level * F.col("weight")).alias("target"))


def small(sources: DataFrame) -> DataFrame:
    """A table of one row for each source, marked for a broadcast only while it has few rows."""
    return F.broadcast(sources) if sources.count() <= MOST_BROADCAST else sources


def running_total(rows: DataFrame, group: Sequence[str], bucket: Column, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the group's earlier rows, where ``bucket`` ascends with ``order``.

    Sums of the buckets come first, so no task orders more than one bucket of a group.
    """
    rows = rows.withColumn("_bucket", bucket)
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*group, "_bucket").agg(F.sum(value).alias("_sum")).withColumn("_start", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
    inside = Window.partitionBy(*group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0))).alias("rows")
    same = F.col("rows._bucket") == F.col("starts._bucket")
    for column in group:
        same &= F.col(f"rows.{column}").eqNullSafe(F.col(f"starts.{column}"))
    return rows.join(starts.alias("starts"), same).select("rows.*", (F.col("_start") + F.col("_inside")).alias(name)).drop("_bucket", "_inside")


def schedule(targets: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """The mix as slots of one block each: slot, source, rank, source_size, words.

    Slot i belongs to the source in whose share of the cumulated targets the point frac(i * golden ratio) falls, so
    every stretch of the mix holds each source close to its weight.  A source's slots are ranked and take its blocks
    in turn, starting anew after the last.  The sequence can leave a source a few slots over or short of its target:
    the excess is cut, what is missing follows at the end, and the last slot is trimmed to the target.
    """
    spark = targets.sparkSession
    order = Window.orderBy(F.col("source").asc_nulls_last())
    shares = (targets.filter("target >= 1").withColumn("goal", F.round("target").cast("long"))
              .withColumn("high", F.sum("target").over(order) / F.sum("target").over(Window.partitionBy()))
              .withColumn("low", F.coalesce(F.lag("high").over(order), F.lit(0.0)))
              .withColumn("high", F.when(F.lead("goal").over(order).isNull(), 2.0).otherwise(F.col("high")))
              .select("source", "source_size", "goal", F.ceil(F.col("goal") / block).alias("needs"), "low", "high"))
    slots, sources = shares.agg(F.coalesce(F.sum("needs"), F.lit(0)), F.count("*")).first()
    # As many cells as sources part the range from 0 to 1, so a point is compared with the few shares in its cell.
    cell = lambda at: F.least(F.floor(F.col(at) * sources), F.lit(max(sources, 1) - 1))
    ranges = shares.select("source", "low", "high", F.explode(F.sequence(cell("low"), cell("high"))).alias("cell"))
    point = F.col("id") * F.lit(GOLDEN)
    points = spark.range(slots).select(F.col("id").alias("slot"), (point - F.floor(point)).alias("at"), F.lit(1).alias("one")).withColumn("cell", cell("at"))
    dealt = points.join(small(ranges), "cell").filter("at >= low and at < high").select("slot", "source", "one")
    ranked = running_total(dealt, ["source"], F.floor(F.col("slot") / BUCKETS), ["slot"], "one", "rank").drop("one")
    have = dealt.groupBy("source").agg(F.count("*").alias("have")).alias("have")
    shares = shares.drop("low", "high").alias("shares")
    short = (shares.join(have, F.col("shares.source").eqNullSafe(F.col("have.source")), "left").withColumn("have", F.coalesce("have", F.lit(0))).filter("have < needs")
             .select("shares.source", F.explode(F.sequence("have", F.col("needs") - 1)).alias("rank")).select((F.col("rank") + slots).alias("slot"), "source", "rank"))
    every = ranked.select("slot", "source", "rank").unionByName(short).alias("slots")
    words = F.least(F.lit(block), F.col("goal") - F.col("rank") * block)
    return (every.join(small(shares).alias("shares"), F.col("slots.source").eqNullSafe(F.col("shares.source"))).filter("rank < needs")
            .select("slot", "slots.source", "rank", "source_size", words.alias("words")))


def spans(sizes: DataFrame, targets: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """What the slots take of each row: row, size, lap, slot, words.

    The documents of a source follow one another in an order fixed by their hash.  Its slots read that stream of words
    block by block, and once more from its start after its end: ``lap`` counts these passes.  A row comes once for each
    pass that reaches it, with the first slot that reads it and the number of its first words that are taken.
    """
    key = F.xxhash64(F.lit("order of the mix"), "doc_id")
    placed = running_total(sizes.withColumn("key", key), ["source"], F.shiftrightunsigned("key", 52), ["key", "doc_id", "row"], "size", "start")
    # A slot covers [rank * block, + words) of the endless stream; the part beyond a pass's end lies at the start of the next.
    used = (schedule(targets, block).select("slot", "source", "source_size", (F.col("rank") * block).alias("from"), (F.col("rank") * block + F.col("words")).alias("to"))
            .withColumn("lap", F.explode(F.sequence(F.floor(F.col("from") / F.col("source_size")), F.floor((F.col("to") - 1) / F.col("source_size")))))
            .select("slot", "source", "lap", (F.greatest("from", F.col("lap") * F.col("source_size")) - F.col("lap") * F.col("source_size")).alias("from"),
                    (F.least("to", (F.col("lap") + 1) * F.col("source_size")) - F.col("lap") * F.col("source_size")).alias("to"))
            .withColumn("cell", F.explode(F.sequence(F.floor(F.col("from") / block), F.floor((F.col("to") - 1) / block)))).alias("used"))
    parts = (placed.filter("size > 0").select("row", "source", "size", "start", (F.col("start") + F.col("size")).alias("end"))
             .withColumn("cell", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("end") - 1) / block)))).alias("parts"))
    low = F.greatest("used.from", "parts.start", F.col("parts.cell") * block)
    high = F.least("used.to", "parts.end", (F.col("parts.cell") + 1) * block)
    same = F.col("parts.source").eqNullSafe(F.col("used.source")) & (F.col("parts.cell") == F.col("used.cell"))
    return parts.join(used, same).filter(high > low).groupBy("row", "size", "lap").agg(F.min("slot").alias("slot"), F.sum(high - low).alias("words"))


def _measured(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> tuple[DataFrame, DataFrame]:
    """Stored sizes of the documents and targets of their sources."""
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = document_sizes(docs).checkpoint()
    return sizes, source_targets(sizes, weights, share, most).checkpoint()


def mixed(docs: DataFrame, block: int = BLOCK_WORDS, **settings) -> DataFrame:
    """What the mix takes of each document: doc_id, source, size, source_size, target, taken, slot.

    ``taken`` counts words, with repeats, and ``slot`` is the document's first place in the mix, null if it has none.
    Null and empty texts have no words and give none; null is a source of its own; rows that repeat a doc_id count each
    for itself; an empty table gives no rows.  Settings are those of ``source_targets``.
    """
    sizes, targets = _measured(docs.withColumn(ROW, F.monotonically_increasing_id()), **settings)
    taken = spans(sizes, targets, block).groupBy("row").agg(F.sum("words").alias("taken"), F.min("slot").alias("slot"))
    sizes, targets = sizes.alias("sizes"), small(targets).alias("targets")
    return (sizes.join(targets, F.col("sizes.source").eqNullSafe(F.col("targets.source"))).join(taken, "row", "left")
            .select("doc_id", "sizes.source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "slot"))


def draw(docs: DataFrame, block: int = BLOCK_WORDS, **settings) -> DataFrame:
    """The documents of the mix in the order of its slots, with all their columns.

    A document comes once for each pass through its source that reaches it.  Where the words taken end within a document,
    its last copy has only its first words, so each source gives just its target.  As slots alternate between the
    sources by weight, so does every stretch of the result.  The documents are stored with a row number first, as doc_id
    may repeat or be null.
    """

    @F.arrow_udf("string")
    def beginning(text: pa.Array, words: pa.Array) -> pa.Array:
        cut = lambda t, n: t[:next(islice(WORD.finditer(t), n - 1, None)).end()]
        return pa.array([None if t is None else cut(t, n) for t, n in zip(text.to_pylist(), words.to_pylist(), strict=True)], pa.string())

    spark, path = docs.sparkSession, new_run_root(docs.sparkSession, "mix")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    taken = spans(*_measured(rows, **settings), block)
    copies = rows.join(taken.select(F.col("row").alias(ROW), *(F.col(c).alias(f"_mix_{c}") for c in ("size", "lap", "slot", "words"))), ROW)
    text = F.coalesce(beginning(F.when(F.col("_mix_words") < F.col("_mix_size"), F.col("text").cast("string")), F.col("_mix_words")), F.col("text"))
    return copies.withColumn("text", text).orderBy("_mix_slot", "_mix_lap", ROW).select(docs.columns)
