"""Exact deduplication of texts by two-pass Bloom filtering."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.filters import build, matches
from quire.llm.words import slices
from quire.session import ensure_checkpoint_dir

WHITE_SPACE = b" \t\n\x0b\x0c\r"


def _digests(column: pa.Array) -> list[str]:
    return [hashlib.sha256(t.as_buffer().to_pybytes().translate(None, WHITE_SPACE)).hexdigest() for t in column.fill_null("")]


def text_keys(docs: DataFrame) -> DataFrame:
    """doc_id, code points of the text and the SHA-256 of its UTF-8 bytes without white space; null counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            length = pc.utf8_length(batch.column(1).fill_null("")).cast(pa.int64())
            yield pa.record_batch({"doc_id": batch.column(0), "length": length, "text_sha256": pa.array(_digests(batch.column(1)), pa.string())})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(hashed, "doc_id long, length long, text_sha256 string")


def _key(text_sha256: Column) -> Column:
    return F.conv(F.substring(text_sha256, 1, 15), 16, 10).cast("long")


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row for each document: which copy of its text stays.

    Texts are equal when they are identical without space and \\x09-\\x0D.  Of equal texts the longest original
    (code points) stays, then the smallest doc_id; a row whose doc_id is null yields to others.  A first pass over
    the hashes fills a Bloom filter with those met at least twice.  In the second pass only rows that it marks are
    grouped; all others stand alone, without a shuffle.  Returns doc_id, keep_id, group_size, kept, text_sha256;
    an empty table gives no rows.  The groups are stored before the join, so that adaptive execution can split a large
    group over many tasks.  Exactly one row of each text is kept, also where rows repeat a doc_id or have none.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keys = text_keys(docs).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    short = keys.select("*", _key(F.col("text_sha256")).alias("key"))
    marked = short.withColumn("repeated", matches(build(short.select("key"), keys.count(), times=2), "key")).drop("key")
    alone = marked.filter(~F.col("repeated")).select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    repeated = marked.filter("repeated")
    best = F.min(F.struct(-F.col("length"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("row")))
    groups = repeated.groupBy("text_sha256").agg(best.alias("best"), F.count("*").alias("group_size")).select("text_sha256", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row"), "group_size").checkpoint()
    grouped = repeated.join(groups, "text_sha256").select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")
    return alone.unionByName(grouped)


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """One row of each text, with all its columns: the one that ``exact_copies`` keeps.

    doc_id may repeat or be null, so rows are told apart by their text.  Only those whose text may be repeated are
    shuffled, after each task has reduced its own copies to the best.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keys = text_keys(docs).select(_key(F.col("text_sha256")).alias("key")).checkpoint()
    known = build(keys, keys.count(), times=2)

    @F.arrow_udf("string")
    def repeated(text: pa.Array) -> pa.Array:
        """Digest of each text that may be repeated, null for others."""
        digests = _digests(text)
        marked = known(np.array([int(x[:15], 16) for x in digests], np.int64))
        return pa.array(digests, pa.string(), mask=~marked)

    text, doc_id = F.col("text").cast("string"), F.col("doc_id").cast("long")
    order = F.struct(-F.length(F.coalesce(text, F.lit(""))), doc_id.isNull(), doc_id)
    # Spark would work out a deterministic function once for the filter and once more for the column.
    marked = docs.select(F.struct(*docs.columns).alias("doc"), order.alias("order"), repeated.asNondeterministic()(text).alias("text_sha256"))
    best = marked.filter("text_sha256 is not null").groupBy("text_sha256").agg(F.min_by("doc", "order").alias("doc"))
    return marked.filter("text_sha256 is null").select("doc.*").unionByName(best.select("doc.*"))
