"""Labelled rows to learn from, and the fold that no model sees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The document's fold: CRC-32 of its doc_id as text, modulo ``folds``; 0 for a null doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, most: int, folds: int = 5) -> DataFrame:
    """text and label (0 or 1) of at most ``most`` labelled documents outside fold 0, chosen by a hash of doc_id.

    The chosen ids are few enough to broadcast, so the texts stay where they are.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label")).filter(F.col("label").isin(0, 1) & (fold(folds) != 0))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most).alias("chosen")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).alias("docs")
    return rows.join(F.broadcast(chosen), F.col("docs.doc_id") == F.col("chosen.doc_id")).select("docs.text", "chosen.label")
