"""Text quality by a vote of the nearest labelled documents in a latent-semantic space."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.labelled import fold, training_rows
from quire.llm.words import slices, words

TERMS = 2048
MOST_LABELLED = 6000
BLOCK_ROWS = 512


def term_counts(column: pa.Array) -> Iterator[np.ndarray]:
    """Rows of damped term counts, of length 1: hashed pairs of bytes, and words that repeat one of the two before.

    Letters keep their case, so capitals, symbols and tables count as well as spelling.  Empty texts give zeros.  A row
    depends on its own text only.  At most BLOCK_ROWS rows come at a time.
    """
    for low in range(0, len(column), BLOCK_ROWS):
        for part in words(column.slice(low, BLOCK_ROWS), lower=False):
            data = part.data.astype(np.int64)
            owner = np.repeat(np.arange(part.rows), np.diff(part.offsets))
            within = owner[1:] == owner[:-1]
            pairs = (data[:-1] * 397 + data[1:]) * 2654435761 % (1 << 32) % (TERMS - 2)
            out = np.bincount((owner[1:] * TERMS + pairs)[within], minlength=part.rows * TERMS).reshape(-1, TERMS).astype(np.float32)
            for back in (1, 2):
                same = (part.hashes[back:] == part.hashes[:-back]) & (part.row[back:] == part.row[:-back])
                out[:, TERMS - back] = 8 * np.bincount(part.row[back:][same], minlength=part.rows)
            out = np.log1p(out)
            yield out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


class QualityModel(NamedTuple):
    """Term means and axes of the latent space, and the labelled documents' unit vectors in it."""

    mean: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def place(self, counts: np.ndarray) -> np.ndarray:
        at = (counts - self.mean) @ self.axes
        return at / np.maximum(np.linalg.norm(at, axis=1, keepdims=True), 1e-9)

    def vote(self, counts: np.ndarray) -> np.ndarray:
        """Share of the label 1 among the nearest labelled documents, each weighed by its cosine."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        score, near = np.empty(len(counts)), min(self.neighbours, len(self.labels))
        for low in range(0, len(counts), BLOCK_ROWS):
            cosine = self.place(counts[low:low + BLOCK_ROWS]) @ self.vectors.T
            best = np.argpartition(-cosine, near - 1, axis=1)[:, :near]
            weight = np.maximum(np.take_along_axis(cosine, best, axis=1), 1e-6)
            score[low:low + BLOCK_ROWS] = (weight * self.labels[best]).sum(axis=1) / weight.sum(axis=1)
        return score


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = MOST_LABELLED, dimensions: int = 48, neighbours: int = 15) -> QualityModel:
    """Learn the space from at most ``most`` labelled documents outside fold 0, by a truncated singular value decomposition."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.astype(np.float16).tobytes() for part in term_counts(batch.column(0)) for row in part]
            yield pa.record_batch({"label": batch.column(1), "terms": pa.array(rows, pa.binary())})

    rows = training_rows(docs, labels, label, most).mapInArrow(count, "label int, terms binary").toArrow().sort_by([("terms", "ascending"), ("label", "ascending")])
    counts = np.frombuffer(b"".join(x.as_py() for x in rows["terms"]), np.float16).reshape(-1, TERMS).astype(np.float32)
    mean = counts.mean(axis=0) if len(counts) else np.zeros(TERMS, np.float32)
    spread = counts - mean
    # Subspace iteration from a fixed start finds the leading right singular vectors.
    axes = np.random.default_rng(7).standard_normal((TERMS, min(dimensions, TERMS))).astype(np.float32)
    for _ in range(6):
        axes, _ = np.linalg.qr(spread.T @ (spread @ axes))
    model = QualityModel(mean, axes.astype(np.float32), np.zeros((0, axes.shape[1]), np.float32), rows["label"].to_numpy().astype(np.float32), neighbours)
    return model._replace(vectors=model.place(counts))


def quality_scores(docs: DataFrame, labels: DataFrame, accept: float = 0.3) -> DataFrame:
    """doc_id, held_out (fold 0), score (0 to 1, higher: better text likelier), predicted (1 from ``accept`` on).

    The whole text is scored and nothing but the text.  Null and empty texts count as texts without terms and get the
    vote for those; without any label every score is 0.5.
    """
    model = fit(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.concatenate([model.vote(part) for part in term_counts(batch.column(1))] or [np.zeros(0)])
            yield pa.record_batch({"doc_id": batch.column(0), "score": scores.clip(0, 1)})

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= accept).cast("int").alias("predicted"))


def accepted(docs: DataFrame, labels: DataFrame, accept: float = 0.3) -> DataFrame:
    """The documents that score ``accept`` or more, with all their columns; each text is judged where it lies."""
    model, at = fit(docs, labels), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, BLOCK_ROWS):
            scores = np.concatenate([model.vote(part) for part in term_counts(batch.column(at).cast(pa.string()))])
            yield batch.filter(pa.array(scores >= accept))

    return docs.mapInArrow(keep, docs.schema)
