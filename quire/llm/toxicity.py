"""Toxic passages: maximum-scoring segments of word log-odds, judged by extreme-value statistics."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.labelled import fold, training_rows
from quire.llm.words import NOT_ALNUM, mix, words

MOST_LABELLED, MOST_WORDS = 50_000, 200_000
PASSAGES = "array<struct<first_word:long,last_word:long,text:string,score:double,significance:double>>"


def best_segments(scores: Sequence[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, end, score) of a sequence, in one pass.

    Each positive score opens a segment.  It joins an earlier one when the sum between their ends grows by that, so
    no segment could gain from a longer or shorter extent.
    """
    # Each segment links to the last earlier one with a lower start sum (-1: none), so no search passes those between twice.
    found: list[tuple[float, float, int, int, int]] = []
    total = 0.0
    for place, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        low, first, at = before, place, len(found) - 1
        while at >= 0:
            if found[at][0] >= low:
                at = found[at][4]
            elif found[at][1] < total:
                low, _, first, _, link = found[at]
                del found[at:]
                at = link
            else:
                break
        found.append((low, total, first, place + 1, at))
    return [(first, end, high - low) for low, high, first, end, _ in found]


class ToxicityModel(NamedTuple):
    """Scores of the words that mark toxic texts (hashes ascend), constants of chance segments, and the line from
    a text's significance to its log-odds."""

    hashes: np.ndarray
    scores: np.ndarray
    gap: float
    decay: float
    rate: float
    slope: float
    offset: float


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = MOST_LABELLED, least_z: float = 3.0, gap: float = 0.25) -> ToxicityModel:
    """Log-odds of words between toxic and other labelled documents, under a Dirichlet prior from both together.

    A word counts once for each document.  Words whose log-odds lie ``least_z`` standard errors above zero keep their
    score; at most MOST_WORDS, the surest first.  Any other word costs ``gap``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            for part in words(batch.column(0), gaps=NOT_ALNUM):
                _, once = np.unique(mix(part.hashes + part.row.astype(np.uint64)), return_index=True)
                word, place = np.unique(part.hashes[once], return_inverse=True)
                marked = toxic[part.first + part.row[once]]
                yield pa.record_batch({"word": word.view(np.int64), "toxic": np.bincount(place, marked, len(word)).astype(np.int64), "clean": np.bincount(place, 1 - marked, len(word)).astype(np.int64)})

    rows = training_rows(docs, labels, label, most)
    counts = rows.mapInArrow(count, "word long, toxic long, clean long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).checkpoint()
    toxic, clean = (x or 0 for x in counts.agg(F.sum("toxic"), F.sum("clean")).first())
    if not toxic or not clean:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), gap, 1.0, 1.0, 1.0, -2.0)
    prior = (F.col("toxic") + F.col("clean")) * 0.1
    odds = F.log((F.col("toxic") + prior) / (1.1 * toxic + 0.1 * clean)) - F.log((F.col("clean") + prior) / (1.1 * clean + 0.1 * toxic))
    error = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    kept = counts.select("word", "clean", odds.alias("odds"), (odds / error).alias("z")).filter(F.col("z") >= least_z).orderBy(F.desc("z"), "word").limit(MOST_WORDS).toPandas().sort_values("word")
    hashes = kept["word"].to_numpy(np.int64).view(np.uint64)
    order, chance = np.argsort(hashes), (kept["clean"].to_numpy(float) + 0.01) / clean
    scores = kept["odds"].to_numpy(float)
    # The decay of chance scores x solves sum(p * exp(decay * x)) = 1 over the words of clean texts.
    low, high = 1e-3, 50.0
    for _ in range(60):
        decay = (low + high) / 2
        grows = (chance * np.exp(np.minimum(decay * scores, 600))).sum() + (1 - chance.sum()) * np.exp(-decay * gap) > 1
        low, high = (low, decay) if grows else (decay, high)
    rate = float((chance * np.exp(np.minimum(decay * scores, 600))).sum()) if len(scores) else 1.0
    model = ToxicityModel(hashes[order], scores[order], gap, decay, min(rate, 1.0), 1.0, 0.0)
    return model._replace(**_line(model, rows))


def _line(model: ToxicityModel, rows: DataFrame) -> dict[str, float]:
    """Logistic fit of the labels to the significance of the labelled texts, by Newton's method."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"label": batch.column(1), "evidence": pa.array([_evidence(found) for _, found in _passages(model, batch.column(0))], pa.float64())})

    known = rows.mapInArrow(weigh, "label int, evidence double").groupBy("label", F.round("evidence", 1).alias("evidence")).count().toPandas().sort_values(["label", "evidence"])
    x = np.stack([np.minimum(known["evidence"].to_numpy(float), 30), np.ones(len(known))], axis=1)
    y, n, at = known["label"].to_numpy(float), known["count"].to_numpy(float), np.array([1.0, -3.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ at))
        at += np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.eye(2), x.T @ (n * (y - p)) - (at - [1.0, -3.0]))
        at = np.clip(at, [0.1, -10], [5, -0.5])
    return {"slope": float(at[0]), "offset": float(at[1])}


def _evidence(found: list[dict]) -> float:
    """Summed significance of a text's passages; a passage that repeats another one's words adds nothing."""
    return sum({p["text"].lower(): p["significance"] for p in found}.values())


def _passages(model: ToxicityModel, column: pa.Array) -> Iterator[tuple[int, list[dict]]]:
    """For each text, its number of words and its significant passages."""
    for part in words(column, gaps=NOT_ALNUM):
        size = np.bincount(part.row, minlength=part.rows)
        begins = np.concatenate([[0], np.cumsum(size)])
        at = np.searchsorted(model.hashes, part.hashes) if len(model.hashes) else np.zeros(len(part.hashes), int)
        hit = np.flatnonzero(model.hashes[np.minimum(at, len(model.hashes) - 1)] == part.hashes) if len(model.hashes) else np.zeros(0, int)
        ends = np.searchsorted(hit, begins)
        for row in range(part.rows):
            own, found = hit[ends[row]:ends[row + 1]], []
            if len(own):
                # Words between two marked ones form a single step of their summed cost.
                steps = np.empty(2 * len(own) - 1)
                steps[::2] = model.scores[at[own]]
                steps[2::2][at[own[1:]] == at[own[:-1]]] = 0  # a word that repeats the last marked one is no news
                steps[1::2] = -model.gap * (np.diff(own) - 1)
                for first, end, score in best_segments(steps.tolist()):
                    a, b = own[first // 2], own[(end - 1) // 2]
                    significance = model.decay * score - np.log(max(model.rate * size[row], 1e-9))
                    if significance > 0:
                        text = part.data[part.start[a]:part.end[b]].tobytes().decode("utf-8", "replace")
                        found.append({"first_word": int(a - begins[row]), "last_word": int(b - begins[row]), "text": text, "score": score, "significance": float(significance)})
            yield int(size[row]), found


def toxic_passages(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, n_words, passages and score of every document.

    A text of n words holds about rate * n * exp(-decay * x) chance segments that score x or more.  The significance of
    a passage is the negative logarithm of that number; passages with at least one expected by chance are left out.
    The score turns the significance of all passages into the probability of a toxic document.  Null and empty texts
    have no passage and score as any document without one.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, found = zip(*_passages(model, batch.column(1)), strict=True) if len(batch) else ((), ())
            score = 1 / (1 + np.exp(-np.minimum(model.offset + model.slope * np.array([_evidence(ps) for ps in found]), 50)))
            yield pa.record_batch([batch.column(0), pa.array(size, pa.int64()), pa.array(found, kind), pa.array(score, pa.float64())], ["doc_id", "n_words", "passages", "score"])

    kind = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("text", pa.string()), ("score", pa.float64()), ("significance", pa.float64())]))
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, f"doc_id long, n_words long, passages {PASSAGES}, score double")


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out (fold 0), score, predicted (1 from 0.5 on) and the number of toxic passages.

    Labels of fold 0 take no part; without labels no word is marked and every document scores low.
    """
    found = toxic_passages(docs, fit(docs, labels))
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))
