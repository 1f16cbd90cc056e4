"""Scores of texts: held-out accuracy, and plain computations where there are any."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from corpus import ODD, frame, prose, words
from pyspark.sql import functions as F

from quire.llm import quality, suffix_tree, token_counts, toxicity
from quire.llm.filters import build
from quire.llm.words import Spans, follow


def accuracy(found, truth: list[int]) -> float:
    held = [r for r in found if r.held_out and r.doc_id < len(truth)]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in found)
    return sum(r.predicted == truth[r.doc_id] for r in held) / len(held)


def labels(spark, values: list[int], name: str):
    return spark.createDataFrame([*enumerate(values), (10**6, None)], f"doc_id long, {name} int")


def test_quality(spark):
    truth = [k % 3 != 0 for k in range(300)]
    texts = [prose(k, 50) if good else prose(k, 50).upper().replace(" ", "!! ") for k, good in enumerate(truth)]
    docs, known = frame(spark, [*texts, *ODD]), labels(spark, list(map(int, truth)), "quality")
    found = quality.quality_scores(docs, known).collect()
    assert len(found) == len(texts) + len(ODD) and accuracy(found, truth) > 0.95
    assert quality.accepted(docs, known).columns == docs.columns
    assert {r.score for r in quality.quality_scores(docs, known.limit(0)).collect()} == {0.5}
    assert quality.quality_scores(docs.limit(0), known).count() == 0


def test_toxicity(spark):
    truth = [int(k % 5 == 1) for k in range(500)]
    # "badword" and "awful" stand in for insults.
    texts = [prose(k, 60) + " Badword, you " * toxic + " awful" * toxic + " " + prose(-k, 60) for k, toxic in enumerate(truth)]
    docs, known = frame(spark, [*texts, *ODD]), labels(spark, truth, "toxic")
    found = toxicity.toxicity_scores(docs, known).collect()
    assert len(found) == len(texts) + len(ODD) and accuracy(found, truth) > 0.98
    passages = toxicity.toxic_passages(docs, toxicity.fit(docs, known)).filter("doc_id = 1").first().passages
    assert [p.text for p in passages] == ["Badword, you  awful"]
    assert {r.predicted for r in toxicity.toxicity_scores(docs, known.limit(0)).collect()} == {0}


def test_best_segments():
    chance = np.random.default_rng(3)
    for _ in range(50):
        scores = chance.integers(-4, 5, 12).tolist()

        def split(low: int, high: int) -> list[tuple[int, int, float]]:
            """Take the best segment, then search on both sides of it."""
            spans = [(sum(scores[a:b]), a - b, -a, a, b) for a in range(low, high) for b in range(a + 1, high + 1)]
            if not spans or max(spans)[0] <= 0:
                return []
            total, _, _, a, b = max(spans)
            return [*split(low, a), (a, b, total), *split(b, high)]

        found = toxicity.best_segments(scores)
        assert sum(s for *_, s in found) == sum(s for *_, s in split(0, 12))
        assert all(sum(scores[a:b]) == s for a, b, s in found)


def test_best_segments_take_linear_time():
    compared = 0

    class Sum(float):
        """A number that counts how often it is compared."""

        def __add__(self, other):
            return Sum(float(self) + float(other))

        __radd__ = __add__

        def __ge__(self, other):
            nonlocal compared
            compared += 1
            return float(self) >= float(other)

    assert len(toxicity.best_segments([Sum(1), Sum(-2)] * 1000)) == 1000
    assert 0 < compared < 4000


def test_suffix_tree(spark):
    texts = [*ODD, *("red green blue yellow " * 10 + prose(k, 30, 50) for k in range(400))]
    found = {r.doc_id: r for r in suffix_tree.text_scores(frame(spark, texts)).collect()}
    tokens = [[*words(t), None] for t in texts]
    counts = Counter(w for k, ws in enumerate(tokens) if zlib.crc32(str(k).encode()) % 7 != 2 for w in ws)
    total = sum(counts.values())
    for k, ws in enumerate(tokens):
        row = found[k]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws))
    held = [r for r in found.values() if r.held_out and r.doc_id >= len(ODD)]
    assert held and all(r.score > r.base_score + 10 for r in held)
    assert suffix_tree.text_scores(frame(spark, [])).count() == 0


def run_hash(run: tuple[np.uint64, ...]) -> int:
    return int(reduce(follow, [np.array([w]) for w in run])[0].view(np.int64))


def test_run_counts(spark):
    """Frequent pairs of words come with their count and both parts, from texts that repeat and from others."""
    plain = [prose(k % 50, 40, 12) for k in range(120)]
    texts = frame(spark, plain).select("text")
    found = suffix_tree._run_counts(texts, suffix_tree.word_counts(texts).withColumnRenamed("word", "run"), 1, 5000).collect()
    counts = [Counter(), Counter()]
    for part in suffix_tree.tokens(pa.array(plain)):
        counts[0].update((w,) for w in part.token)
        counts[1].update(tuple(part.token[k:k + 2]) for k in range(len(part.token) - 1) if part.row[k] == part.row[k + 1])
    frequent = {pair: n for pair, n in counts[1].items() if n >= suffix_tree.LEAST_ENTRY and counts[0][pair[:1]] >= suffix_tree.LEAST_CONTEXT}
    assert frequent and sorted((r.run, r.context, r.ending, r["count"]) for r in found) == sorted((run_hash(x), run_hash(x[:1]), run_hash(x[1:]), n) for x, n in frequent.items())


def test_filter_is_built_at_once(spark):
    """The segments of a filter are merged by one job for all partitions, not by one after the other."""
    settings = {"spark.sql.shuffle.partitions": "12", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    keys = spark.range(50_000).select(F.xxhash64("id").alias("key"))
    jobs = lambda: max(spark.sparkContext.statusTracker().getJobIdsForGroup(), default=-1)
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        first = jobs()
        known = build(keys, 50_000)
        assert jobs() - first < 6
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert known(np.array([r.key for r in keys.limit(100).collect()])).all()


def test_next_words_sum_to_one(spark):
    plain = ["a b a c a b d " * 20 + prose(k, 20, 9) for k in range(30)]
    counts = suffix_tree.word_counts(frame(spark, plain).select("text")).checkpoint()
    tree = suffix_tree.fit(frame(spark, plain).select("text"), counts)
    root = {np.int64(r.word).view(np.uint64): (r["count"] + 1) / (tree.tokens + tree.distinct + 1) for r in counts.collect()}
    root[np.uint64(1)] = 1 / (tree.tokens + tree.distinct + 1)  # a word never met
    runs = {r.run: r for r in tree.runs.collect()}
    met = {tuple(part.token[k:k + n]) for part in suffix_tree.tokens(pa.array(plain)) for n in (1, 2, 3) for k in range(len(part.token) - n) if len(set(part.row[k:k + n + 1])) == 1}
    retained = [c for c in met if run_hash(c) in runs and runs[run_hash(c)].back]
    assert {len(c) for c in retained} >= {1, 2} and len(retained) == sum(r.back != 0 for r in runs.values())
    for context in retained:
        ends = [context[k:] for k in range(len(context))]
        back = sum(runs[run_hash(c)].back for c in ends if run_hash(c) in runs)
        gain = {w: sum(runs[h].gain for c in ends if (h := run_hash((*c, w))) in runs) for w in root}
        assert sum(share * 10 ** (back + gain[w]) for w, share in root.items()) == pytest.approx(1)


def test_suffix_tree_grows_with_the_texts(spark, monkeypatch):
    """A phrase met a few dozen times is learned however large the rest is, whether tasks hold it or a join finds it."""
    texts = [prose(k, 2000, 10**6) + (f" rare{k % 5} phrase{k % 5} again{k % 5}" if k < 200 else "") for k in range(400)]
    docs = frame(spark, [*texts, *(f"rare{k} phrase{k} again{k}" for k in range(5))])
    found = {r.doc_id: r for r in suffix_tree.text_scores(docs).collect()}
    assert all(found[400 + k].score > found[400 + k].base_score + 4 for k in range(5))
    monkeypatch.setattr(suffix_tree, "HELD_SHARE", 1.0)
    joined = {r.doc_id: r for r in suffix_tree.text_scores(docs).collect()}
    assert all(joined[k][:5] == r[:5] and joined[k][5:] == pytest.approx(r[5:]) for k, r in found.items())


def test_token_counts():
    pieces = ["▁", "▁a", "a", "b", "ab", "▁ab", "abc", "c", "ca", "é"]
    scores = token_counts.PieceScores(pieces)
    value = {p.encode(): scores.scores[scores.hashes == Spans(np.frombuffer(p.encode(), np.uint8))(np.array([0]), np.array([len(p.encode())]))][0] for p in pieces}

    def plain(word: bytes) -> int:
        text, best = token_counts.WORD_START + word, [(0.0, 0)]
        for end in range(1, len(text) + 1):
            steps = [(best[end - 1][0] + scores.other, best[end - 1][1] + 1)]
            steps += [(best[a][0] + value[text[a:end]], best[a][1] + 1) for a in range(end) if text[a:end] in value]
            best.append(max(steps, key=lambda s: s[0]))
        return best[-1][1]

    texts = [b"a", b"ab", b"abc", b"abca", b"abcabcabx", "éa☃".encode(), b"c" * 500, b"zz"]
    assert scores.counts(texts).tolist() == [plain(t) for t in texts]


def test_quality_depends_on_the_text_alone(spark):
    texts = [prose(k, 30) + "\n \n" * (k % 2) for k in range(40)] + ["", " \n\n start", None, "x"]
    alone = [np.concatenate(list(quality.term_counts(pa.array([t], pa.string())))) for t in texts]
    for order in (range(len(texts)), range(len(texts) - 1, -1, -1)):
        together = np.concatenate(list(quality.term_counts(pa.array([texts[k] for k in order], pa.string()))))
        assert np.allclose(together, np.concatenate([alone[k] for k in order]))
