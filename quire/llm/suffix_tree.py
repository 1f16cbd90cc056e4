"""Language-model scores of texts from a probabilistic suffix tree over words."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.filters import build
from quire.llm.labelled import fold
from quire.llm.words import follow, mix, slices, words
from quire.session import stored

END = np.uint64(0x5E9D0FF1CE)
DISCOUNT = 0.5
LEAST_CONTEXT, LEAST_ENTRY = 8, 3
# Tasks hold what makes up this share of the training tokens; rarer words and runs are looked up by a join.
HELD_SHARE = 3e-7


class Tokens(NamedTuple):
    """Tokens of the rows first .. first + rows: hashes of words, with END after each text's last."""

    first: int
    rows: int
    row: np.ndarray
    token: np.ndarray

    def runs(self, longest: int) -> list[np.ndarray]:
        """For 1, 2, ... tokens: the hash of the run that ends at each place, 0 where the text begins later."""
        place = np.arange(len(self.row)) - np.searchsorted(self.row, self.row)
        found = [self.token]
        for length in range(1, longest):
            run = np.zeros(len(self.row), np.uint64)
            run[1:] = follow(found[-1][:-1], self.token[1:])
            run[place < length] = 0
            found.append(run)
        return found


def tokens(column: pa.Array) -> Iterator[Tokens]:
    for part in words(column):
        ends = np.searchsorted(part.row, np.arange(1, part.rows + 1))
        yield Tokens(part.first, part.rows, np.insert(part.row, ends, np.arange(part.rows)), np.insert(part.hashes, ends, END))


class Table(NamedTuple):
    """Values by ascending 64-bit hash; ``first`` tells where the hashes with each beginning start."""

    keys: np.ndarray
    values: np.ndarray
    first: np.ndarray
    shift: np.uint64

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> Table:
        order, bits = np.argsort(keys), max(4, len(keys).bit_length())
        keys, shift = keys[order], np.uint64(64 - bits)
        first = np.searchsorted(keys >> shift, np.arange((1 << bits) + 1, dtype=np.uint64)).astype(np.int32)
        return cls(keys, np.asarray(values, float)[order], first, shift)

    def find(self, keys: np.ndarray, default: float = 0.0) -> np.ndarray:
        found, open_ = np.full(len(keys), default), np.arange(len(keys))
        begin = (keys >> self.shift).astype(np.int64)
        at, end = self.first[begin], self.first[begin + 1]
        while len(open_):
            left = at < end
            at, end, open_ = at[left], end[left], open_[left]
            same = self.keys[at] == keys[open_]
            found[open_[same]] = self.values[at[same]]
            at, end, open_ = at[~same] + 1, end[~same], open_[~same]
        return found


class SuffixTree(NamedTuple):
    """Numbers of all and of distinct tokens, and what each run of words adds to the log probability of a text that holds it.

    ``runs`` has run (hash), count, back and gain.  ``back`` is the log10 of the weight that the run, as a context, leaves
    to the next shorter one; ``gain`` is what its last word gains by being listed after the others.  So the log
    probability of a word is that of its share, plus back of every context before it and gain of every run it ends.
    """

    tokens: int
    distinct: int
    runs: DataFrame


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.astype(np.uint64).view(np.int64))


def word_counts(texts: DataFrame) -> DataFrame:
    """word (hash) and count over all texts, ends included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            word, n = np.unique(np.concatenate([x.token for x in tokens(batch.column(0))] or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.record_batch({"word": _signed(word), "count": n.astype(np.int64)})

    return texts.mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def _planes(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second ones, and so on: bytes that are mostly 0 lie together and compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _values(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    size = np.dtype(kind).itemsize
    return [np.frombuffer(x.as_buffer(), np.uint8).reshape(size, -1).T.copy().view(kind).ravel() for x in column]


def _frequent_runs(texts: DataFrame, runs: Callable[[pa.RecordBatch], np.ndarray], tokens: int) -> DataFrame:
    """run, count and place (hash of the run and of a text that has it) of the runs that occur LEAST_ENTRY times.

    Most runs occur once, so nearly all of them are shuffled.  They go in ascending order, as gaps, in blocks of those that
    begin with the same bits; there are enough blocks to add up few runs at once.
    """
    bits = max(8, (tokens >> 19).bit_length())
    shift = np.uint64(64 - bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 3000):
            found = runs(batch)
            run, first, n = np.unique(found[0], return_index=True, return_counts=True)
            text = found[3, first].astype(np.uint8)
            block, begins = np.unique(run >> shift, return_index=True)
            parts = [slice(*x) for x in zip(begins, [*begins[1:], len(run)], strict=True)]
            yield pa.record_batch([pa.array(block.astype(np.int64)), *(pa.array(x, pa.binary()) for x in (
                [_planes(np.diff(run[k], prepend=np.uint64(0))) for k in parts], [_planes(n[k]) for k in parts], [text[k].tobytes() for k in parts]))], names)

    def add_up(block: pa.Table) -> pa.Table:
        run = np.concatenate([np.cumsum(x, dtype=np.uint64) for x in _values(block["gaps"], np.uint64)])
        n, text = np.concatenate(_values(block["counts"], np.int64)), np.concatenate(_values(block["texts"], np.uint8))
        order = np.argsort(run, kind="stable")
        run = run[order]
        first = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]]))
        total = np.add.reduceat(n[order], first)
        kept = total >= LEAST_ENTRY
        run, text = run[first[kept]], text[order[first[kept]]]
        return pa.table({"run": _signed(run), "count": total[kept], "place": _signed(_place(run, text))})

    names = ["block", "gaps", "counts", "texts"]
    return texts.mapInArrow(count, "block long, gaps binary, counts binary, texts binary").groupBy("block").applyInArrow(add_up, "run long, count long, place long")


def _place(run: np.ndarray, text: np.ndarray) -> np.ndarray:
    return run ^ (text.astype(np.uint64) << np.uint64(56))


def _run_counts(texts: DataFrame, shorter: DataFrame, length: int, total: int) -> DataFrame:
    """run, context (all but its last token), ending (all but its first) and count of the runs of ``length`` + 1 tokens.

    ``shorter`` has the counts of the runs of ``length`` tokens, ``total`` is the number of tokens.  A run is no more
    frequent than its parts, so those with a part that is too rare are left out before the shuffle.  The others are first
    counted by their hash alone; the parts of the frequent ones are looked up in a second pass.  Texts are told apart by
    one byte of their hash, and only those with the byte of one text that has the run give its parts.
    """
    contexts, endings = (shorter.filter(F.col("count") >= least).select("run") for least in (LEAST_CONTEXT, LEAST_ENTRY))
    may_lead, may_end = build(contexts, contexts.count()), build(endings, endings.count())

    def runs(batch: pa.RecordBatch) -> np.ndarray:
        """Rows of run, context, ending and the text's byte for each place of the texts."""
        found = [np.zeros((4, 0), np.uint64)]
        for part in tokens(batch.column(0)):
            *_, ending, run = part.runs(length + 1)
            text = mix(np.add.reduceat(part.token, np.searchsorted(part.row, np.arange(part.rows)))) >> np.uint64(56)
            at = np.flatnonzero(run)
            at = at[may_lead(ending[at - 1])]
            at = at[may_end(ending[at])]
            found.append(np.stack([run[at], ending[at - 1], ending[at], text[part.row[at]]]))
        return np.concatenate(found, axis=1)

    counted = stored(_frequent_runs(texts, runs, total))
    frequent = build(counted.select("place"), counted.count())

    def take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 3000):
            found = runs(batch)
            found = found[:, frequent(_place(found[0], found[3]))]
            found = found[:3, np.unique(found[0], return_index=True)[1]]
            yield pa.record_batch(list(map(_signed, found)), ["run", "context", "ending"])

    return texts.mapInArrow(take_apart, "run long, context long, ending long").distinct().join(counted.select("run", "count"), "run")


def fit(texts: DataFrame, counts: DataFrame, depth: int = 3, gain: float = 0.02) -> SuffixTree:
    """Grow the tree one word of context at a time.

    Every context that occurs LEAST_CONTEXT times is examined, with the next words that follow it LEAST_ENTRY times.
    It is retained when its next words diverge from those of the next shorter context: by ``gain`` nats for each token,
    and by more than the cost of its entries.  So the tree grows with the texts.
    """
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    n, size, chance, back = (F.col(c) for c in ("count", "size", "chance", "back"))
    level = counts.select(F.col("word").alias("run"), "count", ((n + 1) / (total + distinct + 1)).alias("chance"))
    parts = []
    for length in range(1, depth + 1):
        # ``chance`` is that of the last word after the next shorter context, which ends the run's own.
        listed = stored(_run_counts(texts, level, length, total)
                        .join(level.select(F.col("run").alias("ending"), "chance"), "ending")
                        .join(level.filter(n >= LEAST_CONTEXT).select(F.col("run").alias("context"), n.alias("size")), "context"))
        others, left = size - F.col("listed"), F.greatest(1 - F.col("chances"), F.lit(1e-9))
        profit = F.col("profit") + F.when(others > 0, others * F.log(others / size / left)).otherwise(0.0)
        cost = 0.5 * math.log(max(total, 2)) * (F.col("entries") + (others > 0).cast("int"))
        kept = stored(listed.groupBy("context", "size")
                      .agg(F.sum("count").alias("listed"), F.sum("chance").alias("chances"), F.count("*").alias("entries"), F.sum(n * F.log(n / size / chance)).alias("profit"))
                      .filter((profit > gain * size) & (profit > cost))
                      .select("context", "size", ((others + DISCOUNT * F.col("entries")) / size).alias("back")))
        after = F.coalesce(back * chance + (n - DISCOUNT) / size, chance)
        level = stored(listed.join(kept.drop("size"), "context", "left")
                       .select("run", "count", after.alias("chance"), F.coalesce(F.log10(after / (back * chance)), F.lit(0.0)).alias("gain")))
        parts += [kept.select(F.col("context").alias("run"), size.alias("count"), F.log10("back").alias("back"), F.lit(0.0).alias("gain")),
                  level.filter("gain != 0").select("run", "count", F.lit(0.0).alias("back"), "gain")]
    runs = reduce(DataFrame.unionByName, parts).groupBy("run").agg(F.max("count").alias("count"), F.sum("back").alias("back"), F.sum("gain").alias("gain"))
    return SuffixTree(total, distinct, stored(runs))


def _held(rows: DataFrame, key: str, value: Column) -> Table:
    """Values of the given rows, few enough for every task."""
    found = rows.select(key, value.cast("double").alias("value")).toPandas()
    return Table.of(found[key].to_numpy(np.int64).view(np.uint64), found["value"].to_numpy(float))


def text_scores(docs: DataFrame, folds: int = 7, held_out: int = 2, depth: int = 3) -> DataFrame:
    """Log10 probability of every whole text under the tree, and under word shares alone.

    Words are runs outside space and \\x09-\\x0D with A-Z in lower case; an end follows the last word and counts as a
    token, so null and empty texts have one.  The fold ``held_out`` of doc_id's CRC-32 takes no part in learning.
    Returns doc_id, held_out, n_tokens, n_known (tokens that occur in training), train_tokens, base_score, score.
    The longest retained context before a token gives its probability.  Tasks hold the frequent words and runs only;
    the others take part in joins with the counts of all words and with the whole tree.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = rows.filter(fold(folds) != held_out).select("text")
    counts = stored(word_counts(texts))
    tree = fit(texts, counts, depth)
    unit = float(np.log10(tree.tokens + tree.distinct + 1))
    frequent, adds = F.col("count") >= HELD_SHARE * tree.tokens, F.col("back") + F.col("gain")
    held_words = _held(counts.filter(frequent), "word", F.log10(F.col("count") + 1.0) - unit)
    held_runs, rare_runs = _held(tree.runs.filter(frequent), "run", adds), tree.runs.filter(~frequent).select("run", adds.alias("adds"))
    may_add = build(rare_runs.select("run"), rare_runs.count())

    def lists(row: np.ndarray, values: np.ndarray, rows: int) -> pa.Array:
        ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=rows))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), _signed(values[np.argsort(row, kind="stable")]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for part in tokens(batch.column(1)):
                base = held_words.find(part.token, np.nan)
                known = ~np.isnan(base)
                more, places, rare = np.zeros(part.rows), [], []
                for run in part.runs(depth + 1):
                    at = np.flatnonzero(run)
                    value = held_runs.find(run[at], np.nan)
                    there = ~np.isnan(value)
                    more += np.bincount(part.row[at[there]], value[there], part.rows)
                    at = at[~there]
                    at = at[may_add(run[at])]
                    places.append(part.row[at])
                    rare.append(run[at])
                total = lambda values: np.bincount(part.row, values, part.rows)
                yield pa.record_batch({
                    "doc_id": batch.column(0).slice(part.first, part.rows), "n_tokens": total(None).astype(np.int64), "known": total(known).astype(np.int64),
                    "base": total(np.where(known, base, -unit)), "more": more,
                    "words": lists(part.row[~known], part.token[~known], part.rows), "runs": lists(np.concatenate(places), np.concatenate(rare), part.rows)})

    scored = stored(rows.mapInArrow(score, "doc_id long, n_tokens long, known long, base double, more double, words array<long>, runs array<long>").withColumn("row", F.monotonically_increasing_id()))
    rare_words = scored.select("row", F.explode("words").alias("word")).join(counts, "word").groupBy("row").agg(F.count("*").alias("met"), F.sum(F.log10(F.col("count") + 1.0)).alias("gain"))
    rare_adds = scored.select("row", F.explode("runs").alias("run")).join(rare_runs, "run").groupBy("row").agg(F.sum("adds").alias("adds"))
    base = F.col("base") + F.coalesce("gain", F.lit(0.0))
    return (scored.join(rare_words, "row", "left").join(rare_adds, "row", "left")
            .select("doc_id", (fold(folds) == held_out).alias("held_out"), "n_tokens", (F.col("known") + F.coalesce("met", F.lit(0))).alias("n_known"),
                    F.lit(tree.tokens).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("more") + F.coalesce("adds", F.lit(0.0))).alias("score")))
