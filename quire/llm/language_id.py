"""Language of texts by prediction by partial matching over bytes.

For each language, a tree of byte contexts keeps what followed each context of up to ``ORDER`` bytes.  A byte is coded after
the longest context that the tree knows; if it never followed there, an escape is coded and the next shorter context takes
over, down to an equal choice among all bytes.  Escapes have the weight of the number of different bytes seen (method C).
The counts stay as learned, so the code length of a text is exact, and the language with the shortest code is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.labelled import fold
from quire.llm.words import CHUNK_BYTES, mix, raw

ORDER = 4
# Documents and bytes of text that each language is learned from, at most.
MOST_LABELLED, MOST_BYTES = 2000, 4 << 20
UNKNOWN = "und"


def texts_bytes(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The column's texts, about a megabyte at a time: first row, rows, bytes with A-Z as a-z, and row of each byte."""
    data, offsets = raw(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        part = data[offsets[first]:offsets[last]]
        part = part + 32 * ((part >= 65) & (part <= 90)).astype(np.uint8)
        yield first, last - first, part, np.repeat(np.arange(last - first), np.diff(offsets[first:last + 1]))
        first = last


def grams(data: np.ndarray, row: np.ndarray) -> list[np.ndarray]:
    """For 1 to ORDER + 1 bytes, the run that ends at each place as a number; 0 where the text begins later.

    A leading 1 bit keeps runs of different lengths apart.
    """
    place, found = np.arange(len(row)) - np.searchsorted(row, row), []
    run = np.zeros(len(data), np.uint64)
    for length in range(1, ORDER + 2):
        run = run | (data.astype(np.uint64) << np.uint64(8 * (length - 1)))
        found.append(np.where(place >= length - 1, run | np.uint64(1 << 8 * length), np.uint64(0)))
        data = np.concatenate([data[:1], data[:-1]])
    return found


class Runs(NamedTuple):
    """Finds the row of a run of bytes: rows are ordered by hash, and ``first`` leads to those of each hash range."""

    keys: np.ndarray
    first: np.ndarray
    shift: np.uint64

    @classmethod
    def of(cls, keys: np.ndarray) -> tuple[Runs, np.ndarray]:
        """The finder, and the order that the rows must be brought into."""
        bits = max(4, int(4 * len(keys)).bit_length())
        hashes = mix(keys)
        order = np.argsort(hashes)
        shift = np.uint64(64 - bits)
        first = np.searchsorted(hashes[order] >> shift, np.arange((1 << bits) + 1, dtype=np.uint64))
        return cls(keys[order], first.astype(np.int32), shift), order

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row of each key, -1 for those that aren't there."""
        at = np.full(len(keys), -1)
        slot = (mix(keys) >> self.shift).astype(np.int64)
        row, end, open_ = self.first[slot], self.first[slot + 1], np.arange(len(keys))
        while len(open_):
            left = row < end
            row, end, open_ = row[left], end[left], open_[left]
            same = self.keys[row] == keys[open_]
            at[open_[same]] = row[same]
            row, end, open_ = row[~same] + 1, end[~same], open_[~same]
        return at


class LanguageModel(NamedTuple):
    """Code lengths in bits, one column for each language.

    ``lengths`` has what the last byte of a run costs after the others, escapes included; ``escapes`` what it costs to
    leave the run as a context (0 where the language doesn't know it).
    """

    languages: list[str]
    runs: Runs
    lengths: np.ndarray
    escapes: np.ndarray
    empty: np.ndarray

    def code_lengths(self, column: pa.Array) -> np.ndarray:
        """Bits that each text takes in each language."""
        out = [np.zeros((0, len(self.languages)))]
        for _, rows, data, row in texts_bytes(column):
            bits = np.zeros((rows, len(self.languages)))
            if len(data):
                ends = grams(data, row)
                left = np.arange(len(data))
                for length in range(ORDER + 1, 0, -1):
                    run = ends[length - 1][left]
                    at = self.runs.find(run)
                    bits += _sums(row[left], self.lengths, at, rows)
                    # Places without this run escape from its context, unless the text begins later.
                    left = left[at < 0]
                    if length > 1 and len(left):
                        within = left[ends[length - 1][left] > 0]
                        bits += _sums(row[within], self.escapes, self.runs.find(ends[length - 2][within - 1]), rows)
                bits += np.bincount(row[left], minlength=rows)[:, None] * (self.empty + 8)
            out.append(bits)
        return np.concatenate(out)


def _sums(row: np.ndarray, values: np.ndarray, at: np.ndarray, rows: int) -> np.ndarray:
    """Sum of the values found (``at`` not -1) for each row; ``row`` ascends."""
    there = at >= 0
    found = np.zeros((there.sum() + 1, values.shape[1]))
    np.cumsum(values[at[there]], axis=0, dtype=float, out=found[1:])
    ends = np.searchsorted(row[there], np.arange(rows + 1))
    return found[ends[1:]] - found[ends[:-1]]


def build(languages: list[str], language: np.ndarray, run: np.ndarray, count: np.ndarray) -> LanguageModel:
    """The model from how often each run of bytes occurs in each language (by number)."""
    keys, which = np.unique(run, return_inverse=True)
    counts = np.zeros((len(keys), len(languages)))
    counts[which, language] = count
    size = np.zeros(len(keys), np.int64)
    for length in range(1, ORDER + 2):
        size[keys >= np.uint64(1 << 8 * length)] = length
    lengths, escapes, empty = np.zeros(counts.shape), np.zeros(counts.shape), np.zeros(len(languages))
    for length in range(1, ORDER + 2):
        here = np.flatnonzero(size == length)
        n = counts[here]
        # Runs with the same context lie together, as their last byte is the lowest.
        context, group = np.unique(keys[here] >> np.uint64(8), return_inverse=True)
        total, kinds = np.zeros((2, len(context), len(languages)))
        np.add.at(total, group, n)
        np.add.at(kinds, group, n > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            leave = np.where(kinds > 0, np.log2((total + kinds) / kinds), 0.0)
            seen = np.log2((total + kinds)[group] / n)
        if length == 1:
            empty = leave[0] if len(context) else empty
            shorter = np.full(n.shape, 8.0)
        else:
            escapes[np.searchsorted(keys, context)] = leave
            below = (keys[here] & np.uint64((1 << 8 * (length - 1)) - 1)) | np.uint64(1 << 8 * (length - 1))
            shorter = lengths[np.searchsorted(keys, below)]
        lengths[here] = np.where(n > 0, seen, leave[group] + shorter)
    runs, order = Runs.of(keys)
    return LanguageModel(languages, runs, lengths[order].astype(np.float32), escapes[order].astype(np.float32), empty)


def fit(docs: DataFrame, folds: int = 3, held_out: int = 1) -> LanguageModel:
    """Learn from documents with a language outside the fold ``held_out``.

    Each language gets at most MOST_LABELLED whole texts and MOST_BYTES bytes, chosen by a hash of doc_id.
    """
    known = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("text").cast("string")).filter(
        (fold(folds) != held_out) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = Window.partitionBy("lang").orderBy("chance", "doc_id", "bytes")
    chosen = (known.select("doc_id", "lang", F.xxhash64("doc_id").alias("chance"), F.octet_length("text").alias("bytes"))
              .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= MOST_LABELLED)
              .withColumn("so_far", F.sum("bytes").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .filter(F.col("so_far") <= MOST_BYTES).select("doc_id", "lang", "bytes").distinct())
    texts = known.withColumn("bytes", F.octet_length("text")).join(F.broadcast(chosen), ["doc_id", "lang", "bytes"]).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = batch.column(0).dictionary_encode()
            names, code = language.dictionary, language.indices.to_numpy()
            for first, _, data, row in texts_bytes(batch.column(1)):
                for k in range(len(names)):
                    mine = code[first + row] == k
                    found = np.concatenate(grams(data[mine], row[mine]))
                    run, n = np.unique(found[found > 0], return_counts=True)
                    yield pa.record_batch({"lang": names.take(pa.array(np.full(len(run), k))), "run": run.astype(np.int64), "count": n.astype(np.int64)})

    rows = texts.mapInArrow(count, "lang string, run long, count long").groupBy("lang", "run").agg(F.sum("count").alias("count")).toArrow()
    languages = sorted(rows["lang"].unique().to_pylist())
    number = np.array([languages.index(x) for x in rows["lang"].unique().to_pylist()], np.int64)
    code = rows["lang"].combine_chunks().dictionary_encode().indices.to_numpy() if len(rows) else np.zeros(0, np.int64)
    return build(languages, number[code], rows["run"].to_numpy().astype(np.uint64), rows["count"].to_numpy())


def predicted_languages(docs: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """doc_id, held_out (whether the row's fold took no part in learning), lang_pred and score of every whole text.

    The score is the probability of the language, all learned ones being as likely before the text is read.  A text that is
    null or has no letter, and any text if no language could be learned, gets ``und`` and 0.  The language, source and id
    of a row play no part in its prediction; of equal code lengths, the first language by name wins.  Repeated rows are
    predicted one by one.
    """
    model = fit(docs, folds, held_out)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column(2).to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
            names, score = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            if known.any():
                bits = model.code_lengths(batch.column(1))[known]
                names[known] = np.array(model.languages, object)[bits.argmin(axis=1)]
                score[known] = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
            yield pa.record_batch({"doc_id": batch.column(0), "lang_pred": pa.array(names, pa.string()), "score": score})

    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    found = rows.mapInArrow(predict, "doc_id long, lang_pred string, score double")
    return found.select("doc_id", (fold(folds) == held_out).alias("held_out"), "lang_pred", "score")
