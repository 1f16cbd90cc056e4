"""Which tokens of two tokenizers cover the same text, and how often each pair of token ids meets.

The running byte ends of one token list go into a dictionary from end to index, where those of the other are looked up.
Ends that both share cut the lists into groups; within a group, tokens whose byte ranges overlap are linked.
"""

from __future__ import annotations

import gc
import hashlib
import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain, compress, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.words import slices
from quire.session import stored

# Both tokenizers begin a token at a single space between other characters, so a text may be cut there and each distinct
# part aligned once.
_CUT = re.compile(r" (?<=\S )(?=\S)")
MOST_LETTERS = 3_000_000
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Tasks hold the pairs that make up this share of all links, at most a million; rarer ones are looked up by a join.
HELD_SHARE = 1e-6
# What follows an id: another of the same group, the group's ids of B, the next group, the next text.
_MARKS = ",|;\n"


def shared_ends(a_ends: list[int], b_ends: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte end that both token lists have, the number of tokens up to it in A and in B."""
    in_b = dict(zip(b_ends, range(1, len(b_ends) + 1), strict=True))
    found = np.fromiter(map(in_b.get, a_ends, repeat(0)), np.int64, len(a_ends))
    common = np.flatnonzero(found)
    return common + 1, found[common]


class Alignment(NamedTuple):
    """Alignments of texts: for each its groups as text, if asked for, and its numbers of ids of A and B, groups and links;
    linked ids of A and B of all texts in turn."""

    groups: list[str]
    sizes: np.ndarray
    links: tuple[np.ndarray, np.ndarray]


def align(a: list[list[int]], b: list[list[int]], a_length: np.ndarray, b_length: np.ndarray, named: bool = True) -> Alignment:
    """Align the ids that two tokenizers give for the same texts; the lengths are those of each id's bytes.

    The texts are treated as one: as both lists end together at the end of each text, no group reaches over it.
    """
    a_size, b_size = (np.array(list(map(len, ids)), np.int64) for ids in (a, b))
    a_ids, b_ids = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a, b))
    a_ends, b_ends = np.cumsum(a_length[a_ids]), np.cumsum(b_length[b_ids])
    a_cut, b_cut = shared_ends(a_ends.tolist(), b_ends.tolist())
    # Within a group, a link is what lies between one end of either list and the next.
    ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
    ends = ends[np.diff(ends, prepend=0) > 0]
    links = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
    last = np.cumsum(a_size)
    count = lambda found: np.diff(np.searchsorted(found, last, "right"), prepend=0)
    sizes = np.stack([a_size, b_size, count(a_cut), count(links[0] + 1)], axis=1)
    groups = _written(a_ids, b_ids, a_cut, b_cut, np.cumsum(b_size)) if named else []
    return Alignment(groups, sizes, (a_ids[links[0]], b_ids[links[1]]))


def _written(a_ids: np.ndarray, b_ids: np.ndarray, a_cut: np.ndarray, b_cut: np.ndarray, b_last: np.ndarray) -> list[str]:
    """Each text's ids group by group, A before B, with the mark that follows each id."""
    group = np.searchsorted(a_cut, np.arange(len(a_ids)), "right"), np.searchsorted(b_cut, np.arange(len(b_ids)), "right")
    order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
    marks = np.zeros(len(order), np.int64)
    marks[a_cut - 1], marks[len(a_ids) + b_cut - 1] = 1, 2
    marks[len(a_ids) + b_last - 1] = 3
    ids = np.concatenate([a_ids, b_ids])
    names = _marked_ids(1 << int(ids.max(initial=0)).bit_length())
    return "".join(names[(ids * len(_MARKS) + marks)[order]].tolist()).split("\n")[:-1]


@lru_cache(maxsize=1)
def _marked_ids(size: int) -> np.ndarray:
    """Every id below ``size`` as text, once with each mark."""
    return np.array([f"{i}{mark}" for i in range(size) for mark in _MARKS], object)


def _byte_letters() -> dict[str, int]:
    """Letters that byte-level vocabularies write for bytes: printable ones stand for themselves, others follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}


class TokenizerPair:
    """Encodes texts by a byte-level tokenizer (A) and by one of pieces with byte fallback (B); both get one space in front."""

    def __init__(self, byte_level: str, pieces: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        with open(byte_level, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if all(c in letters for c in token)}
        self.a = tiktoken.Encoding("byte level", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=pieces)
        names = self.b.id_to_piece(list(range(self.b.vocab_size())))
        self.bytes = [b""] * (max(ranks.values()) + 1), [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        for token, i in ranks.items():
            self.bytes[0][i] = token
        self.lengths = [np.array(list(map(len, known)), np.int64) for known in self.bytes]
        self.base = len(names)

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each text, which begins with a space, by both tokenizers."""
        return [self.a.encode_ordinary(text) for text in texts], self.b.encode([text[1:] for text in texts], num_threads=1)

    def whole(self, texts: list[str], a: list[list[int]], b: list[list[int]]) -> list[bool]:
        """Whether both tokenizers give back each text byte by byte."""
        known_a, known_b = (known.__getitem__ for known in self.bytes)
        return [b"".join(map(known_a, x)) == text == b"".join(map(known_b, y)) for text, x, y in zip(map(str.encode, texts), a, b, strict=True)]


@lru_cache(maxsize=1)
def tokenizer_pair(byte_level: str, pieces: str) -> TokenizerPair:
    return TokenizerPair(byte_level, pieces)


@contextmanager
def _no_cycles() -> Iterator[None]:
    """Pause the search for reference cycles, which would go through millions of lists of ids again and again."""
    searches = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if searches:
            gc.enable()


class _Numbers(dict[str, int]):
    """Numbers parts in the order in which they are first asked for."""

    def __missing__(self, part: str) -> int:
        self[part] = number = len(self)
        return number


class KnownParts:
    """Parts of texts by number, each aligned once as long as it is remembered.

    The space before each part is left out of its name.  Parts that don't come back whole have no tokens.
    """

    def __init__(self, pair: TokenizerPair, named: bool = True):
        self.pair, self.named = pair, named
        self.forget()

    def forget(self) -> None:
        self.number = _Numbers()
        self.groups: list[str] = []
        self.sizes = np.zeros((0, 4), np.int64)
        self.links = np.zeros(0, np.int64)  # of all parts in turn, as id of A times the size of B plus id of B
        self.letters = 0

    def _learn(self, parts: list[str]) -> None:
        parts = [" " + part for part in parts]
        a, b = self.pair.encode(parts)
        good = self.pair.whole(parts, a, b)
        self.letters += sum(map(len, parts))
        found = align(list(compress(a, good)), list(compress(b, good)), *self.pair.lengths, self.named)
        sizes = np.zeros((len(parts), 4), np.int64)
        sizes[good] = found.sizes
        groups = iter(found.groups)
        self.groups += [next(groups) if fine else "" for fine in good] if self.named else []
        self.sizes = np.concatenate([self.sizes, sizes])
        self.links = np.concatenate([self.links, found.links[0] * self.pair.base + found.links[1]])

    @_no_cycles()
    def texts(self, column: pa.Array) -> list[np.ndarray]:
        """For each text the numbers of its parts; none for null and empty texts and those that don't come back whole."""
        rows, known = [], len(self.number)
        for text in column.cast(pa.binary()).to_pylist():
            parts = _CUT.split(text.decode("utf-8", "replace")) if text else []
            rows.append(np.fromiter(map(self.number.__getitem__, parts), np.int64, len(parts)))
        if len(self.number) > known:
            self._learn(list(islice(self.number, known, None)))
        return [row if self.sizes[row, 0].all() else row[:0] for row in rows]


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def pair_counts(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """pair (id of A times the size of B, plus id of B), count (links that hold it) and best (no other A is linked to its B more often)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, times = KnownParts(tokenizer_pair(byte_level, pieces), named=False), np.zeros(0, np.int64)

        def met() -> pa.RecordBatch:
            weight = np.repeat(times, parts.sizes[:, 3])
            pairs, which = np.unique(parts.links, return_inverse=True)
            return pa.record_batch({"pair": pairs, "b": pairs % parts.pair.base, "count": np.bincount(which, weight).astype(np.int64)})

        for batch in slices(batches, 500):
            if parts.letters > MOST_LETTERS:
                yield met()
                parts.forget()
                times = times[:0]
            found = np.bincount(np.concatenate(parts.texts(batch.column(0))), minlength=len(parts.sizes))
            found[:len(times)] += times
            times = found
        yield met()

    counted = _texts(docs).select("text").mapInArrow(count, "pair long, b long, count long").groupBy("pair", "b").agg(F.sum("count").alias("count")).filter("count > 0")
    return counted.select("pair", "count", (F.col("count") == F.max("count").over(Window.partitionBy("b"))).alias("best"))


class Held:
    """Counts of the frequent pairs, and whether each is the best of its B."""

    def __init__(self, counts: DataFrame):
        total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
        self.least = HELD_SHARE * total
        rows = counts.filter(F.col("count") >= self.least).toArrow().sort_by("pair")
        self.pairs, self.counts, self.best = (rows[name].to_numpy() for name in ("pair", "count", "best"))

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each pair is held; and if so, whether it is a best one, and its count."""
        if not len(self.pairs):
            return np.zeros(len(pairs), bool), np.zeros((len(pairs), 2), np.int64)
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        there = self.pairs[at] == pairs
        return there, np.stack([self.best[at] & there, self.counts[at] * there], axis=1)


NUMBERS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def aligned_documents(docs: DataFrame, byte_level: str, pieces: str, with_groups: bool = True) -> DataFrame:
    """How the tokens of two tokenizers cover each whole text.

    Returns for every row doc_id, n_a, n_b, n_groups, n_links, n_best (links to the A that the B is linked to most often in
    all documents, ties included), count_sum (sum over links of how many links hold the same two ids) and groups_sha256,
    and if asked for the hashed text itself: groups such as ``a1,a2|b1;a3|b2,b3``.  Texts that are null or empty, or that a
    tokenizer doesn't give back byte by byte, have zeros and an empty text without a hash.  Rows that repeat an id stay apart.
    """
    counts = stored(pair_counts(docs, byte_level, pieces))
    held = Held(counts)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, numbers, rare = KnownParts(tokenizer_pair(byte_level, pieces)), np.zeros((0, len(NUMBERS)), np.int64), {}
        for batch in slices(batches, 500):
            if parts.letters > MOST_LETTERS:
                parts.forget()
                numbers, rare = numbers[:0], {}
            rows = parts.texts(batch.column(1))
            if len(new := parts.sizes[len(numbers):]):
                links = parts.links[numbers[:, 3].sum():]
                there, values = held.find(links)
                owner = np.repeat(np.arange(len(numbers), len(parts.sizes)), new[:, 3])
                sums = np.stack([np.bincount(owner - len(numbers), x, len(new)) for x in values.T], axis=1).astype(np.int64)
                for k, pair in zip(owner[~there].tolist(), links[~there].tolist(), strict=True):
                    rare.setdefault(k, []).append(pair)
                numbers = np.concatenate([numbers, np.concatenate([new, sums], axis=1)])
            texts = [";".join([parts.groups[k] for k in row]) for row in rows]
            digests = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in texts]
            total = np.array([numbers[row].sum(axis=0) for row in rows]).reshape(-1, len(NUMBERS))
            others = [[pair for k in row.tolist() if k in rare for pair in rare[k]] for row in rows]
            yield pa.record_batch([batch.column(0), *total.T, pa.array(digests, pa.string()), pa.array(others, pa.list_(pa.int64())),
                                   *[pa.array(texts, pa.string())] * with_groups], ["doc_id", *NUMBERS, "groups_sha256", "rare", *["groups"] * with_groups])

    schema = f"doc_id long, {', '.join(f'{name} long' for name in NUMBERS)}, groups_sha256 string, rare array<long>" + ", groups string" * with_groups
    rows = stored(_texts(docs).mapInArrow(align, schema).withColumn("row", F.monotonically_increasing_id()))
    rare = rows.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("times"))
    more = rare.join(counts.filter(F.col("count") < held.least), "pair").groupBy("row").agg(
        F.sum(F.col("times") * F.col("best").cast("long")).alias("more_best"), F.sum(F.col("times") * F.col("count")).alias("more_count"))
    add = lambda name, extra: (F.col(name) + F.coalesce(extra, F.lit(0))).alias(name)
    return rows.join(more, "row", "left").select("doc_id", *NUMBERS[:4], add("n_best", "more_best"), add("count_sum", "more_count"), "groups_sha256", *["groups"] * with_groups)
