"""Packing of tokenised documents into training sequences by vector best fit."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.words import slices, words
from quire.session import ensure_checkpoint_dir

END_ID, MAX_TOKENS = 1, 4096
GROUP_PIECES = 20_000
# Distinct words that a process remembers, and how many of them the tokenizer gets at a time.
MOST_KNOWN_WORDS, WORDS_AT_ONCE = 400_000, 4000
LINE_WORDS = 64


class WordIds:
    """Token ids of words, each distinct word encoded once as long as it is remembered.

    It suits tokenizers that ignore white space and the case of A-Z, and never join a letter or digit to a comma or full
    stop that follows: there a text's ids are those of its words in turn.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        mark = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.marks_ends, vocabulary = bool(mark), self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if mark and token.endswith(mark)]] = True
        self._forget()

    def _forget(self) -> None:
        """Start with no word; the first of the stored ids is END_ID."""
        self.keys, self.begin, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.ids, self.used = np.full(1 << 16, END_ID, np.uint32), 1

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in turn, and how many each text has."""
        encoded = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        size = np.fromiter(map(len, encoded), np.int32, len(encoded))
        return np.fromiter(chain.from_iterable(encoded), np.uint32, int(size.sum())), size

    def _encode_letters(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of letters only, faster: they are encoded as lines and parted after ids that end a word."""
        ids, _ = self._encode([" ".join(texts[k:k + LINE_WORDS]) for k in range(0, len(texts), LINE_WORDS)])
        ends = np.flatnonzero(self.ends_word[ids])
        # Each word has at least one such id.  A letter that the tokenizer takes for something else may add some.
        return (ids, np.diff(ends, prepend=-1).astype(np.int32)) if len(ends) == len(texts) else self._encode(texts)

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        letters = np.fromiter((self.marks_ends and text.lower().isalpha() for text in texts), bool, len(texts))
        order = np.argsort(~letters, kind="stable")
        texts, lettered = [texts[k] for k in order.tolist()], int(letters.sum())
        (ids, size), (more_ids, more_size) = self._encode_letters(texts[:lettered]), self._encode(texts[lettered:])
        size = np.concatenate([size, more_size])
        used = self.used + len(ids) + len(more_ids)
        if used > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids) // 2, used - len(self.ids)), np.uint32)])
        self.ids[self.used:used] = np.concatenate([ids, more_ids])
        begin, back = (self.used + np.cumsum(size) - size).astype(np.int32), np.argsort(order)
        keys = np.concatenate([self.keys, hashes])
        order = np.argsort(keys, kind="stable")  # two sorted runs: this only merges them
        self.keys, self.begin, self.size = keys[order], np.concatenate([self.begin, begin[back]])[order], np.concatenate([self.size, size[back]])[order]
        self.used = used

    def _knows(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(hashes), bool)
        return self.keys[np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)] == hashes

    def texts(self, column: pa.Array) -> Iterator[np.ndarray]:
        """For each text of the column its ids, then END_ID; null counts as empty."""
        for part in words(column, stops=True):
            if len(self.keys) > MOST_KNOWN_WORDS:
                self._forget()
            hashes, first, which = np.unique(part.hashes, return_index=True, return_inverse=True)
            new = np.flatnonzero(~self._knows(hashes))
            for low in range(0, len(new), WORDS_AT_ONCE):
                some = new[low:low + WORDS_AT_ONCE]
                self._learn(hashes[some], part.texts(first[some]))
            at = np.searchsorted(self.keys, hashes)[which]
            ends = np.searchsorted(part.row, np.arange(1, part.rows + 1))
            begin, size = np.insert(self.begin[at].astype(np.int64), ends, 0), np.insert(self.size[at], ends, 1)
            total = np.cumsum(size, dtype=np.int64)
            ids = self.ids[np.arange(total[-1]) + np.repeat(begin - total + size, size)]
            yield from np.split(ids, total[ends + np.arange(part.rows)][:-1])


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer: str, max_tokens: int = MAX_TOKENS, with_ids: bool = False) -> DataFrame:
    """The documents' token ids in pieces: doc_id, piece, start, length, ids_crc32 and, if asked for, ids.

    Only documents of more than ``max_tokens`` ids are cut.  The CRC-32 is that of the ids as unsigned little-endian
    32-bit numbers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer)
        for batch in slices(batches):
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.texts(batch.column(1)), strict=True):
                for piece, start in enumerate(range(0, len(ids), max_tokens)):
                    part = ids[start:start + max_tokens].astype("<u4")
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes()), part.astype(np.int32) if with_ids else None))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            yield pa.record_batch([pa.array(x, t) for x, t in zip(columns, types, strict=False)], names)

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())][:5 + with_ids]
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + with_ids]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacity: tuple[int, int, int], weights: tuple[float, float, float] = (1.0, 0.05, 0.05)) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, given in descending length.

    A bin holds so many tokens, documents and squared lengths (the cost of attention inside documents).  An item goes
    to the bin that can take it under all three and is then fullest: the weighted norm of what remains is least.  A new
    bin opens only when none can take it.
    """
    left = np.empty((3, 1024))
    full, used = np.array(capacity, float), 0
    scale = np.array(weights) / full
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    least = lengths.min(initial=capacity[0])
    names = np.zeros(1024, np.int64)
    opened = 0
    for k, length in enumerate(lengths.tolist()):
        need = np.array([length, 1, length * length], float)
        after = left[:, :used] - need[:, None]
        norm = np.where((after >= 0).all(axis=0), ((after * scale[:, None]) ** 2).sum(axis=0), np.inf)
        at = int(norm.argmin()) if used else 0
        if not used or norm[at] == np.inf:
            if used == left.shape[1]:
                left, names = np.concatenate([left, left], axis=1), np.concatenate([names, names])
            at, used = used, used + 1
            left[:, at], names[at], opened = full, opened, opened + 1
        bins[k], offsets[k] = names[at], capacity[0] - left[0, at]
        left[:, at] -= need
        if left[0, at] < least or left[1, at] < 1:  # closed: the last open bin takes its place
            used -= 1
            left[:, at], names[at] = left[:, used], names[used]
    return bins, offsets


def pack(pieces: DataFrame, max_tokens: int = MAX_TOKENS, max_documents: int | None = None, max_cost: int | None = None) -> DataFrame:
    """Add sequence_id and offset to the pieces.

    Sequences hold at most ``max_tokens`` ids, ``max_documents`` pieces and ``max_cost`` summed squared lengths; the
    last two can't bind unless given.  Full pieces are sequences by themselves.  The others are dealt by hash into
    groups of about GROUP_PIECES, packed in parallel; each group leaves few half-full sequences at its end.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()
    capacity = (max_tokens, max_documents or max_tokens, max_cost or max_tokens ** 2)
    if max_cost and max_cost < max_tokens ** 2 and pieces.filter(F.col("length") ** 2 > max_cost).limit(1).count():
        raise ValueError("max_cost is less than the cost of a single piece")
    open_pieces = pieces.filter(F.col("length") < max_tokens)
    groups = max(1, round(open_pieces.count() / GROUP_PIECES))

    def fill(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        bins, offsets = best_fit(rows["length"].to_numpy(), capacity)
        sequences = rows["group"].to_numpy() << 32 | bins
        return rows.append_column("sequence_id", pa.array(sequences)).append_column("offset", pa.array(offsets)).select(names)

    names = [*pieces.columns, "sequence_id", "offset"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema), "sequence_id long, offset long"])
    packed = open_pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))).groupBy("group").applyInArrow(fill, schema)
    whole = pieces.filter(F.col("length") >= max_tokens).select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(whole)


def sequences(packed: DataFrame) -> DataFrame:
    """sequence_id and ids of the packed sequences, from pieces that carry their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda x: x["ids"])).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pieces of all documents with their place in the packed sequences; a null text gives the single id END_ID."""
    return pack(token_pieces(docs, tokenizer))
