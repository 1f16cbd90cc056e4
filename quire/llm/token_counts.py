"""Token counts of a unigram segmentation, worked out once for each shared beginning of words."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.words import Spans, words

WORD_START = "▁".encode()
MOST_KNOWN_WORDS = 1_000_000


class PieceScores:
    """Pieces of a vocabulary with unigram scores, and the token counts of the words met so far.

    Vocabulary files give ranks, not frequencies, so the piece of rank r has the probability of Zipf's law, in
    proportion to 1 / (r + 1).  A byte outside all pieces is a token by itself, less likely than any piece.
    """

    def __init__(self, pieces: list[str]):
        texts = [p.encode() for p in pieces]
        size = np.array([len(t) for t in texts], np.int64)
        end = np.cumsum(size)
        hashes = Spans(np.frombuffer(b"".join(texts), np.uint8))(end - size, end)
        order = np.argsort(hashes, kind="stable")
        score = -np.log(np.arange(len(pieces)) + 1.0) - np.log(np.log(len(pieces) + 1.0) + 0.5772)
        self.hashes, self.scores = hashes[order], score[order]
        self.lengths = np.unique(size)[::-1].tolist()
        self.other = 2 * float(score.min())
        self.known: dict[int, int] = {}

    def counts(self, texts: list[bytes]) -> np.ndarray:
        """Tokens of the best segmentation of each distinct word.

        The sorted words form a trie: at each depth, words with the same bytes so far are neighbours and share a node.
        A node's forward score is the best of its ancestors' scores plus the piece in between, so it is computed once
        for all words below; the count of tokens on the best path is kept with it.
        """
        order = np.array(sorted(range(len(texts)), key=texts.__getitem__), np.int64)
        texts = [WORD_START + texts[k] for k in order]
        size = np.array([len(t) for t in texts], np.int64)
        start = np.cumsum(size) - size
        data = np.frombuffer(b"".join(texts), np.uint8)
        hashed, out = Spans(data), np.zeros(len(texts), np.int64)
        node = np.zeros(len(texts), np.int64)  # of each word at the current depth
        levels = {0: (node, np.zeros(1), np.zeros(1, np.int64))}
        alive = np.arange(len(texts))
        for depth in range(1, int(size.max(initial=0)) + 1):
            alive = alive[size[alive] >= depth]
            byte, above = data[start[alive] + depth - 1], node[alive]
            new = np.ones(len(alive), bool)
            new[1:] = (byte[1:] != byte[:-1]) | (above[1:] != above[:-1])
            first = alive[new]  # a word for each node
            node = np.empty(len(texts), np.int64)
            node[alive] = np.cumsum(new) - 1
            score, count = levels[depth - 1][1][levels[depth - 1][0][first]] + self.other, levels[depth - 1][2][levels[depth - 1][0][first]] + 1
            for length in self.lengths:
                if length > depth:
                    continue
                piece = hashed(start[first] + depth - length, start[first] + depth)
                at = np.minimum(np.searchsorted(self.hashes, piece), len(self.hashes) - 1)
                hit = np.flatnonzero(self.hashes[at] == piece)
                before, scores, counts = levels[depth - length]
                before = before[first[hit]]
                better = scores[before] + self.scores[at[hit]]
                gain = better > score[hit]
                score[hit[gain]], count[hit[gain]] = better[gain], counts[before[gain]] + 1
            levels[depth] = (node, score, count)
            levels.pop(depth - self.lengths[0], None)
            ended = alive[size[alive] == depth]
            out[order[ended]] = count[node[ended]]
        return out

    def texts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Words and tokens of each text."""
        if len(self.known) > MOST_KNOWN_WORDS:
            self.known = {}
        parts, fresh = [], {}
        for part in words(column, lower=False):
            hashes, first, which = np.unique(part.hashes, return_index=True, return_inverse=True)
            keys = hashes.tolist()
            new = [k for k, h in enumerate(keys) if h not in self.known and h not in fresh]
            fresh.update(zip((keys[k] for k in new), part.texts(first[new]), strict=True))
            parts.append((part.first, part.rows, part.row, keys, which))
        self.known.update(zip(fresh, self.counts([t.encode() for t in fresh.values()]).tolist(), strict=True))
        n_words, n_tokens = np.zeros(len(column), np.int64), np.zeros(len(column), np.int64)
        for first, rows, row, keys, which in parts:
            tokens = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[which]
            n_words[first:first + rows] = np.bincount(row, minlength=rows)
            n_tokens[first:first + rows] = np.bincount(row, tokens, rows)
        return n_words, n_tokens


@lru_cache(maxsize=1)
def piece_scores(path: str) -> PieceScores:
    """The ordinary pieces of a sentencepiece model file, by rank."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ranks = (k for k in range(model.get_piece_size()) if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k)))
    return PieceScores([model.id_to_piece(k) for k in ranks])


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_words and n_tokens of every whole text.

    Words part at space and \\x09-\\x0D; each is segmented by itself, with the mark of a word's start before it.  Null and
    empty texts have neither words nor tokens.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = piece_scores(vocabulary)
        for batch in batches:
            n_words, n_tokens = scores.texts(batch.column(1))
            yield pa.record_batch([batch.column(0), pa.array(n_words), pa.array(n_tokens)], ["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, "doc_id long, n_words long, n_tokens long")
