"""Packed sequences, vector search and quotations: exact round trips and plain computations."""

from __future__ import annotations

import os
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from corpus import ODD, frame, prose
from tokenizers import Tokenizer

from quire.llm import packing, quotations, vector_search


@pytest.mark.parametrize("limits", [{}, {"max_documents": 3}])
def test_packing_round_trip(spark, limits):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, "It's A.B, c... don't 3,5 <|endoftext|> x,y", *(prose(k, 10 + 37 * k % 900) for k in range(120))]
    pieces = packing.token_pieces(frame(spark, texts), path, with_ids=True)
    rows = packing.pack(pieces, **limits).toPandas().sort_values(["sequence_id", "offset"])
    tokenizer = Tokenizer.from_file(path)
    for doc_id, own in rows.groupby("doc_id"):
        own = own.sort_values("piece")
        expected = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, packing.END_ID]
        assert [i for part in own["ids"] for i in part] == expected
        assert own["start"].tolist() == list(range(0, len(expected), 4096))
        assert all(zlib.crc32(np.array(i, "<u4").tobytes()) == c for i, c in zip(own["ids"], own["ids_crc32"], strict=True))
    groups = rows.groupby("sequence_id")
    for _, own in groups:
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 4096
        assert len(own) <= limits.get("max_documents", 4096)
    if not limits:
        assert groups.ngroups <= 1.05 * rows["length"].sum() / 4096 + 1
    assert rows["doc_id"].nunique() == len(texts)


def test_letter_words_are_encoded_in_lines():
    """Also those with letters that become several characters; the words are made up for the test."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = [*(f"{a}x{b}y" for a in "abcdefghijklmn" for b in "opqrstuvwxyz"), "it's", "don't,stop", "a</w>b", "x1y22"]
    for odd in ([], ["İstanbul", "\u0958", "ΑΣ", "ŉ"]):
        encoder, lines = packing.WordIds(file), []
        whole, encoder.tokenizer = encoder.tokenizer, SimpleNamespace(encode_batch_fast=lambda texts, **options: lines.extend(texts) or Tokenizer.from_file(file).encode_batch_fast(texts, **options))
        text = " ".join(words + odd)
        found = next(encoder.texts(pa.array([text])))
        assert found.tolist() == [*whole.encode(text, add_special_tokens=False).ids, packing.END_ID]
        assert odd or len(lines) < 20


def test_nearest(spark):
    chance = np.random.default_rng(5)
    vectors = [chance.normal(size=20).round(2).tolist() for _ in range(400)] + [[0.5] * 20] * 30
    odd = [None, [], [1.0, None], [float("nan")] * 20, [float("inf")] * 20]
    rows = [(k, v, -1) for k, v in enumerate(vectors)] + [(1000 + k, v, -1) for k, v in enumerate(odd)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    whole = np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(int)
    found = vector_search.nearest(data, vector_search.F.col("vec_id") % 50 == 0).filter("vec_id < 1000 and query_id < 1000").collect()
    for query in range(0, 430, 50):
        scores = sorted((-int(whole[query] @ v), k) for k, v in enumerate(whole) if k != query)[:5]
        assert sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query) == [(n + 1, k, -s) for n, (s, k) in enumerate(scores)]
    assert vector_search.nearest(data.limit(0), vector_search.F.lit(True)).count() == 0


def test_replies(spark):
    # Chats made up for the test.
    rows = [(1, 0, "user", "Which shelf?\nThe red one?"), (1, 1, "assistant", "> which  shelf?\nThe left one."),
            (1, 2, "user", ">> Which shelf?\n> The left one.\nThanks!"), (1, 3, "user", "Something else"), (1, 4, "assistant", "> unknown words\nNo."),
            (2, 0, "user", None), (2, 1, "user", ""), (None, 0, "user", "> Which shelf?\nHere"), (3, 5, "user", "> Later\nearly"), (3, 6, "user", "Later")]
    found = quotations.reply_order(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.turn): (r.text, r.reply_to, r.thread, r.depth) for r in found} == {
        (1, 0): ("Which shelf?\nThe red one?", None, 0, 0), (1, 1): ("The left one.", 0, 0, 1), (1, 2): ("Thanks!", 1, 0, 2), (1, 3): ("Something else", None, 3, 0), (1, 4): ("No.", None, 4, 0),
        (2, 0): (None, None, 0, 0), (2, 1): ("", None, 1, 0), (None, 0): ("Here", None, 0, 0), (3, 5): ("early", None, 5, 0), (3, 6): ("Later", None, 6, 0)}
    assert len(found) == len(rows)
