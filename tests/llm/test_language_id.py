"""Code lengths against a byte-by-byte coder, and predictions on made-up languages."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quire.llm.language_id import ORDER, build, grams, predicted_languages, texts_bytes


def coded(text: bytes, learned: list[bytes]) -> float:
    """Bits of the text when each byte is coded after its longest known context, with an escape for each shorter one."""
    runs = Counter(t[i:i + n] for t in learned for n in range(1, ORDER + 2) for i in range(len(t) - n + 1))
    bits = 0.0
    for at in range(len(text)):
        for length in range(min(ORDER, at), -1, -1):
            context = text[at - length:at]
            after = {run[-1:]: n for run, n in runs.items() if len(run) == length + 1 and run[:-1] == context}
            if not after:
                continue
            total = sum(after.values()) + len(after)
            if text[at:at + 1] in after:
                bits -= math.log2(after[text[at:at + 1]] / total)
                break
            bits -= math.log2(len(after) / total)
        else:
            bits += 8
    return bits


def test_code_lengths():
    learned = {"x": [b"banana bandana", b"ban", b"a"], "y": [b"cabana cab", "déjà".encode()]}
    parts = []
    for number, texts in enumerate(learned.values()):
        for _, _, data, row in texts_bytes(pa.array(texts, pa.binary())):
            run, n = np.unique(np.concatenate(grams(data, row)), return_counts=True)
            parts += [(number, r, c) for r, c in zip(run.tolist(), n.tolist(), strict=True) if r]
    language, run, count = map(np.array, zip(*parts, strict=True))
    model = build(list(learned), language, run.astype(np.uint64), count)
    texts = ["banana", "Cab", "", "zebra", "b", None, "déjà vu ban cabana", "nnnnnnnn"]
    expected = [[coded((t or "").lower().encode(), texts) for texts in learned.values()] for t in texts]
    assert np.allclose(model.code_lengths(pa.array(texts)), expected, atol=1e-3)


SYLLABLES = {"aa": ["ka", "lo", "mi", "ne"], "bb": ["sch", "ung", "ein", "ver"], "cc": ["ção", "lh", "ei", "ra"]}


def sentence(language: str, seed: int) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices(SYLLABLES[language], k=chance.randint(1, 4))) for _ in range(30))


@pytest.fixture(scope="module")
def documents(spark):
    known = list(SYLLABLES)
    rows = [(k, sentence(known[k % 3], k), known[k % 3], "aa", 0.5) for k in range(90)]
    odd = [None, "", " 12 %%\n", "é", "ka" * 200_000, sentence("aa", 0)]
    rows += [(100 + k, text, None, None, None) for k, text in enumerate(odd)] + [rows[0], rows[0]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string, score double")


def test_predictions(spark, documents):
    found = predicted_languages(documents).collect()
    assert len(found) == documents.count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in found)
    assert all(r.lang_pred == list(SYLLABLES)[r.doc_id % 3] for r in found if r.doc_id < 90)
    odd = {r.doc_id: r.lang_pred for r in found if r.doc_id >= 100}
    assert [odd[100 + k] for k in range(3)] == ["und"] * 3 and odd[104] == odd[105] == "aa" and odd[103] in SYLLABLES


def test_nothing_to_learn_from(documents):
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    assert {(r.lang_pred, r.score) for r in predicted_languages(unlabelled).collect()} == {("und", 0.0)}
    assert predicted_languages(documents.limit(0)).count() == 0
