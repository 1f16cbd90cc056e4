"""Small corpora made up for the tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, label int, component_id long"


def prose(seed: int, words: int, vocabulary: int = 3000) -> str:
    chance = random.Random(seed)
    return " ".join(f"w{min(int(chance.paretovariate(0.7)), vocabulary)}" for _ in range(words))


def frame(spark, texts: list[str | None], sources: list[str | None] | None = None):
    """A documents table with columns whose names clash with those of results."""
    sources = sources or ["a"] * len(texts)
    rows = [(k, t, "en", s, len(t or ""), -1, 7, -5) for k, (t, s) in enumerate(zip(texts, sources, strict=True))]
    return spark.createDataFrame(rows, SCHEMA)


def words(text: str | None) -> list[str]:
    import re

    plain = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall("[^\x20\x09-\x0d]+", plain)


ODD = [None, "", " \t\n\x0b\x0c\r", "one", "One", "two words", "é è  x", "x" * 30_000, prose(1, 9000)]
