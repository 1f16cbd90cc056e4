"""Exact copies, similar texts and the mix of sources against plain computations."""

from __future__ import annotations

import hashlib
import random
from itertools import combinations

import pytest
from corpus import ODD, frame, prose, words
from pyspark.sql import functions as F

from quire.llm import exact_dedup, mixing, similar_texts


def test_exact_copies(spark):
    texts = [*ODD, "a b", "ab", "a\nb  ", "ab", *[prose(2, 40)] * 30, *(prose(k, 20) for k in range(50))]
    found = {r.doc_id: r for r in exact_dedup.exact_copies(frame(spark, texts)).collect()}
    plain = ["".join(c for c in t or "" if c not in " \t\n\x0b\x0c\r") for t in texts]
    assert len(found) == len(texts)
    for k, text in enumerate(plain):
        copies = [j for j, other in enumerate(plain) if other == text]
        keep = min(copies, key=lambda j: (-len(texts[j] or ""), j))
        assert found[k][1:] == (keep, len(copies), keep == k, hashlib.sha256(text.encode()).hexdigest())
    assert exact_dedup.drop_exact_copies(frame(spark, texts)).count() == len(set(plain))
    assert exact_dedup.exact_copies(frame(spark, [])).count() == 0


def test_one_row_of_each_text_stays(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "other"), (2, "ab"), (None, "none"), (None, "none"), (3, "none "), (None, "x"), (None, "x"), (4, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted((r.text_sha256, r.doc_id or 0) for r in exact_dedup.exact_copies(docs).collect() if r.kept) == sorted(
        (hashlib.sha256(t.encode()).hexdigest(), k) for t, k in [("ab", 1), ("other", 1), ("none", 3), ("x", 0), ("", 4)])
    assert sorted((r.doc_id or 0, (r.text or "").strip()) for r in exact_dedup.drop_exact_copies(docs).collect()) == [(0, "x"), (1, "a b"), (1, "other"), (3, "none"), (4, "")]


def edited(text: str, changes: int, seed: int) -> str:
    chance, parts = random.Random(seed), text.split()
    for _ in range(changes):
        parts[chance.randrange(len(parts))] = f"new{chance.random()}"
    return " ".join(parts)


@pytest.mark.parametrize("seed", [0, 1])
def test_similar_texts(spark, seed):
    base = prose(seed, 150)
    parts = base.split()
    texts = [*ODD, *(edited(base, k % 6, k + seed) for k in range(40)), *(" ".join(parts[:n]) for n in range(110, 150, 3))]
    texts += [" ".join([*(f"own{k}-{j}" for j in range(k)), *parts]) for k in range(0, 45, 4)]  # rare words come first
    texts += [prose(k, 60) + " " + " ".join(parts[:60]) for k in range(20)]
    sets = [frozenset([tuple(w)] if 0 < len(w) < 5 else zip(*(w[k:] for k in range(5)), strict=False)) for w in map(words, texts)]
    least = list(range(len(texts)))
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.similar_texts(frame(spark, texts)).collect()}
    assert found == {k: (len(s), least[k]) for k, s in enumerate(sets)}


def test_similar_texts_with_common_shingles(spark):
    """Two texts of a group link although most of what they share is common and their prefixes end alike."""
    chance = random.Random(1044)
    count, common, rare, keep = chance.choice([24, 30, 40]), chance.randrange(10, 36), chance.randrange(4, 40), chance.choice([0.7, 0.8, 0.85, 0.9])
    texts = []
    for _ in range(count):
        parts = [f"c{j}" for j in range(common) if chance.random() < keep]
        texts.append(" ".join(parts + [f"o{chance.randrange(rare)}" for _ in range(chance.randrange(5))]))
    sets, least = [set(t.split()) for t in texts], list(range(count))
    for a, b in combinations(range(count), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((least[a], least[b]))
            least = [low if c == high else c for c in least]
    found = {r.doc_id: r.component_id for r in similar_texts.similar_texts(frame(spark, texts), width=1).collect()}
    assert found == dict(enumerate(least))


def test_no_similar_texts(spark):
    assert similar_texts.similar_texts(frame(spark, [])).count() == 0


def test_mix_reaches_its_targets(spark):
    texts = [*ODD, *(prose(k, 5 + k % 300) for k in range(300))]
    sources = [[None, "b", "a", "a", "a", "c", "é"][k % 7] for k in range(len(texts))]
    found = mixing.mixed(frame(spark, texts, sources)).toPandas()
    assert dict(zip(found["doc_id"], found["size"], strict=True)) == {k: len(words(t)) for k, t in enumerate(texts)}
    assert (found["taken"] <= 2 * found["size"]).all()
    by = found.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    weights = dict(zip(["a", "b", "c", "é"], [3, 1, 2, 3], strict=True))
    target, spare = {}, 1.5 * by["size"].sum()
    size = {s if isinstance(s, str) else None: n for s, n in by["size"].items()}
    rest = {s: weights.get(s, 1) for s in size}
    while full := [s for s in rest if spare * rest[s] / sum(rest.values()) > 2 * size[s]]:
        target |= {s: 2 * size[s] for s in full}
        spare -= sum(2 * size[s] for s in full)
        rest = {s: w for s, w in rest.items() if s not in full}
    target |= {s: spare * w / sum(rest.values()) for s, w in rest.items()}
    for source, row in by.iterrows():
        assert row["target"] == pytest.approx(target[source if isinstance(source, str) else None])
        assert abs(row["taken"] - row["target"]) <= 1
    assert mixing.mixed(frame(spark, [])).count() == 0
    assert mixing.mixed(frame(spark, [None, ""])).toPandas()["taken"].tolist() == [0, 0]


def test_draw_takes_rows_apart_and_meets_the_targets(spark):
    """Rows that share a doc_id or have none are drawn each for itself, and a long text may be taken in part."""
    texts = [*(prose(k, 30) for k in range(40)), prose(1, 5000), None, ""]
    rows = [(None if k % 4 == 0 else k % 3, t, "long" if k == 40 else "ab"[k % 2]) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    settings = {"share": 0.4, "weights": (1, 1, 3)}
    drawn = mixing.draw(docs, **settings)
    assert drawn.columns == docs.columns
    found, targets = {}, {r.source: r.target for r in mixing.mixed(docs, **settings).collect()}
    for r in drawn.collect():
        assert any((r.doc_id, r.source) == (k, s) and (t or "").startswith(r.text) for k, t, s in rows)
        found[r.source] = found.get(r.source, 0) + len(words(r.text))
    assert found == {s: pytest.approx(t, abs=1) for s, t in targets.items()} and found["long"] < 2500


def test_mix_follows_its_schedule(spark):
    """Every slot reads the next block of the source that the golden ratio deals it; documents come in that order."""
    texts = [prose(k, 3 + k % 40) for k in range(90)]
    sources = [[None, "b", "a", "a"][k % 4] for k in range(90)]
    docs, block, settings = frame(spark, texts, sources), 16, {"weights": (3, 1, 2), "share": 1.2}
    found = {r.doc_id: r for r in mixing.mixed(docs, block, **settings).collect()}
    key = F.xxhash64(F.lit("order of the mix"), "doc_id")
    order = [r.doc_id for r in docs.orderBy(F.shiftrightunsigned(key, 52), key).collect()]
    target = {r.source: r.target for r in found.values()}
    names = sorted(target, key=lambda s: (s is None, s))
    stream = {s: [k for k in order if sources[k] == s for _ in words(texts[k])] for s in names}
    needs = {s: -(-round(target[s]) // block) for s in names}
    dealt = []
    for slot in range(sum(needs.values())):
        at, high = slot * mixing.GOLDEN % 1, 0.0
        for s in names:
            high += target[s] / sum(target.values())
            if at < high or s is names[-1]:
                dealt.append(s)
                break
    rank, first, taken = dict.fromkeys(names, 0), {}, dict.fromkeys(found, 0)
    missing = [s for s in names for _ in range(needs[s] - dealt.count(s))]
    for slot, s in enumerate(dealt + missing):
        for word in range(rank[s] * block, min((rank[s] + 1) * block, round(target[s]))):
            doc = stream[s][word % len(stream[s])]
            taken[doc] += 1
            first.setdefault((doc, word // len(stream[s])), slot if slot < len(dealt) else None)
        rank[s] += 1
    assert {k: r.taken for k, r in found.items()} == taken
    assert all(found[k].slot == slot for (k, lap), slot in first.items() if slot is not None and not lap)
    drawn = [r.doc_id for r in mixing.draw(docs, block, **settings).collect()]
    assert sorted(drawn) == sorted(k for k, _ in first)
    slots = [first[k, drawn[:n].count(k)] for n, k in enumerate(drawn)]
    known = [x for x in slots if x is not None]
    assert known == sorted(known)
    assert mixing.draw(frame(spark, [])).count() == 0
