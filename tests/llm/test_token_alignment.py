"""Aligned tokens of two tokenizers against a byte-by-byte computation over whole texts."""

from __future__ import annotations

import gc
import hashlib
import os
from collections import Counter

import pyarrow as pa
import pytest
from corpus import ODD, frame, prose

from quire.llm.token_alignment import HELD_SHARE, KnownParts, aligned_documents, tokenizer_pair

ODD_SPACING = ["hello  world", "  a", "a b 　 c", "a\tb \n c ", "\n", " ", "it's  'll", "a \u0085 b", "x​ y", "fiﬁ ½ Ａ", "é \U0001f916 ok", "\x00a"]
MARKS = ["<s> hi <unk> <0x41> <|endoftext|>", "a ▁b"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(texts, files):
    """Per text the groups as text and the linked ids; every byte knows its token in both lists."""
    from tokenizers import Tokenizer

    pair, whole = tokenizer_pair(*files), Tokenizer.from_file(files[0])
    whole.encode_special_tokens = True
    for text in texts:
        if not text:
            yield "", [], 0, 0
            continue
        ids = whole.encode(" " + text, add_special_tokens=False).ids, pair.b.encode(text)
        owners = [[k for k, i in enumerate(found) for _ in known[i]] for found, known in zip(ids, pair.bytes, strict=True)]
        if any(b"".join(known[i] for i in found) != f" {text}".encode() for found, known in zip(ids, pair.bytes, strict=True)):
            yield "", [], 0, 0
            continue
        links = sorted(set(zip(*owners, strict=True)))
        groups, (a, b) = [[{links[0][0]}, {links[0][1]}]], owners
        for k in range(1, len(a)):
            if a[k] != a[k - 1] and b[k] != b[k - 1]:
                groups.append([set(), set()])
            groups[-1][0].add(a[k])
            groups[-1][1].add(b[k])
        named = ";".join("|".join(",".join(str(found[k]) for k in sorted(part)) for part, found in zip(group, ids, strict=True)) for group in groups)
        yield named, [(ids[0][i], ids[1][j]) for i, j in links], *map(len, ids)


@pytest.mark.parametrize("held_share", [HELD_SHARE, 0.002, 2.0])
def test_matches_plain_alignment(spark, files, monkeypatch, held_share):
    monkeypatch.setattr("quire.llm.token_alignment.HELD_SHARE", held_share)
    texts = [*ODD[:-2], *ODD_SPACING, *MARKS, "x" * 3000, *[prose(k, 40) for k in range(30)], prose(1, 40), "The Cat's naïve résumé, über-cool."]
    expected = list(plain(texts, files))
    counts = Counter(link for _, links, _, _ in expected for link in links)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    found = {r.doc_id: r for r in aligned_documents(frame(spark, texts), *files).collect()}
    assert len(found) == len(texts)
    for k, (groups, links, n_a, n_b) in enumerate(expected):
        row = found[k]
        assert row.groups == groups, texts[k]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (n_a, n_b, groups.count(";") + bool(groups), len(links))
        assert (row.n_best, row.count_sum) == (sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
        assert row.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
    assert found[texts.index(MARKS[0])].n_a and not found[texts.index(MARKS[1])].n_a


def test_empty_table(spark, files):
    found = aligned_documents(frame(spark, ["a"]).limit(0), *files, with_groups=False)
    assert found.count() == 0 and "groups" not in found.columns


def test_encodes_without_a_search_for_cycles(files, monkeypatch):
    pair, searches = tokenizer_pair(*files), []
    encode = pair.encode
    monkeypatch.setattr(pair, "encode", lambda texts: searches.append(gc.isenabled()) or encode(texts))
    assert len(KnownParts(pair).texts(pa.array(["a b", None]))) == 2
    assert searches == [False] and gc.isenabled()


def test_parts_that_do_not_come_back(files):
    parts = KnownParts(tokenizer_pair(*files))
    good, bad, again, empty = parts.texts(pa.array(["one two", f"one {MARKS[1]} two", "two one", ""]))
    assert good.tolist() == again.tolist()[::-1] and len(good) == 2 and not len(bad) and not len(empty)
    assert len(parts.groups) == len(parts.sizes) == len(parts.number) and parts.sizes[:, 3].sum() == len(parts.links)
