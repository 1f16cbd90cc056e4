"""Groups of similar texts: an exact Jaccard join over word shingles with adaptive multi-match prefixes.

All shingles have one global order, rare ones first.  If two sets share at least t shingles, then the first
n - t + m shingles of each share at least m, for every m (n: its size).  The longer the prefix, the more matches a pair
needs before the sets are compared; each document takes the m that it expects to cost least.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.filters import build, without
from quire.llm.words import follow, slices, words
from quire.operators.components import components
from quire.session import stored

SLICES, SLICE = 64, 1 << 15
MOST_MATCHES, COMPARE_COST = 8, 50
COMMON_LEVEL = 4


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the ascending hashes of its distinct runs of ``width`` words; a shorter text is one run."""
    for part in words(column):
        size = np.bincount(part.row, minlength=part.rows)
        begin = np.cumsum(size) - size
        run = part.hashes
        for k in range(1, width):
            run = follow(run[:-1], part.hashes[k:]) if len(run) > 1 else run[:0]
        for row in range(part.rows):
            a, n = begin[row], size[row]
            if n >= width:
                found = np.sort(run[a:a + n - width + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            else:
                short = part.hashes[a:a + min(n, 1)]
                for k in range(1, n):
                    short = follow(short, part.hashes[a + k:a + k + 1])
                yield short


def _frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """How many documents hold the shingles of each of SLICES * SLICE hash ranges.

    A shingle's own frequency is estimated by what its range holds above the average, so frequent shingles stand out at
    any size of the corpus.  Estimates order the shingles and weigh costs; results don't depend on them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLICES * SLICE, np.int64)
        for batch in slices(batches):
            held: list[np.ndarray] = []
            for found in shingle_sets(batch.column(0), width):
                held.append((found >> np.uint64(43)).astype(np.int64))
            if held:
                total += np.bincount(np.concatenate(held), minlength=len(total))
        yield pa.record_batch({"slice": pa.array(range(SLICES), pa.int32()), "counts": [x.astype("<u4").tobytes() for x in total.reshape(SLICES, SLICE)]})

    def add(rows: pa.Table) -> pa.Table:
        total = np.zeros(SLICE, np.int64)
        for counts in rows["counts"]:
            total += np.frombuffer(counts.as_buffer(), "<u4")
        return pa.table({"slice": rows["slice"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    total = np.zeros((SLICES, SLICE), np.int64)
    for row in docs.select(F.col("text").cast("string")).mapInArrow(count, "slice int, counts binary").groupBy("slice").applyInArrow(add, "slice int, counts binary").toLocalIterator():
        total[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    usual = total.mean()
    return np.maximum(total.ravel() - usual - 4 * np.sqrt(usual), 1)


def _prefixes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """doc_id, size, set_id (equal sets, equal ids), needs (matches), rarity and prefix of every document.

    The rarity falls with the frequency of the prefix's shingles: in a group of near copies, it is least for the text
    that the others were made from.
    """
    level = np.log2(_frequencies(docs, width)).astype(np.uint64)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            size, names, needs, rarity, ends, prefixes = [], [], [], [], [0], []
            for found in shingle_sets(batch.column(1), width):
                n = len(found)
                # The level stands before 58 bits of the hash: ascending numbers are the global order.
                ordered = np.sort(level[(found >> np.uint64(43)).astype(np.int64)] << np.uint64(58) | found >> np.uint64(6))
                short = n - -(-percent * n // 100) + 1 if n else 0
                most = min(MOST_MATCHES, n - short + 1) if n else 0
                matched = 1
                if most > 1 and ordered[short - 1] >> np.uint64(58):
                    others = np.cumsum(2.0 ** (ordered[:short + most - 1] >> np.uint64(58)).astype(float) - 1)[short - 1:]
                    m = np.arange(1, most + 1)
                    matched = int((m + others * (1 + COMPARE_COST / m)).argmin()) + 1
                size.append(n)
                names.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                needs.append(matched)
                prefixes.append(ordered[:short + matched - 1] if n else ordered)
                ends.append(ends[-1] + len(prefixes[-1]))
                rarity.append(255 - int(4 * (prefixes[-1] >> np.uint64(58)).mean()) if n else 255)
            flat = np.concatenate(prefixes).view(np.int64) if prefixes else np.zeros(0, np.int64)
            yield pa.record_batch({"doc_id": batch.column(0), "size": pa.array(size, pa.int64()), "set_id": pa.array(names, pa.binary()), "needs": pa.array(needs, pa.int32()), "rarity": pa.array(rarity, pa.int64()), "prefix": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id is not null").mapInArrow(cut, "doc_id long, size long, set_id binary, needs int, rarity long, prefix array<long>")


def _size(place: Column) -> Column:
    return F.shiftright(place, 28).bitwiseAND((1 << 26) - 1)


def _later(place: Column) -> Column:
    """Shingles of the set that come after the token at this place."""
    return _size(place) - F.shiftright(place, 4).bitwiseAND((1 << 24) - 1) - 1


def _possible(matches: Column, one: Column, two: Column, percent: int) -> Column:
    """Whether two sets can reach the similarity, given their prefix matches and the places of the last.

    All other common shingles come later in both sets.
    """
    return (matches + F.least(_later(one), _later(two))) * (100 + percent) >= (_size(one) + _size(two)) * percent


def _needs(one: str, two: str) -> Column:
    """Matches that two documents need, given the place of any token in each."""
    return F.least(F.col(one).bitwiseAND(15), F.col(two).bitwiseAND(15))


def _candidates(common: DataFrame, one: tuple[str, str], two: tuple[str, str], percent: int) -> DataFrame:
    """Pairs (a, b) with enough matches, from a row for each common token: ids and places of both documents, and needs."""
    pairs = common.groupBy(F.col(one[0]).alias("a"), F.col(two[0]).alias("b")).agg(F.count("*").alias("matches"), F.max(one[1]).alias("one"), F.max(two[1]).alias("two"), F.max("needs").alias("needs"))
    return pairs.filter((F.col("matches") >= F.col("needs")) & _possible(F.col("matches"), F.col("one"), F.col("two"), percent))


def _similar(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the similarity."""
    pairs = stored(pairs.select("a", "b"))
    ids = pairs.select("a").union(pairs.select("b")).distinct()
    wanted = build(ids, ids.count())

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            batch = batch.filter(pa.array(wanted(batch.column(0).to_numpy())))
            found = list(shingle_sets(batch.column(1), width))
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            yield pa.record_batch({"doc_id": batch.column(0), "held": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)))})

    sets = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id is not null").mapInArrow(whole, "doc_id long, held array<long>")
    one, two = (sets.select(F.col("doc_id").alias(x), F.col("held").alias(f"{x}_held")) for x in "ab")
    both = F.size(F.array_intersect("a_held", "b_held"))
    either = F.size("a_held") + F.size("b_held") - both
    return pairs.join(one, "a").join(two, "b").filter(both * 100 >= either * percent).select("a", "b")


def similar_texts(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Words are runs outside space and \\x09-\\x0D, A-Z in lower case.  Documents link when the Jaccard similarity of their
    sets of ``width``-word shingles is at least ``percent`` / 100; the component is the smallest doc_id that links reach.
    A text with fewer words is one shingle; null and empty texts have none and stay alone, as do rows without doc_id.

    Documents with equal sets are joined as one.  Then each document is compared with one other that shares most of its
    prefix, which gathers large groups of near copies without all their pairs.  Last, every pair with enough prefix
    matches is compared, unless it is already together.  So no link between two components is lost.
    """
    rows = stored(_prefixes(docs, width, percent))
    groups = stored(rows.filter("size > 0").groupBy("set_id").agg(F.min("doc_id").alias("first")))
    first = without(rows.filter("size > 0"), rows.join(groups, "set_id").filter("doc_id != first").select("doc_id"), "doc_id", rows.count())
    # One number holds a document's rarity and size, the token's place and the matches that it needs, in this order.
    place = F.shiftleft("rarity", 54) + F.shiftleft("size", 28) + F.shiftleft(F.col("at").cast("long"), 4) + F.col("needs")
    tokens = first.select("doc_id", "size", "needs", "rarity", F.posexplode("prefix").alias("at", "token")).select("token", "doc_id", place.alias("place"))
    order = Window.partitionBy("token").orderBy("place", "doc_id")
    own = F.struct("doc_id", "place")
    shared = (tokens.select("*", F.first(own).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("hub"), F.lag("doc_id").over(order).alias("before"), F.lead("doc_id").over(order).alias("after"))
              .filter("before is not null or after is not null").select("token", "doc_id", "place", F.col("hub.doc_id").alias("hub"), F.col("hub.place").alias("hub_place")))
    # What comes before a match lies in both prefixes, so of that only shingles shared here can be common: they and all
    # that follows limit the intersection of any two sets that meet in this match.
    place, before = F.col("place"), F.row_number().over(Window.partitionBy("doc_id").orderBy("place"))
    # And where a document's prefix ends before the other's, all of it has been compared: ``bound`` holds for the pair.
    # ``common`` leaves out the rare shingles, which come first in the order.
    every, rare = Window.partitionBy("doc_id"), F.shiftright("token", 58) < COMMON_LEVEL
    bound = F.ceil(_size(place) * percent / 100) - place.bitwiseAND(15) + F.count("*").over(every)
    shared = stored(shared.withColumns({"most": _later(place) + before, "bound": bound, "common": bound - F.count_if(rare).over(every)}))
    ends = first.select("doc_id", F.element_at("prefix", -1).alias("last"))

    near = _candidates(shared.filter("doc_id != hub").withColumn("needs", _needs("place", "hub_place")), ("doc_id", "place"), ("hub", "hub_place"), percent)
    near = near.groupBy("a").agg(F.max_by("b", F.struct("matches", -F.col("b"))).alias("b"))
    links = stored(_similar(docs, near, width, percent))
    placed = components(links)
    named = shared.drop("hub", "hub_place").join(placed.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")).join(ends, "doc_id")

    # The largest component of each token needs no pairs within itself, only with the others.
    sizes = named.groupBy("token", "component").count().groupBy("token").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("parts")).filter("parts > 1").select("token", "main")
    mixed = stored(named.join(sizes, "token"))
    x, y = mixed.filter("component != main").alias("x"), mixed.alias("y")
    apart = (F.col("x.token") == F.col("y.token")) & (F.col("x.component") != F.col("y.component")) & ((F.col("y.component") == F.col("y.main")) | (F.col("x.doc_id") < F.col("y.doc_id")))
    sides = [F.struct(f"{side}.doc_id", f"{side}.place") for side in "xy"]
    # Which document is x differs from token to token; of prefixes that end alike, all rows of a pair use the same one's.
    ends_first = F.struct("x.last", "x.doc_id") < F.struct("y.last", "y.doc_id")
    bound, common = (F.when(ends_first, F.col(f"x.{c}")).otherwise(F.col(f"y.{c}")) for c in ("bound", "common"))
    least = F.ceil((_size(F.col("x.place")) + _size(F.col("y.place"))) * percent / (100 + percent))
    # Two sets that can't reach the similarity by common shingles alone must share rare ones, as many as they lack.  So
    # they needn't meet in common shingles, which documents beside a large group share with all of it.
    met = (x.join(y, apart & (F.least("x.most", "y.most", bound) >= least) & ((common >= least) | (F.shiftright("x.token", 58) < COMMON_LEVEL)))
           .select(F.least(*sides).alias("one"), F.greatest(*sides).alias("two"), F.when(common >= least, _needs("x.place", "y.place")).otherwise(least - common).alias("needs")))
    pairs = _candidates(met, ("one.doc_id", "one.place"), ("two.doc_id", "two.place"), percent)
    every = components(links.unionByName(_similar(docs, pairs, width, percent))).withColumnRenamed("node", "first")

    known = stored(groups.join(every, "first", "left").select("set_id", F.coalesce("component", "first").alias("component")))
    found = rows.select("doc_id", "size", "set_id").join(known, "set_id", "left")
    alone = docs.filter("doc_id is null").select(F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("long").alias("n_shingles"), F.lit(None).cast("long").alias("component_id"))
    return found.select("doc_id", F.col("size").alias("n_shingles"), F.coalesce(F.when(F.col("size") > 0, F.col("component")), "doc_id").alias("component_id")).unionByName(alone)


def drop_similar(docs: DataFrame) -> DataFrame:
    """One document of each group of similar texts, with all its columns: the one with the smallest doc_id."""
    dropped = stored(similar_texts(docs).filter("doc_id != component_id").select("doc_id"))
    return without(docs, dropped, "doc_id", dropped.count())
