"""Joins: null-safe enrichment with clash renaming, and dimension lookups.

No join is forced to broadcast: Spark knows the size of each side in bytes, at run time too, and splits skewed keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_suffixed(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                       suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Left join on ``left_key <=> right_key`` (NULL matches NULL).

    Every match gives a row, so repeated right rows multiply left rows.
    Column names present on both sides get the suffixes; left columns come
    first in their order, then right columns.
    """
    clash = (set(left.columns) & set(right.columns)) - ({left_key} & {right_key})
    lcols = [F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c) for c in left.columns]
    rcols = [F.col(c).alias(c + suffixes[1]) if c in clash else F.col(c) for c in right.columns]
    lsel = left.select(*lcols)
    rsel = right.select(*rcols)
    lk = left_key + suffixes[0] if left_key in clash else left_key
    rk = right_key + suffixes[1] if right_key in clash else right_key
    joined = lsel.alias("_l").join(rsel.alias("_r"), F.col(f"_l.{lk}").eqNullSafe(F.col(f"_r.{rk}")), "left")
    return joined.select(*[F.col(f"_l.{c}") for c in lsel.columns], *[F.col(f"_r.{c}") for c in rsel.columns])


def lookup_key(facts: DataFrame, dim: DataFrame, pairs: list[tuple[str, str]], key: str) -> DataFrame:
    """Left-join ``facts`` to ``dim`` on equal (fact column, dimension column)
    pairs and add the dimension's ``key``; NULL when no member matches.

    NULL fact values match nothing, as in an SQL equi-join.  The dimension must
    be unique on the listed columns.
    """
    renamed = dim.select(F.col(key).alias(f"_lk_{key}"),
                          *[F.col(d).alias(f"_lk_{i}") for i, (_, d) in enumerate(pairs)])
    cond = reduce(lambda a, b: a & b,
                  [facts[f] == renamed[f"_lk_{i}"] for i, (f, _) in enumerate(pairs)])
    out = facts.join(renamed, cond, "left")
    return out.drop(*[f"_lk_{i}" for i in range(len(pairs))]).withColumnRenamed(f"_lk_{key}", key)
