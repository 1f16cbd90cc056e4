"""Keep-first deduplication and line-level deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str], order: str = "_seq") -> DataFrame:
    """The row with the smallest ``order`` value for each key; NULL keys form one group.

    ``row_number() == 1`` lets Spark insert a group limit on both sides of the
    shuffle, so a hot key ships at most one row per map partition.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return df.withColumn("_first", F.row_number().over(w)).filter(F.col("_first") == 1).drop("_first")


def first_flags(df: DataFrame, keys: list[str], order: str = "_seq", flag: str = "_is_first") -> DataFrame:
    """Mark the first row per key (NULL keys grouped) without dropping the others.

    ``order`` must be unique.  The smallest ``order`` value per key is found by
    a partially aggregated ``min``; rows are then matched to those values by
    the unique ``order`` column, so a key holding a third of all rows does not
    pile up in one task.
    """
    firsts = df.groupBy(*keys).agg(F.min(order).alias("_first_of_key")).select("_first_of_key")
    joined = df.join(firsts, df[order] == firsts["_first_of_key"], "left")
    return joined.withColumn(flag, F.col("_first_of_key").isNotNull()).drop("_first_of_key")


def drop_copies(df: DataFrame) -> DataFrame:
    """One row per set of identical rows.

    Used where rows sharing a key are promised to be identical copies (a sales
    line delivered twice): a key-only hash aggregate over the projected
    columns, combined map-side, with no sort and no per-column buffers.
    Project to the needed columns first so the shuffle carries only those.
    """
    return df.distinct()
