"""Top-k selection, global and per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; Spark keeps k rows per partition and merges."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int, place: str = "place") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``place``.

    The ``row_number() <= k`` filter becomes a group limit applied before the
    shuffle, so a large group ships at most k rows per map partition.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(place, F.row_number().over(w)).filter(F.col(place) <= k)
