"""Dense numbering and ranking over a global order without a single-partition window.

Rows are range-partitioned on the order columns, sorted within each
partition and numbered there; the row count of every partition (one row per
partition, so the broadcast is bounded by the partition count) gives each
partition its offset.  The numbered rows are checkpointed to the shared
checkpoint folder, so the counts and the rows read the same materialised
partitions (range bounds are sampled, so recomputing them could differ), and
the checkpoint keeps the range partitioning for later operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import ensure_checkpoint_dir

_POS_MASK = (1 << 33) - 1


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def global_positions(df: DataFrame, order: list[Column], range_on: list[Column] | None = None,
                     partitions: int | None = None, name: str = "_gpos") -> DataFrame:
    """Add the 0-based position of each row in ``order`` as column ``name``.

    ``order`` must be a total order for the positions to be deterministic.
    ``range_on`` (default: ``order``) chooses the range-partitioning columns;
    rows equal on them always land in the same partition.
    """
    n = _partitions(df, partitions)
    ensure_checkpoint_dir(df.sparkSession)
    numbered = (df.repartitionByRange(n, *(range_on or order))
                .sortWithinPartitions(*order)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True)
                .withColumn("_part", F.shiftright("_mid", 33).cast("int")))
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_POS_MASK)))
            .drop("_mid", "_part", "_offset"))


def dense_keys(df: DataFrame, order: list[Column], key: str, partitions: int | None = None) -> DataFrame:
    """Number distinct rows 1..N, without gaps, in ``order``; ``key`` comes first."""
    out = global_positions(df, order, partitions=partitions, name="_gpos")
    out = out.withColumn(key, F.col("_gpos") + 1).drop("_gpos")
    return out.select(key, *[c for c in df.columns])


def global_rank(df: DataFrame, value: str, rank: str, tiebreak: list[Column] | None = None, within: str | None = None,
                partitions: int | None = None) -> DataFrame:
    """SQL ``RANK()`` over ``value``, descending, NULLs first, for each value of the column ``within`` if named:
    1 plus the number of rows strictly before; equal values share a rank and leave a gap.

    ``tiebreak`` spreads equal values over partitions; their least position is found by a partial aggregate.
    """
    group = F.col(within) if within else F.lit(0)
    rows = df.withColumn("_group", group)
    order = [F.col("_group").asc(), F.col(value).desc_nulls_first(), *(tiebreak or [])]
    placed = global_positions(rows, order if within else order[1:], partitions=partitions, name="_gpos")
    firsts = placed.groupBy("_group", F.col(value).alias("_value")).agg(F.min("_gpos").alias("_first"))
    starts = firsts.groupBy("_group").agg(F.min("_first").alias("_start"))
    ranks = firsts.join(starts, "_group").select(
        F.col("_group").alias("_g"), "_value", (F.col("_first") - F.col("_start") + 1).cast("int").alias(rank))
    same = (F.col("_group") == F.col("_g")) & F.col(value).eqNullSafe(F.col("_value"))
    return placed.join(ranks, same).select(*df.columns, rank)
