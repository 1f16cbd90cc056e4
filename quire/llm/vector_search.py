"""Exact top-k search by inner product, block of dimensions by block of dimensions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import ensure_checkpoint_dir

CELL_CANDIDATES, CELL_QUERIES, BLOCK = 8192, 1024, 8


def whole_numbers(vectors: DataFrame, scale: float = 256.0) -> DataFrame:
    """vec_id and the components times ``scale``, rounded down, as 64-bit numbers in bytes.

    Vectors that are null or hold a null or non-finite component are left out.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(1).is_valid())
            lists = batch.column(1)
            values = lists.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)) if len(lists) else np.zeros(0, int)
            rows = np.split(values, ends[:-1]) if len(lists) else []
            good = np.array([bool(np.isfinite(row).all()) for row in rows], bool)
            packed = [np.floor(scale * row).astype("<i8").tobytes() for row, fine in zip(rows, good, strict=True) if fine]
            yield pa.record_batch({"vec_id": batch.column(0).filter(pa.array(good, pa.bool_())), "vector": pa.array(packed, pa.binary())})

    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).filter("vec_id is not null")
    return rows.mapInArrow(convert, "vec_id long, vector binary")


def _columns(packed: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Vectors as a matrix with a row for each dimension; shorter ones end in zeros."""
    out = np.zeros((dimensions, len(packed)), np.int64)
    for k, vector in enumerate(packed):
        values = np.frombuffer(vector.as_buffer(), "<i8")
        out[:len(values), k] = values
    return out


def search(queries: np.ndarray, candidates: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its id and the ids and scores of its k best candidates, ties to the smaller id.

    Both matrices have a row for each dimension.  Scores grow by BLOCK dimensions at a time.  By the inequality of
    Cauchy and Schwarz, the rest can add no more than the product of the two remaining lengths; candidates that can't
    reach the k-th best of some scores already known leave the arrays.
    """
    order = np.argsort(-np.square(candidates.astype(float)).sum(axis=1), kind="stable")
    exact, queries = candidates[order], queries[order]
    table, wanted = exact.astype(float), queries.astype(float)
    cuts = range(0, len(order), BLOCK)
    rest = lambda x: np.sqrt(np.cumsum(np.square(x)[::-1], axis=0)[::-1])  # length from each dimension on
    table_rest, wanted_rest = (np.concatenate([rest(x), np.zeros((1, x.shape[1]))]) for x in (table, wanted))
    for q, own in enumerate(query_ids.tolist()):
        alive = np.flatnonzero(ids != own)
        scores, floor = np.zeros(len(alive)), -np.inf
        for low in cuts:
            if len(alive) <= 4 * k:
                break
            high = min(low + BLOCK, len(order))
            scores += wanted[low:high, q] @ table[low:high, alive]
            if not low:
                probe = alive[np.argpartition(-scores, 4 * k - 1)[:4 * k]]
                floor = np.partition(wanted[:, q] @ table[:, probe], -k)[-k]
                floor -= 1e-9 * (1 + abs(floor) + wanted_rest[0, q] * table_rest[0].max())
            able = scores + wanted_rest[high, q] * table_rest[high, alive] >= floor
            alive, scores = alive[able], scores[able]
        final = queries[:, q] @ exact[:, alive]
        best = np.lexsort((ids[alive], -final))[:k]
        yield own, ids[alive[best]], final[best]


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k highest inner products of every query with all rows but its own: query_id, rank, vec_id, score.

    Queries and candidates are dealt into cells of bounded size, each pair of blocks in one cell, so neither side is
    ever held whole.  A query with fewer candidates gets them all; ties go to the smaller vec_id.  Scores are exact as
    long as they fit a 64-bit number.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = whole_numbers(vectors).withColumn("is_query", is_query).checkpoint()
    size, wanted = rows.agg(F.count("*"), F.count_if("is_query")).first()
    across, down = (max(1, -(-n // most)) for n, most in ((size, CELL_CANDIDATES), (wanted, CELL_QUERIES)))
    number = F.monotonically_increasing_id()
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    sides = (rows.select("vec_id", "vector", F.lit(False).alias("asks"), F.pmod(number, F.lit(across)).cast("int").alias("across")).withColumn("down", every(down))
             .unionByName(rows.filter("is_query").select("vec_id", "vector", F.lit(True).alias("asks"), F.pmod(F.xxhash64("vec_id"), F.lit(down)).cast("int").alias("down")).withColumn("across", every(across))))

    def cell(rows: pa.Table) -> pa.Table:
        asks = rows["asks"].to_numpy()
        dimensions = max((len(v.as_buffer()) // 8 for v in rows["vector"]), default=0)
        matrix, ids = _columns(rows["vector"], dimensions), rows["vec_id"].to_numpy()
        found = list(search(matrix[:, asks], matrix[:, ~asks], ids[asks], ids[~asks], k)) if asks.any() and not asks.all() else []
        flat = lambda j, kind: pa.array(np.concatenate([x[j] for x in found]) if found else [], kind)
        return pa.table({"query_id": pa.array(np.repeat([x[0] for x in found], [len(x[1]) for x in found]) if found else [], pa.int64()), "vec_id": flat(1, pa.int64()), "score": flat(2, pa.int64())})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = sides.groupBy("across", "down").applyInArrow(cell, "query_id long, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
