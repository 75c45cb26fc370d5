"""Nearest vectors by cosine, from a join of vector blocks.

Queries and candidates are dealt into blocks, and every query block meets every candidate block
in one task. There, products of the vectors rounded to int8 give each cosine with a bound on the
rounding error. Only pairs that may still be among the nearest are computed again in double
precision. Heaps merge the short lists of all blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.session import release, store

_EXACT = 1024  # int8 products of so many components sum exactly in float32


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as int8 steps, the step size, and the norms of the steps and of the error."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    step = np.abs(unit).max(axis=1) / 127
    steps = np.rint(unit / step[:, None]).astype(np.int8)
    back = steps * step[:, None]
    return steps, step, np.linalg.norm(back, axis=1), np.linalg.norm(unit - back, axis=1)


def _tile(queries: np.ndarray, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cosines from int8 products, and how far each may be from the true one."""
    (a, a_step, a_norm, a_error), (b, b_step, _, b_error) = _rounded(queries), _rounded(candidates)
    total = np.zeros((len(a), len(b)))
    for at in range(0, a.shape[1], _EXACT):
        total += a[:, at:at + _EXACT].astype(np.float32) @ b[:, at:at + _EXACT].astype(np.float32).T
    total *= a_step[:, None] * b_step
    return total, a_error[:, None] + a_norm[:, None] * b_error + 1e-12


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, query_block: int = 512,
            candidate_block: int = 8192) -> DataFrame:
    """The ``k`` rows with the largest cosine for each row where ``is_query`` holds.

    ``vectors`` has ``vec_id`` (bigint) and ``embedding`` (array of numbers). Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id, and a row
    is never its own neighbour. Vectors that are null, empty, zero or hold a null, NaN or
    infinite component take no part. Vectors are compared with those of their own length. Rows
    that repeat an id count once, with the vector that sorts first. The result is exact: the error
    bounds never rule out a true neighbour.
    """
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.withColumn("embedding", numbers).where(finite & is_query.isNotNull())
              .where(F.exists("embedding", lambda x: x != 0))
              .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
              .agg(F.min("embedding").alias("embedding"), F.bool_or(is_query).alias("asks")))
    usable = store(usable, "vectors")
    size = F.size("embedding").alias("size")
    blocks = (usable.groupBy(size).agg(
        F.ceil(F.count_if("asks") / query_block).cast("int").alias("rows"),
        F.ceil(F.count("*") / candidate_block).cast("int").alias("columns")).where("rows > 0"))
    sized = usable.withColumn("size", size).join(F.broadcast(blocks), "size")

    # Each vector is sent once to every block on the other side, never once to every vector.
    def dealt(table: DataFrame, own: str, blocks: str, other: str, others: str) -> DataFrame:
        return (table.withColumn(own, F.pmod(F.xxhash64("vec_id"), blocks).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(others) - 1)))
                .select(*(F.col(c).alias(c) for c in ("size", "row", "column", "vec_id", "embedding"))))

    queries = dealt(sized.where("asks"), "row", "rows", "column", "columns")
    candidates = dealt(sized, "column", "columns", "row", "rows")

    def search(asking: pa.Table, found: pa.Table) -> pa.Table:
        lists: list[tuple[np.ndarray, ...]] = []
        if asking.num_rows and found.num_rows:
            query_ids, ids = asking["vec_id"].to_numpy(), found["vec_id"].to_numpy()
            a, b = _matrix(asking["embedding"]), _matrix(found["embedding"])
            cosine, error = _tile(a, b)
            own = query_ids[:, None] == ids
            low = np.where(own, -np.inf, cosine - error)
            most = min(k, len(ids))
            limit = -np.partition(-low, most - 1, axis=1)[:, most - 1]
            for i in range(len(a)):
                near = np.flatnonzero((cosine[i] + error[i] >= limit[i]) & ~own[i])
                score = _cosines(a[i:i + 1], b[near])
                best = np.lexsort((ids[near], -score))[:k]
                lists.append((np.full(len(best), query_ids[i]), ids[near[best]], score[best]))
        if not lists:
            lists = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        return pa.table([pa.array(np.concatenate(x)) for x in zip(*lists, strict=True)],
                        ["query_id", "vec_id", "score"])

    task = ("size", "row", "column")
    short = queries.groupBy(*task).cogroup(candidates.groupBy(*task)).applyInArrow(
        search, "query_id long, vec_id long, score double")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep a heap for each query; its list from one block arrives best first."""
        heaps: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for query, vector, score in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                heap = heaps.setdefault(query, [])
                if len(heap) < k:
                    heapq.heappush(heap, (score, -vector))
                else:
                    heapq.heappushpop(heap, (score, -vector))
        ranked = [(query, rank, -vector, score) for query, heap in heaps.items()
                  for rank, (score, vector) in enumerate(sorted(heap, reverse=True), 1)]
        yield pa.record_batch([pa.array([r[i] for r in ranked], kind) for i, kind in enumerate(
            (pa.int64(), pa.int32(), pa.int64(), pa.float64()))], ["query_id", "rank", "vec_id", "score"])

    result = store(short.repartition("query_id").mapInArrow(
        merge, "query_id long, rank int, vec_id long, score double"), "neighbours")
    release(usable)
    return result
