"""SHA-256 of the texts of a group in order, without gathering the group in one row.

Rows are sorted by group and order over all tasks. A group that lies within a task is hashed
there. Of one that reaches over the edge of a task, or is long, joined pieces of about a million
characters go on to the task that hashes them one after another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PIECE = 1 << 20


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def ordered_sha256(rows: DataFrame, key: str, order: Sequence[str], text: str,
                   separator: str = "\n", name: str = "sha256") -> DataFrame:
    """``key`` and the SHA-256 of its texts, joined by ``separator`` in ``order``.

    A null text counts as empty, and a null key is a group. Without rows there are no groups.
    """
    schema = T.StructType([T.StructField("key", rows.schema[key].dataType),
                           T.StructField("task", T.IntegerType()), T.StructField("n", T.LongType()),
                           T.StructField("digest", T.StringType()),
                           T.StructField("piece", T.StringType())])
    arrow = {"task": pa.int32(), "n": pa.int64(), "digest": pa.string(), "piece": pa.string()}

    def table(found: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*found, strict=True)) or [()] * 5
        return pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in
             zip(columns, [key_type, *arrow.values()], strict=True)], ["key", *arrow])

    def join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, n, current, key_type = TaskContext.get().partitionId(), 0, None, pa.null()
        texts, length, alone = [], 0, False  # alone: the group began here and has no piece yet
        for batch in batches:
            key_type, found = batch.column(0).type, []
            for group, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                   strict=True):
                if current is None or group != current[0]:
                    if texts:
                        whole = separator.join(texts)
                        found.append((current[0], task, n, _sha256(whole), None) if alone
                                     else (current[0], task, n, None, whole))
                    alone, current, texts, length = current is not None, (group,), [], 0
                elif length > _PIECE:
                    found.append((group, task, n, None, separator.join(texts)))
                    alone, texts, length = False, [], 0
                n += 1
                texts.append(text)
                length += len(text)
            yield table(found, key_type)
        if texts:
            yield table([(current[0], task, n, None, separator.join(texts))], key_type)

    def hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, key_type = None, None, pa.null()
        for batch in batches:
            key_type, found = batch.column(0).type, []
            for group, digest, piece in zip(*[batch.column(c).to_pylist() for c in
                                              ("key", "digest", "piece")], strict=True):
                if current is not None and group == current[0]:
                    state.update((separator + piece).encode())
                    continue
                if state:
                    found.append((current[0], None, None, state.hexdigest(), None))
                current, state = (group,), None
                if digest:
                    found.append((group, None, None, digest, None))
                else:
                    state = hashlib.sha256(piece.encode())
            yield table(found, key_type)
        if state:
            yield table([(current[0], None, None, state.hexdigest(), None)], key_type)

    names = [f"order_{i}" for i in range(len(order))]
    narrow = rows.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                         *[F.col(c).alias(n) for c, n in zip(order, names, strict=True)])
    runs = (narrow.repartitionByRange("key", *names).sortWithinPartitions("key", *names)
            .mapInArrow(join_runs, schema))
    return (runs.repartition("key").sortWithinPartitions("key", "task", "n")
            .mapInArrow(hash_pieces, schema).select(F.col("key").alias(key),
                                                    F.col("digest").alias(name)))
