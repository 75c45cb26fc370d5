"""Language identification by nearest centroid.

A text is a vector of hashed letter n-grams, weighted by inverse document frequency and scaled
to length 1. Each language has several centroids, found by clustering its training texts. The
nearest centroid by cosine names the language; a text too far from all of them is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.text import mix, pieces, small_batches, utf8

_BITS = 12
_SIZE = 1 << _BITS


def _vectors(column: pa.Array) -> np.ndarray:
    """Log-damped counts of the 1-, 2- and 3-byte grams of letters in each text, in lower case."""
    data, offsets = utf8(pc.utf8_lower(column))
    rows = len(offsets) - 1
    if not len(data):
        return np.zeros((rows, _SIZE), np.float32)
    # Everything but letters and UTF-8 sequences is one kind of gap.
    letters = np.where((data >= 97) & (data <= 122) | (data >= 128), data, 32).astype(np.uint32)
    row = np.repeat(np.arange(rows), np.diff(offsets))
    counts = np.zeros(rows * _SIZE, np.float32)
    gram = np.zeros(len(data), np.uint32)
    for n in (1, 2, 3):
        gram = (gram[:len(data) - n + 1] << np.uint32(8)) | letters[n - 1:]
        at = row[n - 1:]
        whole = (row[:len(at)] == at) & (gram != {1: 32, 2: 0x2020, 3: 0x202020}[n])
        slot = _SLOTS[n][gram[whole]] if n < 3 else _slot(gram[whole], 3)
        counts += np.bincount(at[whole] * _SIZE + slot, minlength=len(counts))
        if len(data) <= n:
            break
    return np.log1p(counts, out=counts).reshape(rows, _SIZE)


def _slot(gram: np.ndarray, n: int) -> np.ndarray:
    return (mix(gram.astype(np.uint64) + np.uint64(n << 32)) >> np.uint64(64 - _BITS)).astype(np.int64)


_SLOTS = {n: _slot(np.arange(1 << (8 * n)), n) for n in (1, 2)}


def _scale(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _cluster(rows: np.ndarray, k: int, turns: int = 8) -> np.ndarray:
    """Spherical k-means, started from rows far from those chosen before."""
    centres = [rows.mean(axis=0)]
    while len(centres) < min(k, len(rows)):
        centres.append(rows[np.argmin((rows @ _scale(np.array(centres)).T).max(axis=1))])
    centres = _scale(np.array(centres))
    for _ in range(turns):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = _scale(np.array([rows[nearest == i].mean(axis=0) if (nearest == i).any()
                                   else centres[i] for i in range(len(centres))]))
    return centres


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owner: np.ndarray
    floor: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Cosine with the nearest centroid of each language."""
        near = _scale(_vectors(column) * self.idf) @ self.centroids.T
        return np.stack([near[:, self.owner == i].max(axis=1) for i in range(len(self.languages))],
                        axis=1)


def fit(docs: DataFrame, texts_per_language: int = 400, centroids: int = 3,
        reject_share: float = 0.3) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of a bounded sample: ``texts_per_language`` at most.

    Rows with a null in either column are left out. The sample is drawn by a hash of the text,
    and repeats of one text count once. A text is rejected if its cosine is below
    ``reject_share`` times the lowest one among the training texts.
    """
    labelled = docs.where("text is not null and lang is not null").select("text", "lang")
    counts = labelled.groupBy("lang").agg(
        F.approx_count_distinct(F.xxhash64("text")).alias("texts"))
    chance = F.lit(1.5 * texts_per_language) / F.col("texts")
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / (1 << 40)
    # One row for each language, of which the model holds centroids anyway.
    sample = (labelled.join(F.broadcast(counts), "lang").where(draw < chance)
              .select("text", "lang").distinct())

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 20):
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                vectors = [row.tobytes() for row in _vectors(part.column("text")).astype(np.float16)]
                yield pa.record_batch([part.column("lang"), pa.array(vectors, pa.binary())],
                                      ["lang", "vector"])

    table = (sample.mapInArrow(features, "lang string, vector binary")
             .groupBy("lang").agg(F.slice(F.sort_array(F.collect_list("vector")), 1,
                                          texts_per_language).alias("vectors")).toArrow())
    found = {lang: np.array([np.frombuffer(v, np.float16) for v in vectors], np.float32)
             for lang, vectors in zip(table["lang"].to_pylist(), table["vectors"].to_pylist(),
                                      strict=True)}
    found = {lang: rows[rows.any(axis=1)] for lang, rows in sorted(found.items())}
    found = {lang: rows for lang, rows in found.items() if len(rows)}
    if not found:
        return LanguageModel([], np.ones(_SIZE, np.float32), np.zeros((0, _SIZE), np.float32),
                             np.zeros(0, int), 0.0)
    every = np.concatenate(list(found.values()))
    idf = np.log((1 + len(every)) / (1 + (every > 0).sum(axis=0))).astype(np.float32) + 0.1
    scaled = [_scale(rows * idf) for rows in found.values()]
    centres = [_cluster(rows, centroids) for rows in scaled]
    lowest = min((rows @ own.T).max(axis=1).min() for rows, own in zip(scaled, centres, strict=True))
    return LanguageModel(list(found), idf, np.concatenate(centres).astype(np.float32),
                         np.repeat(np.arange(len(found)), [len(c) for c in centres]),
                         float(reject_share * lowest))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (cosine, 0 to 1) and ``lang_rejected`` to every row.

    Texts that are null, have no letter, or meet a model without languages get ``und``, score 0
    and are rejected. A rejected text with letters keeps its nearest language. Ties go to the
    language that sorts first. Existing columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score", "lang_rejected")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    has_letter = F.coalesce(F.regexp_like("text", F.lit(r"\p{L}")), F.lit(False))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in pieces(batches, "text", 1 << 20):
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                if own.languages:
                    scores = own.scores(part.column("text"))
                    best = scores.argmax(axis=1)
                    names = pa.array(own.languages).take(pa.array(best))
                    top = np.clip(scores[np.arange(len(best)), best], 0, 1).astype(np.float64)
                else:
                    names, top = pa.nulls(part.num_rows, pa.string()), np.zeros(part.num_rows)
                yield pa.record_batch([*part.columns, names, pa.array(top)],
                                      [*part.schema.names, "_name", "_near"])

    small_batches(docs.sparkSession)
    rows = docs.withColumn("_letters", has_letter)
    schema = rows.withColumns({"_name": F.lit(""), "_near": F.lit(0.0)}).schema
    for field in schema:
        field.nullable = True
    known = F.col("_letters") & F.col("_name").isNotNull()
    return rows.mapInArrow(score, schema).select(
        *[F.col(f"`{c}`") for c in docs.columns],
        F.when(known, F.col("_name")).otherwise("und").alias("lang_pred"),
        F.when(known, F.col("_near")).otherwise(0.0).alias("lang_score"),
        (~known | (F.col("_near") < model.floor)).alias("lang_rejected"))
