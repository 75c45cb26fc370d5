"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Non-negative positive-unlabelled learning: with the share of toxic texts known (the class
prior), the risk on clean texts is the risk of unlabelled texts as clean, less the part that
toxic ones among them cause. That difference is kept from falling below zero, where the
classifier would only be fitting noise. The classifier is linear in the words a text contains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.text import LOWER, pieces, small_batches, span_hashes, utf8

_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[97:123] = _IS_LETTER[128:] = True


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, word) pairs; a word is a run of letters with A-Z in lower case."""
    data, offsets = utf8(column)
    data = LOWER[data]
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = _IS_LETTER[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | edge))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | edge))
    row = np.searchsorted(offsets, starts, "right") - 1
    hashes = span_hashes(data, starts, ends)
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return row[new], hashes[new]


@dataclass
class ToxicityModel:
    words: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Chance that each text is toxic."""
        data, offsets = utf8(column)
        total = np.full(len(offsets) - 1, self.bias)
        if len(self.words) and len(data):
            row, hashes = _terms(column)
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            known = self.words[at] == hashes
            total += np.bincount(row[known], self.weights[at[known]], len(total))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _collect_terms(texts: DataFrame, most: int) -> list[np.ndarray]:
    """Word sets of at most ``most`` texts, drawn by a hash of the text."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            row, hashes = _terms(batch.column("text"))
            split = np.split(hashes, np.searchsorted(row, np.arange(1, batch.num_rows)))
            yield pa.record_batch([pa.array([s.tobytes() for s in split], pa.binary())], ["words"])

    total = texts.count()
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = texts.where(draw < most / max(total, 1)).select("text")
    table = sample.mapInArrow(sets, "words binary").toArrow()
    return [np.frombuffer(s, np.uint64) for s in sorted(table["words"].to_pylist())]


def fit(positive: DataFrame, unlabelled: DataFrame, prior: float, max_texts: int = 8000,
        min_texts: int = 5, steps: int = 400, rate: float = 0.05, penalty: float = 1e-3
        ) -> ToxicityModel:
    """Learn from the ``text`` of known toxic rows and of rows that may be either.

    ``prior`` is the share of toxic texts among the unlabelled. Each side is a sample of about
    ``max_texts`` texts. Words found in fewer than ``min_texts`` toxic texts of the sample take
    no part. Without toxic texts every score is the prior.
    """
    prior = min(max(prior, 1e-4), 0.9)
    toxic, other = _collect_terms(positive, max_texts), _collect_terms(unlabelled, max_texts)
    base = float(np.log(prior / (1 - prior)))
    if not toxic or not other:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), base)
    found, counts = np.unique(np.concatenate(toxic), return_counts=True)
    words = found[counts >= min_texts]
    # Keep words that toxic texts hold more often than unlabelled ones; all else is noise here.
    spread, n_spread = np.unique(np.concatenate(other), return_counts=True)
    at = np.minimum(np.searchsorted(spread, words), len(spread) - 1)
    rest = np.where(spread[at] == words, n_spread[at], 0) / len(other)
    words = words[counts[counts >= min_texts] / len(toxic) > 2 * rest]
    if not len(words):
        return ToxicityModel(words, np.zeros(0), base)

    def matrix(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        column = np.concatenate(texts)
        at = np.minimum(np.searchsorted(words, column), len(words) - 1)
        known = words[at] == column
        return row[known], at[known]

    sides = [(matrix(toxic), len(toxic)), (matrix(other), len(other))]
    parameters = np.zeros(len(words) + 1)
    parameters[-1] = base
    first, second = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        chances = []
        for (row, column), n in sides:
            total = parameters[-1] + np.bincount(row, parameters[column], n)
            chances.append(1 / (1 + np.exp(-total)))

        def gradient(side: int, per_text: np.ndarray) -> np.ndarray:
            (row, column), n = sides[side]
            return np.append(np.bincount(column, per_text[row], len(words)), per_text.sum()) / n

        p, u = chances
        as_clean = -np.log1p(-np.minimum(u, 1 - 1e-12)).mean() \
            + prior * np.log1p(-np.minimum(p, 1 - 1e-12)).mean()
        clean = gradient(1, u) - prior * gradient(0, p)
        change = prior * gradient(0, p - 1) + clean if as_clean >= 0 else -clean
        change[:-1] += penalty * prior * parameters[:-1]
        first = 0.9 * first + 0.1 * change
        second = 0.999 * second + 0.001 * change ** 2
        parameters -= rate * (first / (1 - 0.9 ** step)) / (
            np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return ToxicityModel(words, parameters[:-1], float(parameters[-1]))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text`` by ``toxicity``, from 0 to 1; null and empty texts get the base score."""
    docs = docs.drop("toxicity")
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            scores = pa.array(shared.value.scores(batch.column("text")))
            batch = batch.drop_columns(["text"])
            yield pa.record_batch([*batch.columns, scores], [*batch.schema.names, "toxicity"])

    schema = docs.drop("text").withColumn("toxicity", F.lit(0.0)).schema
    return docs.mapInArrow(scored, schema)
