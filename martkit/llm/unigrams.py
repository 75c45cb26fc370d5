"""Word counts of a corpus and the add-one unigram score of every text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.text import pieces, words
from martkit.session import release, store

_COMMON = 1 << 18  # most frequent words, held by every task; the others are joined


def _word_rows(docs: DataFrame, common: np.ndarray, log_counts: np.ndarray) -> DataFrame:
    """Per text: tokens, those that are common, the sum of their logs, and its other words."""
    shared = docs.sparkSession.sparkContext.broadcast((common, log_counts))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, logs = shared.value
        for batch in pieces(batches, "text"):
            hashes, row = words(batch.column("text"))
            n = batch.num_rows
            known, value = np.zeros(len(hashes), bool), np.zeros(len(hashes))
            if len(table):
                at = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
                known = table[at] == hashes
                value[known] = logs[at[known]]
            ends = np.searchsorted(row[~known], np.arange(n + 1)).astype(np.int32)
            others = pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[~known].view(np.int64)))
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("train"),
                 pa.array(np.bincount(row, minlength=n).astype(np.int64) + 1),
                 pa.array(np.bincount(row[known], minlength=n).astype(np.int64)),
                 pa.array(np.bincount(row, value, n).astype(np.float64)), others],
                ["doc_id", "train", "n_tokens", "n_common", "log_sum", "others"])

    return docs.mapInArrow(counted, "doc_id long, train boolean, n_tokens long, n_common long, "
                                    "log_sum double, others array<long>")


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (hash, A-Z in lower case) and its count ``n`` over every ``text``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 32 << 20):
            parts = [words(p.column("text"))[0] for p in pieces(iter([batch]), "text")]
            found, n = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(n)], ["word", "n"])

    return (texts.select("text").mapInArrow(counted, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def unigram_scores(docs: DataFrame, train: Column) -> DataFrame:
    """Score each ``text`` by the add-one probability of its words and its end.

    Counts come from the rows where ``train`` is true. Returns ``doc_id``, ``train``,
    ``n_tokens`` (words and the end), ``n_known`` (those seen in training), ``train_tokens`` and
    ``base_score`` (log10). Null and empty texts have only an end. ``doc_id`` must be unique.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", train.alias("train"))
    counts = store(word_counts(docs.where("train")), "word-counts")
    n_words, vocabulary = counts.select(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = docs.where("train").count()
    total, kinds = n_words + ends, vocabulary + (ends > 0)
    top = counts.orderBy(F.desc("n"), "word").limit(_COMMON).toArrow()
    common = top["word"].to_numpy().view(np.uint64)
    order = np.argsort(common)
    rows = store(_word_rows(docs, common[order], np.log10(top["n"].to_numpy()[order] + 1.0)),
                 "word-rows")
    rest = (rows.select("doc_id", F.explode("others").alias("word")).join(counts, "word")
            .groupBy("doc_id").agg(F.count("*").alias("n_rare"),
                                   F.sum(F.log10(F.col("n") + 1.0)).alias("rare_sum")))
    end = float(np.log10(ends + 1.0))
    scored = (rows.drop("others").join(rest, "doc_id", "left")
              .select("doc_id", "train", "n_tokens",
                      (F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + int(ends > 0))
                      .alias("n_known"),
                      F.lit(total).cast("long").alias("train_tokens"),
                      (F.col("log_sum") + F.coalesce("rare_sum", F.lit(0.0)) + end
                       - F.col("n_tokens") * float(np.log10(total + kinds + 1.0)))
                      .alias("base_score")))
    result = store(scored, "unigram-scores")
    release(counts, rows)
    return result
