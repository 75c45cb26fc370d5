"""Turns raw documents into encoded training text in five stages.

Each stage reads what the one before it stored. All but the last return the columns of
``documents``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import language_id, mixing, repeats, subwords
from martkit.llm.near_duplicates import near_duplicates
from martkit.llm.queries import vocabulary_path
from martkit.session import store

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that resemble no language; a missing ``lang`` gets the predicted one."""
    found = language_id.identify(docs, language_id.fit(docs))
    return (found.where(~F.col("lang_rejected"))
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    groups = near_duplicates(docs)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id").select(*COLUMNS)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more (30 to 40 words) that occur in several places."""
    cut = repeats.remove_repeats(docs, length=200)
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return cut.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")
                                                   ).select(*COLUMNS)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw blocks of text so that the sources meet their weights; one row for each part."""
    mixed = mixing.mix_sources(docs, keep=("lang",))
    return mixed.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every text as vocabulary pieces, with its next best segmentations.

    ``restored`` tells whether decoding the pieces gives the text back.
    """
    vocabulary = subwords.load_vocabulary(vocabulary_path())
    return subwords.encode(docs, vocabulary, n=3).drop("text")


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("repeats", without_repeats),
    ("mixture", mixed_sources),
    ("encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name)
    return docs
