"""The training-data operators applied to the tables of a data folder.

Each function takes a session and the folder that holds ``documents.parquet``,
``embeddings.parquet`` and ``labels.parquet``, and returns one row for each document, or for
each result of a search.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import (language_id, language_model, mixing, neighbours, quality, repeats, secrets,
                         sharding, subwords, toxicity, unigrams)
from martkit.llm.near_duplicates import near_duplicates


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, fixed by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mixture with source weights 1, 2, 3, ... takes from every document."""
    parts, sized = mixing.plan_mixture(_documents(spark, data_dir).select("doc_id", "text", "source"))
    taken = parts.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    targets = mixing.source_targets(sized).withColumnRenamed("source", "named")
    return (sized.join(targets, F.col("source").eqNullSafe(F.col("named")))
            .join(taken, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).alias("taken"), "source"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of every document and whether it passes the quality rules."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    text = F.col("text")
    rules = quality.order_rules(docs, quality.standard_rules(text))
    count = lambda n: F.coalesce(n, F.lit(0)).cast("long")
    measured = quality.with_repeat_words(docs, "text", "n_repeat_words").select(
        "doc_id", "text", count(quality.n_words(text)).alias("n_words"),
        count(quality.word_chars(text)).alias("word_chars"),
        count(quality.n_symbols(text)).alias("n_symbols"),
        count(quality.n_dup_lines(text)).alias("n_dup_lines"), "n_repeat_words")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (measured.withColumn("base_failed", failed)
            .withColumn("failed_rule", F.when(~F.col("base_failed"), quality.first_failure(rules)))
            .withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull())
            .drop("text"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in 24 contiguous shards of nearly equal bytes."""
    docs = _documents(spark, data_dir)
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(content) + 8).cast("long").alias("size"),
                       F.crc32(content).alias("text_crc32"))
    return (sharding.shard_by_size(rows, F.col("size"), ["doc_id"], shards=24)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; labels of one fold in five are held out."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    labels = (spark.read.parquet(f"{data_dir}/labels.parquet").where(_fold(5) != 0)
              .select("doc_id", "toxic"))
    shares = labels.select(F.avg("toxic")).first()[0] or 0.0
    train = docs.where(_fold(5) != 0)
    # A bounded draw of ids is sent to all tasks, so that no text is shuffled.
    drawn = labels.where("toxic = 1").select("doc_id").distinct().orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(8000)
    positive = train.join(F.broadcast(drawn), "doc_id", "left_semi")
    model = toxicity.fit(positive, train, float(shares))
    return toxicity.score(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; one fold in three is held out from learning."""
    docs = _documents(spark, data_dir)
    model = language_id.fit(docs.where(_fold(3) != 1).select("text", "lang"))
    return language_id.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred",
        F.col("lang_score").alias("score"), F.col("lang_rejected").alias("rejected"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document; the smallest id of each group is kept."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    return near_duplicates(docs, similarity=0.8, shingle_words=4).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram and language-model scores of every document; one fold in seven is held out."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    model = language_model.fit(docs.where(_fold(7) != 2))
    base = unigrams.unigram_scores(docs, _fold(7) != 2)
    return (base.join(language_model.score(docs, model, "score"), "doc_id")
            .select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known",
                    "train_tokens", "base_score", "score"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere."""
    cut = repeats.remove_repeats(_documents(spark, data_dir).select("doc_id", "text"), 400)
    lengths = F.transform("removed", lambda span: span["end"] - span["begin"])
    return cut.select("doc_id", "n_bytes",
                      F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b)
                      .alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors by cosine for every fiftieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return neighbours.nearest(vectors, F.col("vec_id") % 50 == 0, k=5)


def segmentations(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of every document, its next best segmentations, and whether decoding restores it.

    ``tokenizer_dir`` holds the vocabulary; it defaults to the variable TOKENIZER_DIR.
    """
    vocabulary = subwords.load_vocabulary(vocabulary_path(tokenizer_dir))
    docs = _documents(spark, data_dir).select("doc_id", "text")
    return subwords.encode(docs, vocabulary, n=3).select(
        "doc_id", F.size("pieces").alias("n_pieces"), "pieces", "score", "alternatives", "restored")


def vocabulary_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of secrets in every document, by rules and by a character model.

    The model learns random strings from the values that the rules find and from hashes, and
    ordinary ones from words of the documents. ``base_sha256`` covers the rules' spans only.
    """
    docs = _documents(spark, data_dir).select("doc_id", "text")
    words = secrets.ordinary_words(docs)
    hashes = words.select(F.base64(F.unhex(F.sha2("word", 256))))
    ratios = secrets.fit(secrets.rule_values(docs).union(hashes), words)
    found = secrets.find_secrets(docs, ratios)
    rules = F.filter("spans", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["begin"].cast("string"), s["end"].cast("string"))), ",")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(listed(rules), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
