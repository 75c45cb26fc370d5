"""A mixture of sources that meets target weights, packed from fixed-length blocks of words.

The words of each source form one stream, cut into blocks of equal length. The mix draws a
number of blocks from each source. Each draw lands in a uniformly chosen output shard, so a
source's counts over the shards are one multinomial draw whose total is exact. The k-th draw
of a source maps through a pseudorandom permutation of its block numbers, a new one for each
pass, so no block repeats before all others were used. Blocks join by source and number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.text import WORD
from martkit.session import store

_DRAWS_AT_ONCE = 4096
_ROUNDS = 8


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_passes: int = 3) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``weight``, ``target``.

    ``sizes`` has ``source`` and ``size``. Sources weigh 1, 2, 3, 1, 2, ... in code-point
    order, null last, and share all words by weight. No target exceeds ``max_passes`` times
    its source; what is left over goes to the others by weight. That equals min(cap, level *
    weight) for one common level, found here from the sources in order of cap / weight.
    """
    # One row for each source from here on; no row of the corpus passes through these windows.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("weight", ((F.row_number().over(by_name) - 1) % 3 + 1).cast("double"))
              .withColumn("cap", (F.col("source_size") * max_passes).cast("double")))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    levels = (totals
              .withColumn("full", F.coalesce(F.sum("cap").over(
                  filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("open", F.sum("weight").over(
                  filling.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("level", (F.sum("source_size").over(every) - F.col("full"))
                          / F.col("open")))
    fits = F.col("level") * F.col("weight") <= F.col("cap")
    level = F.max(F.when(fits, F.col("level"))).over(every)
    return (levels.withColumn("common", level)
            .select("source", "source_size", "weight",
                    F.least(F.col("cap"), F.coalesce(F.col("common") * F.col("weight"),
                                                     F.col("cap"))).alias("target")))


def _permuted(seed: int) -> Column:
    """Image of ``block`` (0 to ``n_blocks`` - 1) under the permutation of its ``pass``.

    Swap-or-not shuffle: each round pairs x with key - x and swaps the pair or not by one
    hashed bit, which is a permutation for any number of blocks.
    """
    def turn(x: Column, number: Column) -> Column:
        key = F.xxhash64(F.lit(seed), number, "source", "pass")
        other = F.pmod(F.pmod(key, F.col("n_blocks")) - x, F.col("n_blocks"))
        swap = F.xxhash64(F.lit(~seed), number, "source", "pass", F.greatest(x, other)) % 2 == 0
        return F.when(swap, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), F.col("block"), turn)


def plan_mixture(docs: DataFrame, block_words: int = 128, shards: int = 64, max_passes: int = 3,
                 seed: int = 17, docs_per_bucket: int = 2000) -> tuple[DataFrame, DataFrame]:
    """What a mixture of ``docs`` (``doc_id``, ``text``, ``source``) takes, without the texts.

    The first table has one row for each document's part of each drawn block: ``shard``,
    ``source``, ``draw``, ``block``, ``doc_id``, ``place`` (a hash of the row), ``first_word`` and
    ``n_words``. The second has ``doc_id``, ``source`` and ``size`` of every document. Any number
    of rows may share a source: prefix sums run in buckets of about ``docs_per_bucket`` documents.
    """
    sized = store(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                              F.xxhash64("doc_id", "text").alias("place")), "sizes")
    counts = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs"))
    n_blocks = F.ceil(F.col("source_size") / block_words)
    targets = (source_targets(counts, max_passes)
               .withColumn("n_blocks", n_blocks)
               .withColumn("n_draws", F.least(
                   F.round(F.try_divide(F.col("target") * F.col("n_blocks"), F.col("source_size"))),
                   F.col("n_blocks") * max_passes).cast("long")))

    # A document's place in its source's stream: the buckets before it, then those before it
    # in its own bucket.
    buckets = counts.select("source", F.ceil(F.col("docs") / docs_per_bucket).alias("buckets"))
    placed = (sized.where("size > 0").join(buckets.withColumnRenamed("source", "named"),
                                           F.col("source").eqNullSafe(F.col("named"))).drop("named")
              .withColumn("bucket", F.pmod("place", F.col("buckets"))))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (placed.groupBy("source", "bucket").agg(F.sum("size").alias("size"))
              .select(F.col("source").alias("named"), F.col("bucket").alias("numbered"),
                      F.coalesce(F.sum("size").over(before), F.lit(0)).alias("bucket_start")))
    inside = Window.partitionBy("source", "bucket").orderBy("place", "doc_id").rowsBetween(
        Window.unboundedPreceding, 0)
    streams = (placed.withColumn("upto", F.sum("size").over(inside))
               .join(starts, F.col("source").eqNullSafe(F.col("named"))
                     & (F.col("bucket") == F.col("numbered")))
               .withColumn("start", F.col("bucket_start") + F.col("upto") - F.col("size")))
    first = F.floor(F.col("start") / block_words)
    last = F.floor((F.col("start") + F.col("size") - 1) / block_words)
    cut_from = F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0))
    cut_to = F.least((F.col("block") + 1) * block_words - F.col("start"), F.col("size"))
    parts = (streams.select("doc_id", "source", "place", "start", "size",
                            F.explode(F.sequence(first, last)).alias("block"))
             .withColumn("first_word", cut_from).withColumn("n_words", cut_to - cut_from)
             .drop("start", "size"))

    # Draws are dealt out in runs, so that a large source does not grow out of one row.
    runs = (targets.where("n_draws > 0")
            .select("source", "n_blocks", "n_draws", F.explode(F.sequence(
                F.lit(0), F.floor((F.col("n_draws") - 1) / _DRAWS_AT_ONCE))).alias("run"))
            .repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                         "source", "run"))
    draws = (runs.select("source", "n_blocks", F.explode(F.sequence(
                 F.col("run") * _DRAWS_AT_ONCE,
                 F.least((F.col("run") + 1) * _DRAWS_AT_ONCE, F.col("n_draws")) - 1)).alias("draw"))
             .withColumn("pass", F.floor(F.col("draw") / F.col("n_blocks")))
             .withColumn("block", F.col("draw") % F.col("n_blocks"))
             .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "source", "draw"), F.lit(shards))
                         .cast("int")))
    drawn = draws.select(F.col("source").alias("named"), _permuted(seed).alias("numbered"), "draw",
                         "shard")
    # Draws grow with the corpus, so they are never broadcast.
    taken = (parts.join(drawn.hint("merge"), (F.col("block") == F.col("numbered"))
                        & F.col("source").eqNullSafe(F.col("named")))
             .select("shard", "source", "draw", "block", "doc_id", "place", "first_word", "n_words"))
    return taken, sized.drop("place")


def mix_sources(docs: DataFrame, keep: tuple[str, ...] = (), **options: int) -> DataFrame:
    """Draw a mixture of ``docs`` with the weights above; ``options`` are those of the plan.

    Returns the plan's rows with ``text`` and the columns in ``keep``. A part's text keeps its
    white space, so adjoining parts restore the document. Texts that are null, empty or blank have
    no words and no parts. Reruns draw the same mix, and no document is used more often than
    ``max_passes``. Rows that repeat both id and text are one document, drawn as often as it
    is repeated.
    """
    taken, _ = plan_mixture(docs, **options)
    whole_words = F.regexp_extract_all(
        "text", F.lit(r"(?:^[\x20\x09-\x0D]+)?[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    # All parts of a document come together, so that its words are cut once.
    parts = taken.groupBy("doc_id", "place").agg(F.collect_list(F.struct(
        "shard", "source", "draw", "block", "first_word", "n_words")).alias("parts"))
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("place"), "text", *keep)
    return (parts.join(texts.dropDuplicates(["doc_id", "place"]), ["doc_id", "place"])
            .select("doc_id", *keep, "parts", whole_words.alias("words"))
            .select("doc_id", *keep, "words", F.explode("parts").alias("part"))
            .select("part.shard", "part.source", "part.draw", "part.block", "doc_id",
                    "part.first_word", "part.n_words", *keep,
                    F.array_join(F.slice("words", (F.col("part.first_word") + 1).cast("int"),
                                         F.col("part.n_words").cast("int")), "").alias("text")))
