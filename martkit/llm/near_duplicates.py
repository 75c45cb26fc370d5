"""Groups of near-duplicate texts, by bottom-k sketches of one hash function.

1. Every text becomes its set of hashed word shingles. The k smallest hashes are its sketch.
   Texts with equal sets form one class, and only classes go on.
2. Inverted lists gather the classes that retain the same neighbouring hashes. In a list of up to
   ``list_size`` classes all meet. In a longer one each first meets the hub, the class with the
   most company in its lists: variants resemble the text that they were made from.
3. The k smallest hashes of two sketches together are a sketch of the union. The share of them
   that both texts hold estimates the similarity and removes most pairs.
4. The full sets decide. Each class is first compared with its best partners; pairs that are then
   still in different groups are all compared.
5. Long lists that still hold several groups are compared in full, block against block inside
   tasks. Sketches show which groups may belong together, and there the full sets decide again.
   Pairs within one group are skipped, and only links that join two groups leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.components import connected_components
from martkit.llm.text import mix, pieces, words
from martkit.session import release, store

_BLOCK = 1024  # classes in each block of a long list
_VALUES = 1 << 20  # hashes in each block, so that long texts fit too
_SENT_IDS = 4_000_000  # up to so many ids go to every executor, which spares shuffling texts
_ODD = [np.uint64(0x9E3779B97F4A7C15 + 2 * i * 0xC2B2AE3D27D4EB4F & 0xFFFFFFFFFFFFFFFF)
        for i in range(64)]


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the ``size``-word shingles of each text.

    A text with fewer words has its whole sequence as one shingle; without words it has none.
    """
    hashes, row = words(column)
    ends = np.searchsorted(row, np.arange(len(column) + 1))
    runs = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for i in range(size):
        runs += hashes[i:i + len(runs)] * _ODD[i]
    runs = mix(runs)
    sets = []
    for start, end in zip(ends, ends[1:], strict=False):
        if end - start >= size:
            sets.append(np.unique(runs[start:end - size + 1]))
        else:
            few = hashes[start:end] * np.array(_ODD[size:size + end - start], np.uint64)
            sets.append(mix(few.sum(keepdims=True)) if len(few) else few)
    return sets


def sketches(docs: DataFrame, shingle_words: int, k: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` of the full set and its ``k`` smallest hashes."""
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sets = shingle_sets(batch.column("text"), shingle_words)
            digest = [int(mix(s ^ (s << np.uint64(1))).sum()) for s in sets]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(np.array(digest, np.uint64).view(np.int64)),
                 pa.array([s[:k].view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketched, "doc_id long, n_shingles long, digest long, sketch array<long>")


def _list_keys(sketch: Column, n: Column) -> Column:
    """Hashes of neighbouring retained values: runs of 3, and runs of 2 for small sets.

    Sets of fewer than 10 shingles have partners of at most 12, so that both use runs of 2.
    """
    def after(i: int) -> Column:
        return F.slice(sketch, F.lit(i), F.greatest(F.size(sketch), F.lit(1)))

    twos = F.zip_with(sketch, after(2), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
    threes = F.zip_with(F.zip_with(sketch, after(2), lambda a, b: F.xxhash64(a, b)), after(3),
                        lambda ab, c: F.when(c.isNotNull(), F.xxhash64(ab, c)))
    return F.filter(F.concat(F.when(n <= 13, twos).otherwise(F.array().cast("array<long>")),
                             F.when(n >= 10, threes).otherwise(F.array().cast("array<long>"))),
                    lambda key: key.isNotNull())


def _shared_lists(classes: DataFrame) -> DataFrame:
    """``key``, ``id``, ``n`` and the list's length for each class in a list of two or more."""
    entries = classes.select(F.explode(_list_keys(F.col("sketch"), F.col("n_shingles"))).alias("key"),
                             F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "copies")
    return entries.join(entries.groupBy("key").count().where("count > 1"), "key")


def _by_class(lists: DataFrame) -> DataFrame:
    """One row for each class, with the ``keys`` of its lists and its ``company`` in them.

    A class is in up to two lists for each value of its sketch. What is known of a class is joined
    to this row, not to every list that holds the class.
    """
    return lists.groupBy("id").agg(F.first("n").alias("n"), F.first("copies").alias("copies"),
                                   F.sum("count").alias("company"), F.collect_list("key").alias("keys"))


def _meetings(short: DataFrame, long: DataFrame) -> DataFrame:
    """Pairs that meet in a short list, and those of each class with the hub of a long one.

    ``long`` holds the long lists by class.
    """
    member = F.struct("id", "n")
    pairs = (short.groupBy("key")
             .agg(F.sort_array(F.collect_set(member)).alias("members"))
             .select(F.posexplode("members").alias("i", "low"), "members")
             .select("low", F.explode(F.slice("members", F.col("i") + 2, F.size("members")))
                     .alias("high")))
    entries = long.withColumn("key", F.explode("keys")).drop("keys")
    hubs = (entries.groupBy("key")
            .agg(F.max(F.struct("company", "copies", "id", "n")).alias("hub"))
            .select("key", F.struct("hub.id", "hub.n").alias("hub")))
    return pairs.union(entries.join(hubs, "key").where("id <> hub.id")
                       .select(F.least(member, "hub"), F.greatest(member, "hub")))


def _undecided(long: DataFrame, groups: DataFrame) -> DataFrame:
    """Of the lists by class, those that hold several groups; equal lists only once.

    One row for each class in such a list, with its ``group`` and the ``keys`` of these lists.
    """
    grouped = long.join(groups, "id").select("id", "n", "group", F.explode("keys").alias("key"))
    several = (grouped.groupBy("key").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("members"),
        F.min("group").alias("low"), F.max("group").alias("high"))
        .where("low < high").groupBy("size", "members").agg(F.min("key").alias("key")))
    return grouped.join(several.select("key"), "key").groupBy("id").agg(
        F.first("n").alias("n"), F.first("group").alias("group"), F.collect_list("key").alias("keys"))


def _joining(table: pa.Table, similarity: float, share: float) -> list[tuple[int, int]]:
    """Links that join the groups of similar rows, from all pairs of two blocks or within one.

    Rows are similar if their ``hashes`` have a Jaccard similarity of ``share`` and their full
    sizes ``n`` allow one of ``similarity``.
    """
    table = table.sort_by("part").combine_chunks()
    part, n = table["part"].to_numpy(), table["n"].to_numpy()
    names, team = np.unique(table["group"].to_numpy(), return_inverse=True)
    hashes = table["hashes"].combine_chunks()
    size = hashes.value_lengths().to_numpy()
    _, codes, uses = np.unique(hashes.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = uses[codes] > 1
    row, codes = np.repeat(np.arange(len(size)), size)[shared], codes[shared]
    starts = np.searchsorted(row, np.arange(len(size) + 1))
    marked = np.zeros(len(uses), bool)
    second = int(np.searchsorted(part, part[-1]))  # 0 if there is only one block
    links = []
    for i in range(second or len(part)):
        begin = max(i + 1, second)
        others = team[begin:]
        if (others == team[i]).all():
            continue
        own, at = codes[starts[i]:starts[i + 1]], starts[begin]
        marked[own] = True
        both = np.bincount(row[at:][marked[codes[at:]]] - begin, minlength=len(others))
        marked[own] = False
        low, high = np.minimum(n[i], n[begin:]), np.maximum(n[i], n[begin:])
        near = ((others != team[i]) & (low >= similarity * high)
                & (both >= share * (size[i] + size[begin:] - both) - 1e-9))
        for other in np.unique(others[near]):
            links.append((int(names[team[i]]), int(names[other])))
            team[team == other] = team[i]
    return links


def _compared(lists: DataFrame, similarity: float, share: float) -> DataFrame:
    """Links between groups, from comparing all ``hashes`` of each list across its groups.

    Every block of a list meets every other one in a task of its own.
    """
    def compare(table: pa.Table) -> pa.Table:
        links = _joining(table, similarity, share)
        return pa.table([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)],
                        ["a", "b"])

    blocks = lists.groupBy("key").agg(F.ceil(F.greatest(
        F.count("*") / _BLOCK, F.sum(F.size("hashes")) / _VALUES)).cast("int").alias("blocks"))
    dealt = (lists.join(blocks, "key")
             .withColumn("part", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return (dealt.select("key", F.least("part", "other").alias("low"),
                         F.greatest("part", "other").alias("high"), "part", "group", "n", "hashes")
            .groupBy("key", "low", "high").applyInArrow(compare, "a long, b long"))


def _least(similarity: float, k: int) -> float:
    """Five standard errors below the limit, so that chance removes no real pair."""
    return similarity - 5 * (similarity * (1 - similarity) / k) ** 0.5


def _estimated(pairs: DataFrame, classes: DataFrame, k: int, similarity: float) -> DataFrame:
    """The pairs that the union sketch finds similar, with the estimate."""
    pairs = (pairs.where(F.least("low.n", "high.n") >= similarity * F.greatest("low.n", "high.n"))
             .select(F.col("high.id").alias("a"), F.col("low.id").alias("b")).distinct())
    known = classes.select("doc_id", "sketch")
    sketched = (pairs.join(known.toDF("a", "sketch_a"), "a").join(known.toDF("b", "sketch_b"), "b"))
    union = F.slice(F.sort_array(F.array_union("sketch_a", "sketch_b")), 1, k)
    shared = F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), F.col("union"))
    return (sketched.withColumn("union", union)
            .withColumn("estimate", F.size(shared) / F.size("union"))
            .where(F.col("estimate") >= _least(similarity, k)).select("a", "b", "estimate"))


def _full_sets(docs: DataFrame, needed: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and all ``shingles`` of the texts whose ``doc_id`` is in ``needed``.

    The ids are stored first: only then is it known whether they are few enough to broadcast.
    """
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sets = shingle_sets(batch.column("text"), shingle_words)
            yield pa.record_batch([batch.column("doc_id"),
                                   pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                                  ["doc_id", "shingles"])

    ids = store(needed.distinct(), "needed")
    few = ids.count() <= _SENT_IDS
    sets = store(docs.select(F.col("doc_id").cast("long"), "text")
                 .join(F.broadcast(ids) if few else ids, "doc_id")
                 .mapInArrow(full, "doc_id long, shingles array<long>"), "shingles")
    release(ids)
    return sets


def _verified(pairs: DataFrame, docs: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets are similar enough.

    Sets are compared row by row, so that no batch of long texts has to fit in memory.
    """
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    sets = _full_sets(docs, needed, shingle_words)
    both = F.size(F.array_intersect("x", "y"))
    # both / (x + y - both) >= similarity, without a second use of the costly intersection
    alike = both * (1 + similarity) >= similarity * (F.size("x") + F.size("y")) - 1e-9
    linked = store(pairs.select("a", "b").join(sets.toDF("a", "x"), "a")
                   .join(sets.toDF("b", "y"), "b").where(alike).select("a", "b"), "links")
    release(sets)
    return linked


def near_duplicates(docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5, k: int = 48,
                    list_size: int = 16) -> DataFrame:
    """Groups of texts linked by a shingle similarity (Jaccard) of at least ``similarity``.

    ``docs`` has ``doc_id`` (a bigint, one row for each) and ``text``. Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id that links reach. A-Z is read as
    lower case. Texts without words, null ones too, have no shingles and no links. Repeated
    rows give repeated results. An empty table gives an empty result.
    """
    sketched = store(sketches(docs, shingle_words, k), "sketches")
    some = sketched.where("n_shingles > 0")
    classes = store(some.groupBy("n_shingles", "digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"),
        F.count("*").alias("copies")), "classes")
    lists = store(_shared_lists(classes), "lists")
    long = store(_by_class(lists.where(F.col("count") > list_size)), "long-lists")
    meetings = _meetings(lists.where(F.col("count") <= list_size), long)
    candidates = store(_estimated(meetings, classes, k, similarity), "candidates")

    best = [F.row_number().over(Window.partitionBy(side).orderBy(F.desc("estimate"), other))
            for side, other in (("a", "b"), ("b", "a"))]
    first = candidates.withColumns({"for_a": best[0], "for_b": best[1]}).where(
        "for_a <= 2 or for_b <= 1")
    links = _verified(first, docs, shingle_words, similarity)
    groups = store(connected_components(links), "groups")

    def grouped(pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = (pairs.join(groups.toDF(side, f"group_{side}"), side, "left")
                     .withColumn(f"group_{side}", F.coalesce(f"group_{side}", side)))
        return pairs

    apart = grouped(candidates).where("group_a <> group_b").select("a", "b")
    rest = store(apart.join(first.select("a", "b"), ["a", "b"], "left_anti"), "apart")
    bridges = _verified(rest, docs, shingle_words, similarity)
    joined = store(connected_components(grouped(bridges).select(
        F.col("group_a").alias("a"), F.col("group_b").alias("b"))), "joined-groups")
    known = store(classes.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "digest")
                  .join(groups.toDF("id", "group"), "id", "left")
                  .withColumn("group", F.coalesce("group", "id"))
                  .join(joined.toDF("group", "joined"), "group", "left")
                  .select("id", "n", "digest", F.coalesce("joined", "group").alias("group")), "known")

    undecided = store(_undecided(long, known.select("id", "group"))
                      .join(classes.select(F.col("doc_id").alias("id"),
                                           F.col("sketch").alias("hashes")), "id"), "undecided")
    # Of two sketches the larger shares at least this part, which bounds their Jaccard similarity.
    least = _least(similarity, k)
    alike = store(connected_components(_compared(
        undecided.withColumn("key", F.explode("keys")), similarity, least / (2 - least))), "alike")
    members = known.join(alike.toDF("group", "key"), "group").select("key", "id", "group", "n")
    sets = _full_sets(docs, members.select(F.col("id").alias("doc_id")), shingle_words)
    last = store(connected_components(_compared(
        members.join(sets.toDF("id", "hashes"), "id"), similarity, similarity)), "last-groups")
    of_class = (known.join(last.toDF("group", "last"), "group", "left")
                .select(F.col("n").alias("n_shingles"), "digest",
                        F.coalesce("last", "group").alias("component")))
    result = (sketched.select("doc_id", "n_shingles", "digest")
              .join(of_class, ["n_shingles", "digest"], "left")
              .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
    result = store(result, "near-duplicates")
    release(sketched, classes, lists, long, candidates, links, groups, rest, bridges, joined, known,
            undecided, alike, sets, last)
    return result
