"""Corpus operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martkit.llm import (language_id, language_model, mixing, neighbours, quality, repeats, sharding,
                         subwords, toxicity, unigrams)
from martkit.llm.near_duplicates import near_duplicates, shingle_sets
from martkit.llm.run_index import RunIndex
from martkit.llm.text import pieces
from martkit.session import store

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string"


def prose(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: null, empty, blank, long, repeated, nearly equal, sharing a passage."""
    rng = random.Random(3)
    base, passage = prose(rng, 200), prose(rng, 80)
    near = base.split()
    near[100] = "changed"
    return [None, "", " \n\t", "one", base, base, " ".join(near), prose(rng, 3000),
            prose(rng, 50) + " " + passage + " " + prose(rng, 50), passage + "\n" + prose(rng, 40),
            "same line\n" * 60, prose(rng, 30)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else "xx", None if i % 4 == 0 else f"s{i % 3}")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicates_match_brute_force(docs, texts):
    sets = []
    for text in texts:
        words = WORDS.findall((text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)} or
                    ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    found = {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in near_duplicates(docs).collect()}
    assert found == {i: (group[i], len(s)) for i, s in enumerate(sets)}


def test_variants_that_resemble_only_their_common_source_are_one_group(spark):
    source = [f"word{i}" for i in range(100)]
    rows = [(i, " ".join(source)) for i in range(5)]
    for i in range(40):  # two changed words leave 86 of 106 shingles; two variants share 76 of 116
        words = source.copy()
        words[5 + i], words[50 + i] = f"new{i}", f"other{i}"
        rows.append((5 + i, " ".join(words)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict.fromkeys(range(45), 0)


def test_texts_are_not_shuffled_to_find_the_few_that_are_compared(docs, monkeypatch):
    plans = {"shingles": [], "links": []}

    def recorded(table, label):
        if label in plans:
            plans[label].append(table._jdf.queryExecution().executedPlan().toString())
        return store(table, label)

    monkeypatch.setattr("martkit.llm.near_duplicates.store", recorded)
    near_duplicates(docs)
    assert len(plans["shingles"]) == 3 and len(plans["links"]) == 2
    assert all("BroadcastHashJoin" in plan and "hashpartitioning" not in plan
               for plan in plans["shingles"])
    assert not any("MapInArrow" in plan for plan in plans["links"])  # no batches of long sets


def test_a_class_is_joined_once_and_not_for_each_list_that_holds_it(spark, monkeypatch):
    """Made-up texts that share a passage but are not similar enough to be linked."""
    shared, stored = [f"same{i}" for i in range(90)], {}
    rows = [(i, " ".join(shared + [f"own{i}x{j}" for j in range(30)])) for i in range(60)]

    def recorded(table, label):
        table = store(table, label)
        if label in ("long-lists", "undecided"):
            stored[label] = [r["id"] for r in table.select("id").collect()]
        return table

    monkeypatch.setattr("martkit.llm.near_duplicates.store", recorded)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r["doc_id"] == r["component_id"] for r in found)
    assert len(stored) == 2
    assert all(len(ids) == len(set(ids)) > 16 for ids in stored.values())


@pytest.mark.parametrize("with_source", [True, False])
def test_thousands_of_variants_of_one_source_are_grouped_exactly(spark, with_source):
    rng = random.Random(8)
    source = [f"word{i}" for i in range(400)]
    rows = [(0, " ".join(source))] if with_source else []
    for i in range(1, 2501):  # 8 changed words leave over 0.8 to the source, less to other variants
        words = source.copy()
        for at in rng.sample(range(5, 395), 8):
            words[at] = f"new{i}x{at}"
        rows.append((i, " ".join(words)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=4)
    groups = {r["doc_id"]: r["component_id"] for r in found.collect()}
    if with_source:
        assert groups == dict.fromkeys(range(2501), 0)
        return
    numbers: dict[tuple, int] = {}
    held = np.zeros((len(rows), 4 * 8 * 2501 + 400), np.float32)
    for row, (_, text) in enumerate(rows):
        words = text.split()
        for i in range(397):
            held[row, numbers.setdefault(tuple(words[i:i + 4]), len(numbers))] = 1
    held = held[:, held.sum(axis=0) > 1]
    both = held @ held.T
    near = both >= 0.8 * (2 * 397 - both)
    group = np.arange(len(rows))
    while True:
        least = np.where(near, group, len(rows)).min(axis=1)
        least = np.minimum(least, group)
        if (least == group).all():
            break
        group = least
    assert groups == {i + 1: int(g) + 1 for i, g in enumerate(group)}


def test_repeats_match_brute_force(docs, texts):
    length, raw = 60, [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + length] for b in raw for i in range(len(b) - length + 1))
    for row in repeats.remove_repeats(docs, length).collect():
        data = raw[row["doc_id"]]
        gone = {k for i in range(len(data) - length + 1) if seen[data[i:i + length]] > 1
                for k in range(i, i + length)}
        assert bytes(row["kept"]) == bytes(b for i, b in enumerate(data) if i not in gone)
        assert row["n_bytes"] == len(data)


def test_repeats_match_brute_force_in_periodic_texts(spark):
    rng = random.Random(8)
    units = [prose(rng, 3)[:n] for n in (1, 2, 3, 5, 6, 7, 8)]
    raw = [(prose(rng, 12)[:rng.randint(0, 40)] + rng.choice(units) * rng.randint(4, 30)
            + prose(rng, 12)[:rng.randint(0, 40)]).encode() for _ in range(300)]
    length = 60
    seen = Counter(b[i:i + length] for b in raw for i in range(len(b) - length + 1))
    docs = spark.createDataFrame([(i, b.decode()) for i, b in enumerate(raw)], "doc_id long, text string")
    for row in repeats.remove_repeats(docs, length).collect():
        data = raw[row["doc_id"]]
        gone = {k for i in range(len(data) - length + 1) if seen[data[i:i + length]] > 1
                for k in range(i, i + length)}
        assert bytes(row["kept"]) == bytes(b for i, b in enumerate(data) if i not in gone)


def test_segments_that_share_only_the_anchor_are_not_indexed():
    rng = random.Random(9)
    anchor, side = prose(rng, 20)[:32], prose(rng, 20)[:14]
    texts = [prose(rng, 20)[:28] + anchor + prose(rng, 20)[:28] for _ in range(3)]
    texts += [prose(rng, 20)[:28] + anchor + side + prose(rng, 20)[:14] for _ in range(2)]
    segments = pa.table({"anchor": [1] * 5, "doc_id": range(5), "at": [28] * 5, "begin": [0] * 5,
                         "end": [len(t) for t in texts], "bytes": [t.encode() for t in texts]})
    assert repeats._may_repeat(segments, 60).tolist() == [False] * 3 + [True] * 2


def test_hashing_long_batches_takes_little_memory():
    rng = random.Random(10)
    words = prose(rng, 5000).split()
    batch = pa.record_batch([pa.array([" ".join(rng.choices(words, k=2000)) for _ in range(1000)])],
                            ["text"])
    tracemalloc.start()
    for piece in pieces(iter([batch]), "text"):
        shingle_sets(piece.column("text"), 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80e6


def test_repeats_of_a_passage_in_very_many_texts(spark):
    rng = random.Random(5)
    passage = prose(rng, 40)
    rows = [(i, prose(rng, 20) + passage + prose(rng, 20)) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def marked(most: int) -> dict:
        return {r["doc_id"]: {k for s in r["spans"] for k in range(s["begin"], s["end"])}
                for r in repeats.repeated_spans(docs, 60, most).collect()}

    assert marked(5) == marked(1000)
    assert all(len(spans) >= len(passage) for spans in marked(5).values())


def test_run_index_match_lengths():
    rng = np.random.default_rng(1)
    for _ in range(60):
        text = np.tile(rng.integers(0, 3, rng.integers(2, 30)), rng.integers(1, 4)).astype(np.uint8)
        n = len(text)
        expected = [max((next((k for k in range(n) if max(i, j) + k >= n or text[i + k] != text[j + k]), 0)
                         for j in range(n) if j != i), default=0) for i in range(n)]
        assert RunIndex.build(text).matching_statistics().tolist() == expected


def test_quality_counts_match_brute_force(docs, texts):
    text = F.col("text")
    rows = quality.with_repeat_words(docs, "text", "repeats").select(
        "doc_id", "repeats", quality.n_words(text).alias("words"),
        quality.word_chars(text).alias("chars"), quality.n_dup_lines(text).alias("lines")).collect()
    for row in rows:
        words = WORDS.findall(texts[row["doc_id"]] or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [x for x in (texts[row["doc_id"]] or "").split("\n") if WORDS.search(x)]
        assert (row["repeats"], row["words"] or 0, row["chars"] or 0, row["lines"] or 0) == (
            len(covered), len(words), sum(map(len, words)), len(lines) - len(set(lines)))


def test_rule_order_does_not_change_the_verdict(docs):
    rules = quality.standard_rules(F.col("text"))
    both = docs.select(quality.first_failure(rules).isNull().alias("a"),
                       quality.first_failure(rules[::-1]).isNull().alias("b"))
    assert both.where("a <> b").count() == 0
    assert quality.apply_rules(docs, rules).count() == docs.count()


def test_shards_are_contiguous_and_balanced(spark):
    rows = spark.range(1000).select("id", (F.col("id") % 7 + 1).alias("size"), F.lit(1).alias("shard"))
    found = sharding.shard_by_size(rows, F.col("size"), ["id"], 8, partitions=5).toPandas().sort_values("id")
    assert found["shard"].is_monotonic_increasing and len(found) == 1000
    sizes = found.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 14
    for _, shard in found.groupby("shard"):
        assert shard["slot"].tolist() == list(range(len(shard)))


def test_mixture_meets_targets_and_restores_texts(docs, texts):
    taken, sized = mixing.plan_mixture(docs, block_words=8)
    targets = {r["source"]: r for r in mixing.source_targets(sized).collect()}
    total = Counter()
    for row in taken.collect():
        total[row["source"]] += row["n_words"]
    for source, row in targets.items():
        assert row["target"] <= 3 * row["source_size"]
        assert abs(total[source] - row["target"]) <= 16
    assert math.isclose(sum(r["target"] for r in targets.values()),
                        sum(r["source_size"] for r in targets.values()))
    parts = {(r["doc_id"], r["first_word"]): r["text"]
             for r in mixing.mix_sources(docs, block_words=8).collect()}
    for (doc, first), text in parts.items():
        assert text in texts[doc]
        assert WORDS.findall(text) == WORDS.findall(texts[doc])[first:first + len(WORDS.findall(text))]


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 8)).astype(np.float32)
    vectors[40:80] = vectors[7]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1010, [0.0] * 8), (1020, [None] + [1.0] * 7), (1030, [float("nan")] * 8),
           (1040, [float("inf")] * 8), (1050, []), rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, F.col("vec_id") % 10 == 0, 5, query_block=7, candidate_block=64)
    got = {}
    for row in found.orderBy("query_id", "rank").collect():
        got.setdefault(row["query_id"], []).append(row["vec_id"])
    exact = vectors.astype(float)
    norms = np.linalg.norm(exact, axis=1)
    for query in range(0, 300, 10):
        cosine = np.round(exact @ exact[query] / norms / norms[query], 12)
        cosine[query] = -2
        assert got.pop(query) == np.lexsort((np.arange(300), -cosine))[:5].tolist()
    assert not got


def test_vectors_of_each_length_find_their_own_neighbours(spark):
    rows = [(i, [1.0, float(i)]) for i in range(4)] + [(9, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 3 == 0, 2).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"]) for r in found] == [(0, 1), (0, 2), (3, 2), (3, 1)]


def test_language_model_is_a_distribution_and_counts_match(docs, texts):
    scorer = language_model.fit(docs, order=3)
    for context in (b"abc", b"zzz", b"a b"):
        grams = (int.from_bytes(context, "big") << 8) + np.arange(256, dtype=np.uint64)
        assert math.isclose((10 ** scorer.trie.log10(grams)).sum(), 1, rel_tol=1e-9)
    scores = language_model.score(docs, scorer).toPandas()
    assert (scores["log10_probability"] < 0).all() and len(scores) == len(texts)

    counts = Counter(w for t in texts for w in [*WORDS.findall((t or "").lower()), None])
    total, kinds = sum(counts.values()), len(counts)
    for row in unigrams.unigram_scores(docs, F.lit(True)).collect():
        tokens = [*WORDS.findall((texts[row["doc_id"]] or "").lower()), None]
        expected = sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in tokens)
        assert math.isclose(row["base_score"], expected, rel_tol=1e-9)
        assert (row["n_tokens"], row["n_known"]) == (len(tokens), len(tokens))


def test_language_model_scores_do_not_depend_on_where_the_trie_is_held(docs):
    train = docs.where("doc_id % 3 > 0")
    held = language_model.score(docs, language_model.fit(train)).toPandas()
    stored = language_model.score(docs, language_model.fit(train, max_nodes=500)).toPandas()
    both = held.merge(stored, on="doc_id")
    assert len(both) == len(stored) == docs.count()
    assert np.allclose(both["log10_probability_x"], both["log10_probability_y"], rtol=1e-6)


def test_languages_are_told_apart(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, 40, "abcde" if i % 2 else "vwxyz"), "ab" if i % 2 else "vz", None)
            for i in range(80)] + [(90, None, "ab", None), (91, "12 34", None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    model = language_id.fit(table.where("doc_id < 40"))
    found = {r["doc_id"]: r for r in language_id.identify(table, model).collect()}
    assert all(found[i]["lang_pred"] == rows[i][2] and not found[i]["lang_rejected"] for i in range(80))
    assert all(found[i]["lang_pred"] == "und" and found[i]["lang_rejected"] for i in (90, 91))


def test_toxic_words_are_learned_from_positive_texts(spark):
    rng = random.Random(6)
    # "grr" stands for an insult in this made-up data
    rows = [(i, prose(rng, 30) + (" grr " if i % 5 == 0 else " ") + prose(rng, 30)) for i in range(400)]
    table = spark.createDataFrame([*rows, (500, None), (501, "")], "doc_id long, text string")
    known = table.where("doc_id % 10 = 0 and doc_id < 400")
    scores = {r["doc_id"]: r["toxicity"] for r in
              toxicity.score(table, toxicity.fit(known, table, prior=0.2)).collect()}
    assert all((scores[i] >= 0.5) == (i % 5 == 0) for i in range(400))
    assert scores[500] == scores[501] < 0.5


def test_pieces_restore_the_text(docs):
    vocabulary = subwords.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"],
                                                       "piece_bpe_32k.model"))
    odd = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(
        [(100, "  two  spaces\n\n\ttab é 漢字 🙂 \x00"), (101, "x" * 5000)], "doc_id long, text string"))
    encoded = subwords.encode(odd, vocabulary, n=3)
    restored = subwords.decode(encoded, vocabulary)
    assert restored.where("decoded <> coalesce(text, '') or not restored").count() == 0
    # The best score is the best of all segmentations of a short word.
    by_text = {t: i for i, t in enumerate(vocabulary.texts) if t}

    def every(word: bytes) -> list[float]:
        return [0.0] if not word else [
            score + rest for n in range(1, len(word) + 1)
            for score in ([vocabulary.scores[by_text[word[:n]]]] if word[:n] in by_text else [])
            + ([vocabulary.scores[vocabulary.byte_ids[word[0]]]] if n == 1 else [])
            for rest in every(word[n:])]

    expected = sorted(every(b" nation"), reverse=True)[:4]
    assert np.allclose([s for s, _ in subwords.n_best(b" nation", vocabulary, 4)], expected)
    assert pa.types.is_list(encoded.toArrow().schema.field("pieces").type)


def test_encoded_texts_keep_alternatives_and_tell_whether_they_are_restored(spark, docs):
    rows = corpus_pipeline.encoded(spark, docs, "").collect()
    assert len(rows) == docs.count() and all(r["restored"] and r["pieces"] for r in rows)
    assert any(len(r["alternatives"]) == 2 for r in rows)


def test_empty_tables_give_empty_results(docs):
    none = docs.where("doc_id < 0")
    assert near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert sharding.shard_by_size(none, F.lit(1), ["doc_id"], 3).count() == 0
    assert quality.apply_rules(none, quality.standard_rules(F.col("text"))).count() == 0
    assert language_id.identify(none, language_id.fit(none)).count() == 0
    assert toxicity.score(none, toxicity.fit(none, none, 0.1)).count() == 0
    assert language_model.score(none, language_model.fit(none)).count() == 0
    assert unigrams.unigram_scores(none, F.lit(True)).count() == 0
    vectors = none.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"))
    assert neighbours.nearest(vectors, F.lit(True)).count() == 0
