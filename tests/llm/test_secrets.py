"""Secret search on made-up texts; every credential here is invented for the test."""

from __future__ import annotations

import base64
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from martkit.llm import secrets

HEX = hashlib.sha1(b"made up").hexdigest()
RANDOM = base64.b64encode(hashlib.sha256(b"also made up").digest()).decode().strip("=")
TEXTS = [None, "", "no secrets here", f'a Password : "{HEX}" b', f"é😀 {HEX} and {HEX}x",
         "token=ab token=token: abcdef", "AKIA" + "Q7" * 8 + " AKIAQ", f"see {RANDOM} there",
         f"see {RANDOM} there", "internationalization_of_everything", "1234567890123456789012",
         "api_key=abcdefgh " * 3000]


def invented_words(rng: random.Random, n: int) -> list[tuple[str]]:
    syllables = ["in", "ter", "na", "tion", "al", "i", "za", "fac", "to", "ry", "_", "of", "ev", "er",
                 "y", "thing", "con", "si", "de", "red", "straight", "for", "ward", "ness"]
    return [("".join(rng.choices(syllables, k=rng.randint(5, 12))),) for _ in range(n)]


@pytest.fixture(scope="module")
def ratios(spark):
    ordinary = spark.createDataFrame(invented_words(random.Random(1), 1000), "w string")
    hashes = spark.range(200).select(F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256))))
    return secrets.fit(hashes, ordinary)


def expected_spans(text: str) -> list[tuple]:
    found = [("assign", m.start(), m.end()) for m in re.finditer(secrets.ASSIGN, text)
             if len(m[2]) >= 6]
    found += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text)
              if len(m[0]) >= 20]
    found += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], secrets.KINDS.index(s[0])))


def test_rule_spans_match_python(spark, ratios):
    """``row`` and ``found`` are columns of the caller; ids repeat and may be null."""
    rows = [(i % 9 or None, text, i, "x") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row long, found string")
    got = sorted((r["doc_id"] or 0, [tuple(s) for s in r["spans"] if s["kind"] != "random"])
                 for r in secrets.find_secrets(docs, ratios).collect())
    assert got == sorted((i % 9, expected_spans(text or "")) for i, text in enumerate(TEXTS))


def test_model_adds_random_tokens_only(spark, ratios):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    added = {(r["doc_id"], s["begin"], s["end"]) for r in secrets.find_secrets(docs, ratios).collect()
             for s in r["spans"] if s["kind"] == "random"}
    assert {(i, 4, 4 + len(RANDOM)) for i in (7, 8)} <= added
    assert not {i for i, *_ in added} - {4, 7, 8}  # 4 holds a token with a hexadecimal number


def test_model_tells_unseen_strings_apart(spark, ratios):
    hashes = spark.range(1000, 1500).select(
        F.substring(F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256))), 1, 30).alias("t"))
    words = spark.createDataFrame(invented_words(random.Random(2), 500), "t string")
    is_secret = secrets.log_ratio(F.col("t"), ratios) > 16
    assert hashes.where(is_secret).count() >= 475
    assert words.where(is_secret).count() <= 5


def test_no_samples_and_no_rows(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    ratios = secrets.fit(nothing.select("text"), nothing.select("text"))
    assert set(ratios) == {0.0}
    assert secrets.find_secrets(nothing, ratios).count() == 0
