"""Quality rules as a cascade that stops at the first rule a text fails.

A sample shows what each rule costs and how many texts it rejects. Rules then run in order of
rejections per second, so that most bad texts never reach the expensive rules. The order
changes the work, not the verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.text import SPACE, WORD
from martkit.session import release, store

SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """``fails`` is true for texts to reject; null counts as false."""
    name: str
    fails: Column


def n_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD))


def word_chars(text: Column) -> Column:
    """Code points in words."""
    return F.char_length(text) - F.char_length(F.regexp_replace(text, WORD, ""))


def n_symbols(text: Column) -> Column:
    return F.regexp_count(text, F.lit(SYMBOLS))


def lines(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(WORD)))


def n_dup_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    found = lines(text)
    return F.when(F.contains(text, F.lit("\n")),
                  F.size(found) - F.size(F.array_distinct(found))).otherwise(0)


def with_repeat_words(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add the number of words that lie in a 3-word window found twice or more in the text.

    Windows are compared by 64-bit hash within their text. Sorting puts equal windows side by
    side, so the work grows as n log n with the length of a text.
    """
    words = F.filter(F.split(F.col(text), SPACE), lambda w: w != "")
    rows = rows.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    windows = F.zip_with(
        F.zip_with("_words", F.slice("_words", F.lit(2), F.size("_words")), lambda a, b: F.xxhash64(a, b)),
        F.slice("_words", F.lit(3), F.size("_words")), lambda ab, c: F.when(c.isNotNull(), F.xxhash64(ab, c)))
    rows = rows.withColumn("_windows", F.filter(windows, lambda w: w.isNotNull())).drop("_words")
    rows = rows.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))))
    ).drop("_windows")
    twins = F.zip_with("_sorted", F.slice("_sorted", F.lit(2), F.size("_sorted")),
                       lambda a, b: F.when(a["w"] == b["w"], F.array(a["i"], b["i"])))
    rows = rows.withColumn("_at", F.sort_array(F.array_distinct(F.flatten(
        F.filter(twins, lambda t: t.isNotNull()))))).drop("_sorted")
    # A window covers three words, less those that the next repeated window covers too.
    covered = F.zip_with("_at", F.slice("_at", F.lit(2), F.size("_at")),
                         lambda a, b: F.coalesce(F.least(b - a, F.lit(3)), F.lit(3)))
    total = F.aggregate(covered, F.lit(0), lambda total, n: total + n)
    return rows.withColumn(name, F.coalesce(total, F.lit(0)).cast("long")).drop("_at")


def standard_rules(text: Column) -> list[Rule]:
    """Rules on word length, symbols, repeated lines, shouting and missing letters."""
    count = F.greatest(n_words(text), F.lit(1))
    mean = word_chars(text) / count
    return [
        Rule("word_length", (mean < 2) | (mean > 15)),
        Rule("symbols", n_symbols(text) > 0.1 * count),
        Rule("repeated_lines", n_dup_lines(text) > 0.4 * F.size(lines(text))),
        Rule("shouting", F.regexp_count(text, F.lit("!!")) > 0.5 * count),
        Rule("no_letters", ~F.regexp_like(text, F.lit(r"\p{L}"))),
    ]


def order_rules(rows: DataFrame, rules: list[Rule], sample_rows: int = 2000) -> list[Rule]:
    """Rules by rejections per second on a sample of about ``sample_rows`` rows, best first.

    Each rule runs alone over the stored sample, twice; the faster run counts, less the time
    of a run without a rule.
    """
    total = rows.count()
    if not total:
        return rules
    sample = store(rows.sample(min(1.0, sample_rows / total), seed=5).coalesce(1), "rule-sample")

    def measured(fails: Column) -> tuple[int, float]:
        runs = []
        for _ in range(2):
            began = time.monotonic()
            rejected = sample.select(F.count_if(fails)).first()[0]
            runs.append(time.monotonic() - began)
        return rejected, min(runs)

    text_only = measured(F.length(F.concat_ws("", *[F.col(f"`{c}`").cast("string")
                                                  for c in sample.columns])) < 0)[1]
    rated = [(rejected / max(seconds - text_only, 0.001), rule)
             for rule in rules for rejected, seconds in [measured(rule.fails)]]
    release(sample)
    return [rule for _, rule in sorted(rated, key=lambda pair: -pair[0])]


def first_failure(rules: list[Rule]) -> Column:
    """Name of the first rule that a row fails, else null. Later rules are not evaluated."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        found = F.when(rule.fails, F.lit(rule.name)).otherwise(found)
    return found


def apply_rules(rows: DataFrame, rules: list[Rule], sample_rows: int = 2000,
                name: str = "failed_rule") -> DataFrame:
    """Add the name of a rule that each row fails, null where it passes all of them.

    A null text fails no rule that needs a text. All rows and columns are kept; a column called
    ``name`` is replaced. Which of several failed rules is named depends on the measured order.
    """
    return rows.withColumn(name, first_failure(order_rules(rows, rules, sample_rows)))
