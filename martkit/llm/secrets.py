"""Finding secrets in texts: rules for known shapes, and a character model for all others.

Rules find values that follow a name such as ``password``, access key ids and long hexadecimal
numbers. Any other long token is a secret if its characters follow one another as in random
strings rather than as in ordinary words and identifiers: two first-order Markov models give
its likelihoods, and the logarithm of their ratio decides.

Everything runs as DataFrame expressions. Texts stay in the task that reads them; only the
places of matches are shuffled, by row. A text that is null or empty has no spans, every row
gets a result of its own, repeated ones too, and other columns are not read.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# In order of rank among spans that start at one place.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
# One match of "{n,}" is the same as a match of "+" with at least n characters here.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"
_RULES = ((ASSIGN, 2), (ACCESS, 0), (HEX, 0), (TOKEN, 0))  # by kind: pattern, group of the value
_LETTERS = "abcdefghijklmnopqrstuvwxyz0123456789"
_SYMBOLS = len(_LETTERS) + 1  # every other character counts as one more symbol


def _codes(token: Column) -> Column:
    return F.transform(F.split(F.lower(token), ""), lambda c: F.when(
        c == "", F.lit(0)).otherwise(F.instr(F.lit(_LETTERS), c)))


def fit(random: DataFrame, ordinary: DataFrame) -> list[float]:
    """Log-likelihood ratio of every pair of neighbouring characters.

    Each input has one column of sample strings: random ones, and ordinary words and
    identifiers. Every pair counts once more than seen, so with no samples at all each ratio is 0.
    """
    samples = (random.toDF("token").withColumn("is_random", F.lit(True))
               .unionByName(ordinary.toDF("token").withColumn("is_random", F.lit(False))))
    codes = samples.select("is_random", _codes(F.col("token")).alias("codes"))
    after = F.slice("codes", F.lit(2), F.greatest(F.size("codes") - 1, F.lit(0)))
    pairs = codes.select("is_random", F.explode(F.arrays_zip(
        F.col("codes").alias("a"), after.alias("b"))).alias("pair")).where("pair.b is not null")
    # At most one row for each pair of symbols reaches the driver.
    seen = {(r["a"], r["b"]): (r["random"], r["ordinary"]) for r in pairs.groupBy(
        F.col("pair.a").alias("a"), F.col("pair.b").alias("b")).agg(
        F.count_if("is_random").alias("random"),
        F.count_if(~F.col("is_random")).alias("ordinary")).collect()}
    ratios = []
    for a in range(_SYMBOLS):
        row = [seen.get((a, b), (0, 0)) for b in range(_SYMBOLS)]
        totals = [sum(pair[k] for pair in row) + _SYMBOLS for k in (0, 1)]
        ratios += [math.log((r + 1) / totals[0]) - math.log((o + 1) / totals[1]) for r, o in row]
    return ratios


def log_ratio(token: Column, ratios: list[float]) -> Column:
    """How much likelier, as a logarithm, a token is among random strings; null if it is null."""
    table = F.split(F.lit(",".join(f"{x:.6f}" for x in ratios)), ",").cast("array<double>")
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(-1).alias("last"))
    return F.aggregate(_codes(token), start, lambda acc, code: F.struct(
        (acc["sum"] + F.when(acc["last"] < 0, F.lit(0.0)).otherwise(
            F.get(table, acc["last"] * _SYMBOLS + code))).alias("sum"),
        code.alias("last")), lambda acc: acc["sum"])


def _found(text: Column, kind: int, group: int = 0) -> Column:
    """All matches of a rule in a text, or one group of each."""
    matches = F.regexp_extract_all(text, F.lit(_RULES[kind][0]), F.lit(group))
    if KINDS[kind] != "assign":
        return matches
    # Most texts lack both signs, and the search for names is the slowest one.
    return F.when(text.contains("=") | text.contains(":"), matches).otherwise(
        F.array().cast("array<string>"))


def _places(text: Column, found: str, kind: int) -> Column:
    """For each match in the list ``found``: its text, its length and the gap since the last one."""
    pattern, group = _RULES[kind]
    values = _found(text, kind, group) if group else F.col(found)
    matches = F.arrays_zip(F.col(found).alias("match"), values.alias("value"),
                           F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("gap"))
    return F.when(F.size(found) > 0, F.transform(matches, lambda m, n: F.struct(
        F.lit(kind).alias("kind"), n.alias("n"), F.char_length(m["gap"]).alias("gap"),
        F.char_length(m["match"]).alias("length"), m["value"].alias("value"))))


def rule_values(docs: DataFrame, text: str = "text") -> DataFrame:
    """The secret values that the rules find, one row each, in column ``value``."""
    body = F.col(text)
    values = F.concat(*[_found(body, kind, _RULES[kind][1]) for kind in range(3)])
    return docs.select(F.explode(values).alias("value"))


def ordinary_words(docs: DataFrame, text: str = "text", sample: int = 20_000) -> DataFrame:
    """At most ``sample`` different words and identifiers of 12 letters or more, drawn by hash."""
    words = F.regexp_extract_all(F.col(text), F.lit(r"\b[A-Za-z_]{12,}\b"), F.lit(0))
    return (docs.select(F.explode(words).alias("word")).distinct()
            .orderBy(F.xxhash64("word"), "word").limit(sample))


def find_secrets(docs: DataFrame, ratios: list[float], key: str = "doc_id", text: str = "text",
                 threshold: float = 16.0) -> DataFrame:
    """``key`` and ``spans`` of every row: kind, begin and end (exclusive) in code points.

    Spans are in order of their start, then of ``KINDS``. A token is ``random`` if it holds a
    letter, overlaps no span of a rule and has a log-likelihood ratio over ``threshold``.
    """
    names = [f"found_{kind}" for kind in KINDS]
    matches = docs.select(
        F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"),
        F.col(text).alias("body"),
        *[_found(F.col(text), kind).alias(name) for kind, name in enumerate(names)])
    places = F.array_compact(F.array(*[_places(F.col("body"), name, kind)
                                       for kind, name in enumerate(names)]))
    found = matches.select("key", "row", F.flatten(places).alias("found")).select(
        "key", "row", F.inline_outer("found"))
    value = F.col("value")
    wanted = (F.when(F.col("kind") == KINDS.index("assign"), F.char_length(value) >= 6)
              .when(F.col("kind") == KINDS.index("random"), value.rlike("[A-Za-z]")
                    & (log_ratio(value, ratios) > threshold))
              .otherwise(F.col("kind").isNotNull()))
    judged = found.select("key", "row", "kind", "n", "gap", "length", wanted.alias("wanted"))
    so_far = Window.partitionBy("row", "kind").orderBy("n").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    placed = (judged.repartition("row").select("*", end.alias("end"))
              .withColumn("begin", F.col("end") - F.col("length")))
    # A rule's span overlaps a token if it began before the token's end and ended after its start.
    by_rule = F.col("wanted") & (F.col("kind") != KINDS.index("random"))
    order = Window.partitionBy("row").orderBy("begin", "kind")
    before = F.max(F.when(by_rule, F.col("end"))).over(
        order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(by_rule, F.col("begin"))).over(
        order.rowsBetween(1, Window.unboundedFollowing))
    known = F.coalesce(before > F.col("begin"), F.lit(False)) | F.coalesce(
        after < F.col("end"), F.lit(False))
    span = F.when(F.col("wanted") & (by_rule | ~F.col("known")),
                  F.struct("begin", "kind", "end"))
    return (placed.withColumn("known", known).groupBy("row")
            .agg(F.first("key").alias(key), F.sort_array(F.collect_list(span)).alias("spans"))
            .select(key, F.transform("spans", lambda x: F.struct(
                F.element_at(F.array(*[F.lit(k) for k in KINDS]), x["kind"] + 1).alias("kind"),
                x["begin"].alias("begin"), x["end"].alias("end"))).alias("spans")))
