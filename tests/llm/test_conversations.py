"""Conversation repair and the prefix trie against brute force, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from functools import lru_cache

import pytest

from martkit.llm import conversation_repair, prefix_trie
from martkit.llm.digests import ordered_sha256

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
# ``kind`` and ``audit`` are columns of the caller that bear names used inside.
SCHEMA = "conv_id long, turn long, role string, text string, kind string, audit string"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}


@pytest.fixture(autouse=True)
def many_tasks(spark):
    """Keep small tables spread over tasks, so that edges between them matter."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up conversations that share openings, with repeats, nulls, ties and a long one."""
    rng = random.Random(7)
    texts = ["Hello there.", "What now?", "no end", "", " \n", "Fine!", None, "Done. \t"]
    found = []
    for conv in range(120):
        length = 400 if conv == 50 else rng.choice([1, 1, 2, 3, 4, 6])
        for turn in range(length):
            role = rng.choice(["user", "assistant"] * 3 + ["system", "tool", None, ""])
            at = None if rng.random() < 0.05 else turn * rng.choice([1, 1, 1, 2])
            found.append((conv, at, role, rng.choice(texts[:3] if conv % 3 else texts), "x", "K"))
    return found


def in_order(rows) -> dict[int, list[tuple]]:
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [(t[1] if t[0] else None, *t[2:]) for t in sorted(found)]
            for conv, found in turns.items()}


def faults_of(turns: list[tuple]) -> list[str]:
    faults, seen = [], set()
    for _, role, text in turns:
        if not WORDS.search(text):
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append("" if text.rstrip()[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def cheapest_repair(turns: list[tuple]) -> tuple[int, str, list[tuple]]:
    """Try every edit at every turn; whole audits are compared, not just first letters."""
    faults = faults_of(turns)

    @lru_cache(None)
    def best(i: int, state: str, inserted: int):
        options = [(0, "", ())] if i == len(turns) and state in ("", "a") else []

        def add(cost, letter, after, kept=()):
            if after:
                options.append((after[0] + cost, letter + after[1], kept + after[2]))

        for role in ("user", "assistant"):
            if (state, role[0]) in NEXT and inserted < 3:
                add(2, "I", best(i, NEXT[state, role[0]], inserted + 1), ((role, ""),))
        if i < len(turns):
            _, role, text = turns[i]
            add(3, "D", best(i + 1, state, 0))
            if faults[i] in ("", "truncated"):
                extra = faults[i] == "truncated"
                if (state, role[:1]) in NEXT:
                    add(extra, "K", best(i + 1, NEXT[state, role[:1]], 0), ((role, text),))
                for new in ("user", "assistant"):
                    if (state, new[0]) in NEXT:
                        add(2 + extra, "R", best(i + 1, NEXT[state, new[0]], 0), ((new, text),))
        return min(options, key=lambda o: o[:2]) if options else None

    return best(0, "", 0)


def test_repairs_match_brute_force(spark, rows):
    short = [row for row in rows if row[0] != 50]
    turns = spark.createDataFrame(short, SCHEMA)
    faults = conversation_repair.find_faults(turns)
    plans = conversation_repair.plan_repairs(faults)
    counts = {r["conv_id"]: r for r in faults.collect()}
    costs = {r["conv_id"]: (r["cost"], r["audit"]) for r in plans.collect()}
    repaired = defaultdict(list)
    for r in conversation_repair.apply_repairs(turns, plans).orderBy("conv_id", "position").collect():
        repaired[r["conv_id"]].append((r["role"], r["text"]))
    expected = in_order(short)
    assert set(counts) == set(costs) == set(expected)
    for conv, found in expected.items():
        names, numbers = faults_of(found), [t for t, *_ in found if t is not None]
        row, pairs = counts[conv], zip(found, found[1:])
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [
            names.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert row["illegal"] == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairs)
        cost, audit, kept = cheapest_repair(found)
        assert (costs[conv], repaired[conv]) == ((cost, audit), list(kept))


def test_a_long_conversation_follows_the_grammar(spark, rows):
    turns = spark.createDataFrame([row for row in rows if row[0] == 50], SCHEMA)
    plans = conversation_repair.plan_repairs(conversation_repair.find_faults(turns))
    repaired = conversation_repair.apply_repairs(turns, plans).orderBy("position").collect()
    assert re.fullmatch("(s?(ua)+)?", "".join(r["role"][0] for r in repaired))
    assert plans.first()["audit"].replace("D", "") == "".join(r["edit"] for r in repaired)


def brute_nodes(conversations: dict[int, list[tuple]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        path = tuple(turn[1:] for turn in turns)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
            if depth:
                children[path[:depth - 1]].add(path[:depth])
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = children[path]
        leaves[path] = sum(leaves[c] for c in below) or 1
        saved[path] = sum(saved[c] for c in below) + (
            (len(members[path]) - 1) * len(WORDS.findall(path[-1][1])) if path else 0)
    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]),
             leaves[p], saved[p]) for p, m in members.items()}


def test_trie_matches_brute_force(spark, rows):
    """Ties in one turn are left out: their order is by hash."""
    found, seen = [], set()
    for conv, turn, *rest in rows:
        if (conv, turn) not in seen:
            seen.add((conv, turn))
            found.append((conv, turn, *rest))
    # 60 copies of one conversation, and extensions of it, reach over several tasks.
    found += [(conv, turn, "user", f"copy {turn}", "x", "K")
              for conv in range(200, 280) for turn in range(3 if conv < 260 else 5)]
    turns = spark.createDataFrame(found, SCHEMA)
    silent = spark.createDataFrame([(7,), (1000,)], "conv_id long")
    nodes, ends = prefix_trie.build_trie(turns, silent)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
               "saved_tokens"]
    got = [tuple(r) for r in nodes.select(*columns).collect()]
    expected = brute_nodes(in_order(found) | {1000: []})
    assert len(got) == len(expected) and set(got) == expected
    depth = {r["node"]: r["depth"] for r in nodes.collect()}
    assert {r["conv_id"]: depth[r["node"]] for r in ends.collect()} == {
        conv: len(turns) for conv, turns in (in_order(found) | {1000: []}).items()}


def test_empty_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    faults = conversation_repair.find_faults(empty)
    plans = conversation_repair.plan_repairs(faults)
    assert conversation_repair.apply_repairs(empty, plans).count() == 0
    nodes, ends = prefix_trie.build_trie(empty)
    assert nodes.count() == ends.count() == 0


def test_ordered_digests(spark):
    """One group holds most rows, one is very long, one is null; texts may be null or empty."""
    rng = random.Random(1)
    rows = [(rng.choice([1, 1, 1, 1, 2, 3, None]), i, rng.choice(["a", "", None, "bc"]))
            for i in range(3000)] + [(9, i, "long" * 100_000) for i in range(8)]
    groups = defaultdict(list)
    for key, _, text in rows:
        groups[key].append(text or "")
    rng.shuffle(rows)
    found = ordered_sha256(spark.createDataFrame(rows, "k long, i long, t string"), "k", ["i"], "t")
    got = found.collect()
    assert len(got) == len(groups)
    assert {r["k"]: r["sha256"] for r in got} == {
        k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in groups.items()}
