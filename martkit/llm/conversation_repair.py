"""Repair of chat conversations: an optional system turn, then user and assistant by turns.

1. :func:`find_faults` reads each conversation in order and writes its signature, one letter a
   turn for its role and worst fault.
2. :func:`plan_repairs` sorts the signatures by their ends, so that those with a common suffix
   lie together. Each different suffix is one node of an automaton that all conversations share:
   its cheapest repair from every state of the grammar is computed once, when the suffix first
   appears, and is extended by one turn at a time. Where a suffix reaches over the edge of a task,
   each of the two tasks computes it.
3. :func:`apply_repairs` carries the edits out.

Turns that tie in their number are ordered by role, then text. Null roles and texts count as
empty, an empty table gives empty results, and columns other than the four named are ignored.
A task holds 16 bytes and a letter for each turn of one conversation at a time, never its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WHITE = " \t\n\x0b\x0c\r"
_LEGAL = ("su", "ua", "au")

# States of the grammar, named by the turn before, and what each kept role leads to.
START, AFTER_SYSTEM, AFTER_ASSISTANT, AFTER_USER = range(4)
_KEPT = {(START, "s"): AFTER_SYSTEM, (START, "u"): AFTER_USER, (AFTER_SYSTEM, "u"): AFTER_USER,
         (AFTER_ASSISTANT, "u"): AFTER_USER, (AFTER_USER, "a"): AFTER_ASSISTANT}
# An inserted or renamed turn is the user's or the assistant's, whichever is due.
_DUE = (AFTER_USER, AFTER_USER, AFTER_USER, AFTER_ASSISTANT)
_ROLE = {AFTER_USER: "user", AFTER_ASSISTANT: "assistant"}
_NEVER = 1 << 60


@dataclass(frozen=True)
class Costs:
    """What edits cost. Blank turns and repeated ones are always deleted."""
    rename: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1  # for a truncated turn that stays


def _ordered(turns: DataFrame, *extra: Column) -> DataFrame:
    clean = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    rows = turns.select("conv_id", "turn", clean("role"), clean("text"))
    return rows.select("*", *extra)


def find_faults(turns: DataFrame) -> DataFrame:
    """One row a conversation: its signature and how many turns have each fault.

    Only the first fault of a turn counts: ``blank`` (no text), ``duplicate`` (role and text seen
    before) or ``truncated`` (no ``.``, ``!`` or ``?`` at the end). ``illegal`` counts neighbours
    whose roles don't follow one another, ``gaps`` the numbers missing between first and last turn.
    The signature has ``x`` for a turn that must go and otherwise its role's first letter (``o``
    if none of ``s``, ``u``, ``a``), as a capital if it is truncated.
    """
    last = F.right(F.rtrim("text", F.lit(_WHITE)), F.lit(1))
    content = F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"))
    rows = _ordered(turns, F.left("role", F.lit(1)).alias("initial"), last.alias("last"),
                    F.unhex(content).alias("content"))
    counts = ("blank", "duplicate", "truncated", "illegal", "gaps")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        current = None

        def close() -> None:
            gaps = newest - oldest + 1 - numbers if numbers else 0
            done.append((current[0], "".join(letters), *faults, illegal, gaps))

        def table() -> pa.RecordBatch:
            columns = list(zip(*done, strict=True)) or [()] * 7
            done.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()),
                 *[pa.array(c, pa.int64()) for c in columns[2:]]], ["conv_id", "signature", *counts])

        for batch in batches:
            for conv, turn, initial, last, content in zip(
                    *[column.to_pylist() for column in batch.columns], strict=True):
                if current is None or conv != current[0]:
                    if current:
                        close()
                    current, letters, seen, faults = (conv,), [], set(), [0, 0, 0]
                    illegal, numbers, oldest, newest, before = 0, 0, turn, turn, None
                if turn is not None and (turn != newest or not numbers):
                    oldest = turn if not numbers else oldest
                    numbers, newest = numbers + 1, turn
                if before is not None and before + initial not in _LEGAL:
                    illegal += 1
                before = initial
                letter = initial if initial and initial in "sua" else "o"
                if not last:
                    faults[0], letter = faults[0] + 1, "x"
                elif content in seen:
                    faults[1], letter = faults[1] + 1, "x"
                elif last not in ".!?":
                    faults[2], letter = faults[2] + 1, letter.upper()
                seen.add(content)
                letters.append(letter)
            yield table()
        if current:
            close()
            yield table()

    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "turn", "initial", "last", "content")
            .mapInArrow(read, "conv_id long, signature string, "
                              + ", ".join(f"{c} long" for c in counts)))


def _with_inserts(costs: list[int], choices: list[dict[str, int]], insert: int
                  ) -> tuple[tuple[int, str], ...]:
    """Cheapest cost and first edit from every state; the first letter settles ties."""
    for _ in range(3):  # no cheapest repair inserts more turns than that in one place
        costs = [min(cost, insert + costs[_DUE[state]]) for state, cost in enumerate(costs)]
    for state, options in enumerate(choices):
        options["I"] = insert + costs[_DUE[state]]
    return tuple((cost, min(edit for edit, price in options.items() if price == cost))
                 for cost, options in zip(costs, choices, strict=True))


def _last_node(costs: Costs) -> tuple[tuple[int, str], ...]:
    ends = [0, _NEVER, 0, _NEVER]  # a conversation may be empty or end with the assistant
    return _with_inserts(ends, [{"": cost} for cost in ends], costs.insert)


def _node_before(letter: str, after: tuple[tuple[int, str], ...], costs: Costs
                 ) -> tuple[tuple[int, str], ...]:
    """The node that puts one turn in front of another node's suffix."""
    choices = []
    for state in range(4):
        options = {"D": costs.delete + after[state][0]}
        if letter != "x":
            stays = costs.truncated * letter.isupper()
            options["R"] = costs.rename + stays + after[_DUE[state]][0]
            if (state, letter.lower()) in _KEPT:
                options["K"] = stays + after[_KEPT[state, letter.lower()]][0]
        choices.append(options)
    return _with_inserts([min(options.values()) for options in choices], choices, costs.insert)


def plan_repairs(faults: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """``conv_id``, ``cost`` and ``audit`` of the cheapest repair of every signature.

    The audit has a letter for each edit in order: Keep, Rename, Delete and Insert. Of equally
    cheap repairs the one whose audit sorts first is taken.
    """
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffix, nodes, answer = "", [_last_node(costs)], None
        for batch in batches:
            found = []
            for signature in batch.column("reversed").to_pylist():
                if answer is None or signature != suffix:
                    shared = next((i for i, (a, b) in enumerate(zip(suffix, signature)) if a != b),
                                  min(len(suffix), len(signature)))
                    del nodes[shared + 1:]
                    for letter in signature[shared:]:
                        nodes.append(_node_before(letter, nodes[-1], costs))
                    suffix, answer = signature, (nodes[-1][START][0], _audit(signature, nodes))
                found.append(answer)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array([cost for cost, _ in found], pa.int64()),
                 pa.array([audit for _, audit in found], pa.string())],
                ["conv_id", "cost", "audit"])

    ends = faults.select("conv_id", F.reverse("signature").alias("reversed"))
    return (ends.repartitionByRange("reversed", "conv_id")
            .sortWithinPartitions("reversed", "conv_id")
            .mapInArrow(solve, "conv_id long, cost long, audit string"))


def _audit(reversed_signature: str, nodes: list[tuple[tuple[int, str], ...]]) -> str:
    """Follow the best edits from the whole signature to its end."""
    edits, state, left = [], START, len(reversed_signature)
    while edit := nodes[left][state][1]:
        edits.append(edit)
        if edit == "K":
            state = _KEPT[state, reversed_signature[left - 1].lower()]
        elif edit != "D":
            state = _DUE[state]
        left -= edit != "I"
    return "".join(edits)


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``position`` from 0, ``role``, ``text``, ``edit``.

    Inserted turns have an empty text. ``plans`` must come from the same turns.
    """
    rows = _ordered(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn",
                                  "role", "text")
    audits = plans.select("conv_id", "audit", F.lit(None).cast("long").alias("turn"),
                          F.lit("").alias("role"), F.lit("").alias("text"))

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, state, position, out = None, "", 0, START, 0, []

        def put(role: str, text: str, letter: str) -> None:
            nonlocal position
            out.append((conv, position, role, text, letter))
            position += 1

        def insert() -> None:
            nonlocal at, state
            while audit[at:at + 1] == "I":
                at, state = at + 1, _DUE[state]
                put(_ROLE[state], "", "I")

        def table() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True)) or [()] * 5
            out.clear()
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["conv_id", "position", "role", "text", "edit"])

        for batch in batches:
            for key, plan, role, text in zip(*[batch.column(c).to_pylist() for c in
                                               ("conv_id", "audit", "role", "text")], strict=True):
                if plan is not None:
                    insert()
                    conv, audit, at, state, position = key, plan, 0, START, 0
                    continue
                insert()
                letter, at = audit[at], at + 1
                if letter == "K":
                    state = _KEPT[state, role[0]]
                    put(role, text, "K")
                elif letter == "R":
                    state = _DUE[state]
                    put(_ROLE[state], text, "R")
            yield table()
        insert()
        yield table()

    return (rows.unionByName(audits).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").asc_nulls_last(), "turn", "role", "text")
            .mapInArrow(edit, "conv_id long, position long, role string, text string, edit string"))
