"""The prefix trie of many conversations: which openings they share, and what sharing saves.

1. Each conversation becomes a path, the hashes of its turns in order. Paths are sorted over all
   tasks, so conversations that open alike are neighbours.
2. A task builds the trie of a block of neighbours with union-find. It joins neighbours in
   descending order of the number of turns they share (their longest common prefix), and every
   merge makes the branching node at that depth or adds a child to it.
3. Only nodes on the first and last path of a block can reach into other blocks. They are merged
   by a hash of their prefix, and corrected for what both sides of a block's edge have counted.

Turns that tie in their number are ordered by role, then by a hash. Null roles and texts count as
empty, and other columns are ignored. An empty table gives no nodes. A path takes 16 bytes a turn;
texts are neither sorted nor gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.text import WORD
from martkit.session import store

_HASH = 16
_BLOCK_TURNS = 1 << 18
_TYPES = {"kind": "string", "node": "binary", "depth": "long", "conv_id": "long",
          "parent": "binary", "parent_conv_id": "long", "n_convs": "long", "n_children": "long",
          "n_leaves": "long", "saved_tokens": "long", "place": "struct<task:int,block:int>",
          "first": "array<struct<node:binary,words:long>>", "last": "array<binary>"}
_MEASURES = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    step = F.struct("turn", role.alias("role"), content.alias("content"),
                    F.regexp_count(text, F.lit(WORD)).alias("words"))
    steps = turns.select("conv_id", step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    return (steps.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
            .select("conv_id", F.unhex(F.array_join("steps.content", "")).alias("path"),
                    F.col("steps.words").alias("words")))


def _shared(a: bytes, b: bytes) -> int:
    """Number of turns that two paths share at their start."""
    low, high = 0, min(len(a), len(b)) // _HASH
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * _HASH:middle * _HASH] == b[low * _HASH:middle * _HASH]:
            low = middle
        else:
            high = middle - 1
    return low


class _Component:
    """Neighbouring conversations that share their first ``depth`` turns."""
    __slots__ = ("begin", "children", "conv", "depth", "end", "leaves", "members", "saved", "waiting")

    def __init__(self, row: int, conv: int, depth: int):
        self.begin, self.end, self.conv, self.depth = row, row + 1, conv, depth
        self.members, self.children, self.leaves, self.saved = 1, 0, 0, 0
        self.waiting: list[dict] = []  # child nodes that need this node's smallest member


def _block_nodes(convs: list[int], paths: list[bytes], words: list[list[int]]) -> Iterator[dict]:
    """Nodes of the trie of sorted paths, where each path ends, and what is at the block's edges."""
    shared = [-1] + [_shared(a, b) for a, b in zip(paths, paths[1:])]
    # For each path the hash of every prefix that its neighbour before lacks, and words so far.
    new_nodes, totals, prefix = [], [], []
    for conv, path, own, counts in zip(convs, paths, shared, words, strict=True):
        del prefix[own + 1:]
        for depth in range(own + 1, len(path) // _HASH + 1):
            prefix.append(hashlib.md5(prefix[-1] + path[(depth - 1) * _HASH:depth * _HASH]).digest()
                          if depth else b"")
        new_nodes.append(prefix[own + 1:])
        yield {"kind": "end", "conv_id": conv, "node": prefix[-1]}
        sums = [0]
        for count in counts:
            sums.append(sums[-1] + count)
        totals.append(sums)
        if len(totals) == 1:
            first = [{"node": n, "words": w} for n, w in zip(prefix, sums, strict=True)]
    yield {"kind": "edge", "first": first, "last": prefix}

    parts = [_Component(i, conv, len(path) // _HASH)
             for i, (conv, path) in enumerate(zip(convs, paths, strict=True))]
    leader = list(range(len(parts)))

    def find(i: int) -> int:
        while leader[i] != i:
            leader[i] = leader[leader[i]]
            i = leader[i]
        return i

    def lift(part: _Component, depth: int) -> Iterator[dict]:
        """Emit the nodes of a component below ``depth``; it becomes a child of the node there."""
        if part.depth == depth:
            return
        row, is_open = part.begin, part.begin == 0 or part.end == len(parts)
        leaves = max(part.leaves, 1)
        top = None
        for d in range(part.depth, depth, -1):
            at = d - shared[row] - 1
            part.saved += (part.members - 1) * (totals[row][d] - totals[row][d - 1] if d else 0)
            node = {"kind": "open" if is_open else "closed", "node": new_nodes[row][at], "depth": d,
                    "conv_id": part.conv, "n_convs": part.members, "n_leaves": leaves,
                    "n_children": part.children if d == part.depth else 1,
                    "saved_tokens": part.saved}
            below, top = ([top] if top else part.waiting), node
            for child in below:
                if is_open:
                    child["parent"] = node["node"]
                    child["kind"] = "open" if child["kind"] == "open" else "child"
                else:
                    child["parent_conv_id"] = part.conv
                yield child
        part.depth, part.children, part.leaves, part.waiting = depth, 1, leaves, [top]

    for i in sorted(range(1, len(parts)), key=lambda i: (-shared[i], i)):
        a, b = find(i - 1), find(i)
        left, right = parts[a], parts[b]
        yield from lift(left, shared[i])
        yield from lift(right, shared[i])
        if len(left.waiting) < len(right.waiting):
            left.waiting, right.waiting = right.waiting, left.waiting
        left.waiting += right.waiting
        left.end, left.conv = right.end, min(left.conv, right.conv)
        left.members += right.members
        left.children += right.children
        left.leaves += right.leaves
        left.saved += right.saved
        leader[b] = a
    whole = parts[find(0)]
    yield from lift(whole, -1)
    yield from whole.waiting  # the root


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64(),
             _TYPES["place"]: pa.struct({"task": pa.int32(), "block": pa.int32()}),
             _TYPES["first"]: pa.list_(pa.struct({"node": pa.binary(), "words": pa.int64()})),
             _TYPES["last"]: pa.list_(pa.binary())}
    schema = pa.schema([(name, kinds[kind]) for name, kind in _TYPES.items()])
    task, block, turns, rows = TaskContext.get().partitionId(), 0, 0, []

    def nodes() -> Iterator[pa.RecordBatch]:
        found = []
        for node in _block_nodes(*map(list, zip(*rows, strict=True))):
            found.append(node | {"place": {"task": task, "block": block}})
            if len(found) == 10_000:
                yield pa.RecordBatch.from_pylist(found, schema)
                found = []
        yield pa.RecordBatch.from_pylist(found, schema)

    for batch in batches:
        for row in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "path", "words")],
                       strict=True):
            if turns > _BLOCK_TURNS:
                yield from nodes()
                block, turns, rows = block + 1, 0, []
            rows.append(row)
            turns += 1 + len(row[2])
    if rows:
        yield from nodes()


def _counted_twice(edges: DataFrame) -> DataFrame:
    """Corrections for the nodes that reach over the edge between two blocks.

    There is one row for each block, and the window sees only those.
    """
    pairs = (edges.select("place", "first", "last", F.lag("last").over(Window.orderBy("place"))
                          .alias("before")).where("before is not null")
             .withColumn("both", F.size(F.array_intersect("first.node", "before"))))
    deepest = F.get("first", F.col("both") - 1)["words"]
    above = F.when(F.col("pos") > 0, F.get("first", F.col("pos") - 1)["words"]).otherwise(F.lit(0))
    nodes = pairs.select("*", F.posexplode(F.slice("first", F.lit(1), F.col("both"))))
    return nodes.select(
        F.col("col.node").alias("node"), F.lit(0).alias("n_convs"),
        (-(F.col("pos") < F.col("both") - 1).cast("int")).alias("n_children"),
        (-(F.col("both") == F.size("before")).cast("int")).alias("n_leaves"),
        (deepest - above).alias("saved_tokens"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None
               ) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name
    conversations without turns. A node is a distinct sequence of first turns (``depth`` of them,
    0 for the root): ``conv_id`` and ``parent_conv_id`` are the smallest members of it and of its
    parent, ``n_convs``, ``n_children`` and ``n_leaves`` count members, children and childless
    nodes below, and ``saved_tokens`` counts the words that need not be read again if every
    node from here on is read once.
    """
    paths = _paths(turns, conversations)
    built = store(paths.repartitionByRange("path", "conv_id")
                  .sortWithinPartitions("path", "conv_id")
                  .mapInArrow(_build, ", ".join(f"{n} {t}" for n, t in _TYPES.items())), "trie")
    columns = ["node", "depth", "conv_id", "parent_conv_id", *_MEASURES]
    parts = built.where("kind = 'open'").select("node", "depth", "conv_id", "parent", *_MEASURES)
    merged = (parts.unionByName(_counted_twice(built.where("kind = 'edge'")), allowMissingColumns=True)
              .groupBy("node").agg(F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                                   F.max("parent").alias("parent"),
                                   *[F.sum(c).cast("long").alias(c) for c in _MEASURES]))
    below = merged.unionByName(built.where("kind = 'child'").select(*merged.columns))
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = built.where("kind = 'closed'").select(*columns).unionByName(
        below.join(parents, "parent", "left").select(*columns))
    return nodes, built.where("kind = 'end'").select("conv_id", "node")
