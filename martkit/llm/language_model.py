"""Text scores from a byte-level language model: prediction by partial matching.

The model counts which byte follows each context of up to ``order`` bytes. A byte seen after the
longest context gets its share there. For one not seen, the model pays the escape probability and
looks at the next shorter context, where the bytes already ruled out no longer take a share.
Counts come from all training texts, and every context counts. A trie of moderate size is sent to
all tasks. A larger one stays a table: tasks hold the answers for its most frequent grams, and the
other grams of the texts are joined with theirs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.text import LOWER, pieces, small_batches, utf8
from martkit.session import release, store

_END = 255  # never occurs in UTF-8
_SHORT = 3  # contexts of fewer bytes are few in any corpus, so that every task can hold them
_CHUNK = 1 << 20  # grams whose part of a large trie is built at once


def _grams(column: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of each text and its end, each with the ``order`` bytes before it, as integers.

    Also returns the offsets of the texts. Before its first byte a text has end marks.
    """
    data, offsets = utf8(column)
    rows = len(offsets) - 1
    length = np.diff(offsets)
    begin = offsets[:-1] + np.arange(rows) * (order + 1)
    padded = np.full(len(data) + rows * (order + 1), _END, np.uint8)
    padded[np.arange(len(data)) + np.repeat(begin - offsets[:-1] + order, length)] = LOWER[data]
    grams = np.zeros(len(padded) - order, np.uint64)
    for i in range(order + 1):
        grams = (grams << np.uint64(8)) | padded[i:i + len(grams)]
    starts = begin - begin[0] if rows else begin
    inside = np.ones(len(grams), bool)
    for i in range(order):  # windows that begin in one text and end in the next one's padding
        cut = starts[1:] - 1 - i
        inside[cut] = False
    return grams[inside], offsets + np.arange(rows + 1)


@dataclass
class Trie:
    """Counts by context length: ``keys[d]`` are d context bytes and one symbol, sorted."""
    order: int
    keys: list[np.ndarray]
    counts: list[np.ndarray]
    contexts: list[np.ndarray] = field(init=False)
    total: list[np.ndarray] = field(init=False)
    kinds: list[np.ndarray] = field(init=False)
    excluded: list[np.ndarray] = field(init=False)

    def __post_init__(self) -> None:
        self.contexts, self.total, self.kinds, self.excluded = [], [], [], []
        for d, (keys, counts) in enumerate(zip(self.keys, self.counts, strict=True)):
            contexts, first = np.unique(keys >> np.uint64(8), return_index=True)
            self.contexts.append(contexts)
            self.kinds.append(np.diff(np.append(first, len(keys))))
            self.total.append(np.add.reduceat(counts, first) if len(keys) else counts)
            shorter = np.zeros(len(keys))
            if d and len(keys):
                at, found = _find(self.keys[d - 1], keys & np.uint64((1 << 8 * d) - 1))
                shorter = np.where(found, self.counts[d - 1][at], 0)
            # What the symbols of this context weigh in the next shorter one.
            self.excluded.append(np.add.reduceat(shorter, first) if len(keys) else shorter)

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each gram after those before it."""
        result = np.zeros(len(grams))
        left = np.arange(len(grams))
        gone = np.zeros(len(grams))   # weight and number of the symbols ruled out so far
        kinds = np.zeros(len(grams))
        for d in range(self.order, -1, -1):
            key = grams[left] & np.uint64((1 << 8 * (d + 1)) - 1)
            node, seen = _find(self.contexts[d], key >> np.uint64(8))
            if not seen.any():
                continue
            at, found = _find(self.keys[d], key)
            new = self.kinds[d][node] - kinds[left]
            whole = self.total[d][node] - gone[left] + new
            usable = seen & (new > 0)
            hit = usable & found
            result[left[hit]] += np.log10(self.counts[d][at[hit]] / whole[hit])
            miss = usable & ~found
            result[left[miss]] += np.log10(new[miss] / whole[miss])
            passed = seen & ~hit
            gone[left[passed]] = self.excluded[d][node[passed]]
            kinds[left[passed]] = self.kinds[d][node[passed]]
            # A context without a record rules nothing out.
            left = left[~hit]
            if not len(left):
                return result
        result[left] -= np.log10(np.maximum(256 - kinds[left], 1))
        return result


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


@dataclass
class Scorer:
    """A trie with the answers for its longest grams in a table addressed by hash."""
    trie: Trie

    def __post_init__(self) -> None:
        keys = self.trie.keys[self.trie.order]
        self.bits = max(int(2 * len(keys)).bit_length(), 8)
        self.slots = np.full(1 << self.bits, np.iinfo(np.uint64).max, np.uint64)
        self.values = np.zeros(1 << self.bits, np.float32)
        at = self._slot(keys)
        self.slots[at] = keys
        self.values[at] = self.trie.log10(keys)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)

    def texts(self, column: pa.Array) -> np.ndarray:
        """log10 probability of each text, its end included."""
        grams, offsets = _grams(column, self.trie.order)
        if not len(column):
            return np.zeros(0)
        at = self._slot(grams)
        scores = self.values[at].astype(np.float64)
        other = np.flatnonzero(self.slots[at] != grams)
        kinds, which = np.unique(grams[other], return_inverse=True)
        scores[other] = self.trie.log10(kinds)[which]
        return np.add.reduceat(scores, offsets[:-1])


@dataclass
class StoredModel:
    """A trie too large for one task: all its longest ``grams`` with their counts ``n``.

    ``keys`` and ``counts`` hold the contexts below ``_SHORT`` bytes; ``common`` and ``answers``
    the most frequent grams and their log10 probabilities.
    """
    order: int
    grams: DataFrame
    keys: list[np.ndarray]
    counts: list[np.ndarray]
    common: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    answers: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def log10(self, asked: DataFrame) -> DataFrame:
        """``gram`` and its log10 probability ``value`` for every distinct ``gram``.

        All longer contexts that end in the same ``_SHORT`` bytes meet in one task, which builds
        their whole part of the trie.
        """
        order = self.order
        shared = asked.sparkSession.sparkContext.broadcast((self.keys, self.counts))

        def solved(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            gram, n = (np.concatenate([b.column(c).to_numpy() for b in held]) for c in ("gram", "n"))
            gram = gram.astype(np.uint64)
            keys, counts = (list(x) for x in shared.value)
            for d in range(len(keys), order + 1):
                own, which = np.unique(gram[n > 0] & np.uint64((1 << 8 * (d + 1)) - 1),
                                       return_inverse=True)
                keys.append(own)
                counts.append(np.bincount(which, n[n > 0], len(own)).astype(np.float64))
            wanted = gram[n == 0]
            return pa.record_batch([pa.array(wanted.view(np.int64)),
                                    pa.array(Trie(order, keys, counts).log10(wanted))],
                                   ["gram", "value"])

        def valued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: list[pa.RecordBatch] = []
            for batch in batches:
                if not batch.num_rows:
                    continue
                ends = batch.column("ending").to_numpy()
                cut = int(np.searchsorted(ends, ends[-1]))
                if cut and sum(b.num_rows for b in held) + cut >= _CHUNK:
                    yield solved([*held, batch.slice(0, cut)])
                    held, batch = [], batch.slice(cut)
                held.append(batch)
            if held:
                yield solved(held)

        rows = self.grams.select("gram", "n").union(
            asked.select("gram").distinct().withColumn("n", F.lit(0).cast("long")))
        ending = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * _SHORT) - 1))
        return (rows.withColumn("ending", ending).repartition("ending").sortWithinPartitions("ending")
                .mapInArrow(valued, "gram long, value double"))


def _by_length(nodes: pa.Table, longest: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    d, gram, n = (nodes[c].to_numpy() for c in ("d", "gram", "n"))
    keys, counts = [], []
    for depth in range(longest + 1):
        own = np.argsort(gram[d == depth])
        keys.append(gram[d == depth][own].astype(np.uint64))
        counts.append(n[d == depth][own].astype(np.float64))
    return keys, counts


def _stored(grams: DataFrame, nodes: DataFrame, order: int, most: int) -> StoredModel:
    """The model as a table, with answers at hand for up to ``most`` of the frequent grams."""
    longest = min(_SHORT - 1, order)
    model = StoredModel(order, grams, *_by_length(nodes.where(F.col("d") <= longest).toArrow(), longest))
    spread = sorted(grams.groupBy(F.least("n", F.lit(10_000)).alias("n")).count().collect(),
                    reverse=True)
    kept, least = 0, 1
    for n, count in spread:
        kept += count
        if kept > most:
            least = n + 1
            break
    frequent = grams.where(F.least("n", F.lit(10_000)) >= least)
    found = model.log10(frequent).toArrow()
    common = found["gram"].to_numpy().astype(np.uint64)
    by_gram = np.argsort(common)
    model.common, model.answers = common[by_gram], found["value"].to_numpy()[by_gram]
    return model


def fit(texts: DataFrame, order: int = 5, max_nodes: int = 4_000_000) -> Scorer | StoredModel:
    """Count contexts over every whole ``text``; A-Z is read as lower case, null as empty.

    A trie of more than ``max_nodes`` nodes stays a stored table. Scores do not depend on that.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            keys = np.concatenate([k for k, _ in held])
            order_ = np.argsort(keys, kind="stable")
            keys, n = keys[order_], np.concatenate([n for _, n in held])[order_]
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            return keys[first], np.add.reduceat(n, first)

        def flushed() -> pa.RecordBatch:
            keys, n = merged()
            held.clear()
            return pa.record_batch([pa.array(keys.view(np.int64)), pa.array(n)], ["gram", "n"])

        for batch in pieces(batches, "text", 1 << 20):
            held.append(np.unique(_grams(batch.column("text"), order)[0], return_counts=True))
            if len(held) >= 32:
                held[:] = [merged()]
                if len(held[0][0]) > 4_000_000:
                    yield flushed()
        if held:
            yield flushed()

    small_batches(texts.sparkSession)
    longest = store(texts.select("text").mapInArrow(counted, "gram long, n long")
                    .groupBy("gram").agg(F.sum("n").alias("n")), "grams")
    every = longest.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("d"),
                 F.col("gram").bitwiseAND(F.lit((1 << 8 * (d + 1)) - 1)).alias("gram"))
        for d in range(order + 1)])).alias("key"), "n")
    nodes = store(every.groupBy("key.d", "key.gram").agg(F.sum("n").alias("n")), "trie")
    if nodes.count() > max_nodes:
        model = _stored(longest, nodes, order, max_nodes)
        release(nodes)
        return model
    table = nodes.toArrow()
    release(longest, nodes)
    return Scorer(Trie(order, *_by_length(table, order)))


def _score_stored(docs: DataFrame, model: StoredModel, name: str) -> DataFrame:
    order = model.order
    shared = docs.sparkSession.sparkContext.broadcast((model.common, model.answers))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, answers = shared.value
        for batch in pieces(batches, "text", 1 << 20):
            grams, offsets = _grams(batch.column("text"), order)
            at, known = _find(common, grams)
            value = np.zeros(len(grams))
            value[known] = answers[at[known]]
            ends = np.append(0, np.cumsum(~known))[offsets].astype(np.int32)
            others = pa.ListArray.from_arrays(pa.array(ends), pa.array(grams[~known].view(np.int64)))
            batch = batch.drop_columns(["text"])
            yield pa.record_batch([*batch.columns, pa.array(np.add.reduceat(value, offsets[:-1])), others],
                                  [*batch.schema.names, name, "_others"])

    docs = docs.withColumn("_row", F.monotonically_increasing_id())
    schema = docs.drop("text").withColumns({
        name: F.lit(0.0), "_others": F.lit(None).cast("array<long>")}).schema
    rows = store(docs.mapInArrow(looked_up, schema), "gram-rows")
    others = rows.select("_row", F.explode("_others").alias("gram"))
    rest = (others.join(model.log10(others), "gram").groupBy("_row")
            .agg(F.sum("value").alias("_rest")))
    return (rows.join(rest, "_row", "left")
            .withColumn(name, F.col(name) + F.coalesce("_rest", F.lit(0.0)))
            .drop("_row", "_others", "_rest"))


def score(docs: DataFrame, scorer: Scorer | StoredModel, name: str = "log10_probability") -> DataFrame:
    """Replace ``text`` by the log10 probability of the whole text and its end.

    Null texts count as empty, so only their end is scored. A column called ``name`` is replaced.
    """
    docs = docs.drop(name)
    if isinstance(scorer, StoredModel):
        return _score_stored(docs, scorer, name)
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 20):
            scores = pa.array(shared.value.texts(batch.column("text")))
            batch = batch.drop_columns(["text"])
            yield pa.record_batch([*batch.columns, scores], [*batch.schema.names, name])

    schema = docs.drop("text").withColumn(name, F.lit(0.0)).schema
    return docs.mapInArrow(scored, schema)
