"""Removal of long passages that occur more than once in a corpus.

1. Every window of ``length`` bytes contains a sampled anchor, the start with the smallest hash,
   and equal windows contain anchors with equal hashes. Only anchors whose hash recurs matter.
2. The bytes around such an anchor form a segment that holds every window with it. Equal
   segments are counted, not kept apart: two of them repeat each other in full.
3. Segments that share an anchor hash but differ go to the same task. It drops those that agree with
   no other one on a whole side of the anchor, builds a run-length index over the rest and marks the
   windows whose matching statistic reaches ``length``.
4. Where very many different segments share one anchor hash, no task could index them together.
   Their windows are counted by hash instead, which finds the same repeats.
5. The marked ranges of each text are merged and cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.run_index import RunIndex
from martkit.llm.text import pieces, span_hashes, utf8
from martkit.session import release, store

_GRAM = 32
_BLOCK = 1 << 20


def _dense_gap(window: int) -> int:
    """Distance up to which equal hashes are thinned; every window keeps one of them."""
    return max(window // 4, 1)


def _anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash in every run of ``window`` starts.

    Where one hash recurs at short distance, as in periodic text, a few of its positions serve
    all windows.
    """
    chosen = []
    for begin in range(0, len(hashes) - window + 1, 1 << 22):
        part = hashes[begin:begin + (1 << 22) + window - 1]
        low = (part & ~np.uint64((1 << 23) - 1)) | np.arange(len(part), dtype=np.uint64)
        width = 1
        while 2 * width <= window:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        if window > width:
            low = np.minimum(low[:width - window], low[window - width:])
        low = low[np.append(True, low[1:] != low[:-1])]
        chosen.append((low & np.uint64((1 << 23) - 1)).astype(np.int64) + begin)
    at = np.unique(np.concatenate(chosen))
    same = hashes[at[1:]] == hashes[at[:-1]]
    dense_gap = _dense_gap(window)
    near = same & (np.diff(at) <= dense_gap)
    cell = at // dense_gap
    dense = np.zeros(len(at), bool)
    dense[1:-1] = near[:-1] & near[1:] & (cell[1:-1] == cell[:-2])
    return at[~dense]


def _find_anchors(docs: DataFrame, length: int) -> DataFrame:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            data, offsets = utf8(batch.column("text"))
            starts = np.arange(max(len(data) - _GRAM + 1, 0))
            hashes = span_hashes(data, starts, starts + _GRAM)
            rows, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for i in np.flatnonzero(np.diff(offsets) >= length):
                at = _anchors(hashes[offsets[i]:offsets[i + 1] - _GRAM + 1], length - _GRAM + 1)
                rows.append(np.full(len(at), i))
                places.append(at)
            row, at = np.concatenate(rows), np.concatenate(places)
            yield pa.record_batch([batch.column("doc_id").take(pa.array(row)), pa.array(at),
                                   pa.array(hashes[offsets[row] + at].view(np.int64))],
                                  ["doc_id", "at", "anchor"])

    return docs.mapInArrow(found, "doc_id long, at long, anchor long")


def _cut_segments(docs: DataFrame, length: int) -> DataFrame:
    """One row for each anchor in ``spots``: the bytes of all windows that hold it."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 20):
            data, offsets = utf8(batch.column("text"))
            spots = batch.column("spots")
            row = np.repeat(np.arange(batch.num_rows), spots.value_lengths().to_numpy())
            spots = spots.flatten()
            at = offsets[row] + spots.field("at").to_numpy()
            begin = np.maximum(at - (length - _GRAM), offsets[row])
            end = np.minimum(at + length, offsets[row + 1])
            digests = span_hashes(data, begin, end).view(np.int64)
            raw = data.tobytes()
            yield pa.record_batch(
                [spots.field("anchor"), pa.array(digests), batch.column("doc_id").take(pa.array(row)),
                 spots.field("at"), pa.array(begin - offsets[row]), pa.array(end - offsets[row]),
                 pa.array([raw[a:b] for a, b in zip(begin, end, strict=True)], pa.binary())],
                ["anchor", "digest", "doc_id", "at", "begin", "end", "bytes"])

    return docs.mapInArrow(cut, "anchor long, digest long, doc_id long, at long, begin long, "
                                "end long, bytes binary")


def _may_repeat(segments: pa.Table, length: int) -> np.ndarray:
    """Segments of which a window that holds the anchor can occur in another segment too.

    Such a window reaches over half of its other bytes on one side of the anchor, so equal windows
    agree on one whole side. In periodic text they may keep different anchors; there all segments
    with the anchor stay.
    """
    anchor, at, begin, end = (segments[c].to_numpy() for c in ("anchor", "at", "begin", "end"))
    data = np.frombuffer(b"".join(segments["bytes"].to_pylist()), np.uint8)
    stop = np.cumsum(end - begin)
    first = stop - (end - begin)
    at = first + at - begin
    side = (length - _GRAM + 1) // 2
    shared = np.zeros(len(at), bool)
    for low, high in ((at - side, at + _GRAM), (at, at + _GRAM + side)):
        inside = np.flatnonzero((low >= first) & (high <= stop))
        _, which, count = np.unique(span_hashes(data, low[inside], high[inside]),
                                    return_inverse=True, return_counts=True)
        shared[inside] |= count[which] > 1
    after = at[:, None] + np.arange(1, _dense_gap(length - _GRAM + 1) + 1)
    row, _ = inside = np.nonzero(after + _GRAM <= stop[:, None])
    again = span_hashes(data, after[inside], after[inside] + _GRAM) == span_hashes(
        data, at, at + _GRAM)[row]
    return shared | np.isin(anchor, anchor[row[again]])


def _repeated_ranges(length: int):
    """Ranges of each text that the index of a block of segments finds repeated."""
    def ranges(segments: pa.Table) -> pa.RecordBatch:
        segments = segments.filter(pa.array(_may_repeat(segments, length)))
        if not segments.num_rows:
            return pa.record_batch([pa.array([], pa.int64())] * 3, ["doc_id", "begin", "end"])
        order = segments.sort_by([("doc_id", "ascending"), ("begin", "ascending")])
        doc, begin, end = (order[c].to_numpy() for c in ("doc_id", "begin", "end"))
        # Overlapping segments of one text are joined, so that each place is indexed once.
        parts, firsts, at = [], [], []
        reach, last = -1, None
        for d, b, e, raw in zip(doc, begin, end, order["bytes"], strict=True):
            if d != last or b > reach:
                parts.append(b"\xff")
                firsts.append(len(at))
                reach, last = b, d
            at.append((d, b))
            if e > reach:
                parts.append(raw.as_py()[reach - b:])
                reach = e
        text = np.frombuffer(b"".join(parts), np.uint8)
        breaks = np.append(np.flatnonzero(text == 255), len(text))
        best = RunIndex.build(text).matching_statistics()
        piece = np.searchsorted(breaks, np.arange(len(text)), "right") - 1
        starts = np.flatnonzero((best >= length) & (np.arange(len(text)) + length
                                                    <= breaks[piece + 1]) & (text != 255))
        new = np.flatnonzero(np.append(True, np.diff(starts) > 1)) if len(starts) else starts
        stop = np.append(new[1:], len(starts))[:len(new)] - 1
        first = np.array(firsts)[piece[starts[new]]]
        shift = begin[first] - breaks[piece[starts[new]]] - 1
        return pa.record_batch([pa.array(doc[first]), pa.array(starts[new] + shift),
                                pa.array(starts[stop] + shift + length)], ["doc_id", "begin", "end"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut the sorted rows where the anchor changes, at about a megabyte."""
        held, size = [], 0
        for batch in batches:
            anchor = batch.column("anchor").to_numpy()
            sizes = (batch.column("end").to_numpy() - batch.column("begin").to_numpy())
            start = 0
            edges = np.append(np.flatnonzero(np.diff(anchor)) + 1, len(anchor))
            if held and len(anchor) and held[-1].column("anchor")[-1].as_py() != anchor[0] \
                    and size >= _BLOCK:
                yield ranges(pa.Table.from_batches(held))
                held, size = [], 0
            for edge in edges[:-1]:
                if size + sizes[start:edge].sum() >= _BLOCK:
                    held.append(batch.slice(start, edge - start))
                    yield ranges(pa.Table.from_batches(held))
                    held, size, start = [], 0, edge
            held.append(batch.slice(start))
            size += sizes[start:].sum()
        if size:
            yield ranges(pa.Table.from_batches(held))

    return blocks


def _window_hashes(length: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                raw = part.column("bytes").to_pylist()
                sizes = np.array([len(r) for r in raw])
                counts = np.maximum(sizes - length + 1, 0)
                row = np.repeat(np.arange(len(raw)), counts)
                nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                at = (np.cumsum(sizes) - sizes)[row] + nth
                hashes = span_hashes(np.frombuffer(b"".join(raw), np.uint8), at, at + length)
                yield pa.record_batch([part.column("doc_id").take(pa.array(row)),
                                       pa.array(part.column("begin").to_numpy()[row] + nth),
                                       pa.array(hashes.view(np.int64))], ["doc_id", "begin", "window"])

    return windows


def repeated_spans(docs: DataFrame, length: int = 400, most_segments: int = 1000) -> DataFrame:
    """``doc_id`` and ``spans``, the byte ranges to remove, for texts that have any.

    A byte belongs to a span if it lies in a string of ``length`` bytes that also starts at
    another place of the corpus. Spans of a text may overlap. ``doc_id`` (bigint) must be unique.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    anchors = store(_find_anchors(docs, length), "anchors")
    recurring = anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    spots = anchors.join(recurring, "anchor").groupBy("doc_id").agg(
        F.collect_list(F.struct("at", "anchor")).alias("spots"))
    segments = store(_cut_segments(docs.join(spots, "doc_id"), length), "segments")

    classes = store(segments.groupBy("anchor", "digest").agg(F.count("*").alias("n")), "classes")
    kinds = classes.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    copied = (segments.select("anchor", "digest", "doc_id", "begin", "end")
              .join(classes.where("n > 1"), ["anchor", "digest"])
              .where(F.col("end") - F.col("begin") >= length).select("doc_id", "begin", "end"))
    single = classes.join(kinds, "anchor")
    # One segment of each kind stands for all its copies.
    chosen = (segments.join(single, ["anchor", "digest"])
              .withColumn("first", F.struct("doc_id", "begin")))
    least = (segments.groupBy("anchor", "digest").agg(F.min(F.struct("doc_id", "begin"))
                                                      .alias("first")))
    distinct = chosen.join(least, ["anchor", "digest", "first"]).select(
        "anchor", "doc_id", "at", "begin", "end", "bytes", "kinds")
    distinct = store(distinct, "distinct-segments")
    indexed = (distinct.where(F.col("kinds") <= most_segments).drop("kinds").repartition("anchor")
               .sortWithinPartitions("anchor")
               .mapInArrow(_repeated_ranges(length), "doc_id long, begin long, end long"))
    windows = (distinct.where(F.col("kinds") > most_segments)
               .select("doc_id", "begin", "bytes")
               .mapInArrow(_window_hashes(length), "doc_id long, begin long, window long"))
    # Segments of one text overlap, so a place counts once.
    twice = (windows.groupBy("window").agg(F.min(F.struct("doc_id", "begin")).alias("low"),
                                           F.max(F.struct("doc_id", "begin")).alias("high"))
             .where("low <> high").select("window"))
    counted = windows.join(twice, "window").select("doc_id", "begin",
                                                   (F.col("begin") + length).alias("end"))
    counted = counted.groupBy("doc_id", F.floor(F.col("begin") / length).alias("cell")).agg(
        F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("spans"))
    marks = copied.union(indexed).groupBy("doc_id").agg(
        F.collect_list(F.struct("begin", "end")).alias("spans"))
    spans = store(marks.union(counted.select("doc_id", "spans")).groupBy("doc_id").agg(
        F.flatten(F.collect_list("spans")).alias("spans")), "repeated-spans")
    release(anchors, segments, classes, distinct)
    return spans


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut every passage that the corpus repeats, all its copies included, out of ``text``.

    Adds ``kept`` (the remaining UTF-8 bytes), ``n_bytes`` (of the text) and ``removed`` (merged
    byte ranges) and keeps the other columns; ``text`` is dropped. A cut may fall inside a
    character. Null texts count as empty. An empty table gives an empty result.
    """
    docs = docs.drop("kept", "n_bytes", "removed")
    rows = docs.join(repeated_spans(docs, length).withColumnRenamed("spans", "_spans"), "doc_id",
                     "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            data, offsets = utf8(batch.column("text"))
            raw, kept, removed = data.tobytes(), [], []
            for i, spans in enumerate(batch.column("_spans")):
                text, merged = raw[offsets[i]:offsets[i + 1]], []
                if spans.is_valid:
                    begin = spans.values.field("begin").to_numpy()
                    order = np.argsort(begin)
                    begin, end = begin[order], spans.values.field("end").to_numpy()[order]
                    reach = np.maximum.accumulate(end)
                    new = np.flatnonzero(np.append(True, begin[1:] > reach[:-1]))
                    merged = [{"begin": int(a), "end": int(b)} for a, b in zip(
                        begin[new], reach[np.append(new[1:], len(begin)) - 1], strict=True)]
                    edges = [0, *[e for m in merged for e in (m["begin"], m["end"])], len(text)]
                    text = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                kept.append(text)
                removed.append(merged)
            batch = batch.drop_columns(["text", "_spans"])
            yield pa.record_batch(
                [*batch.columns, pa.array(kept, pa.binary()), pa.array(np.diff(offsets)),
                 pa.array(removed, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))],
                [*batch.schema.names, "kept", "n_bytes", "removed"])

    schema = rows.drop("text", "_spans").withColumns({
        "kept": F.lit(b""), "n_bytes": F.lit(0).cast("long"),
        "removed": F.lit(None).cast("array<struct<begin:long,end:long>>")}).schema
    return rows.mapInArrow(cut, schema)
