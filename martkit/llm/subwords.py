"""SentencePiece encoding with the n best segmentations, and decoding.

A text is a lattice of vocabulary pieces. No piece holds a space after another character, nor a
line break, so the lattice falls apart into words, and equal words are solved once. A forward
Viterbi pass gives the best score up to every byte. A backward A* search over one word uses
these scores as its estimate of what is left; since they are exact, it opens only what the next
best segmentation needs.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.text import mix, pieces, small_batches, span_hashes, utf8

_SHORT = 40  # bytes; longer words are rare and solved one at a time
_GROUP = 8192  # short words solved at once
_SPACE, _BREAK = 32, 10


@dataclass
class Vocabulary:
    """Pieces as bytes with plain spaces, their log probabilities, and ids of single bytes."""
    texts: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    keys: np.ndarray = field(init=False)
    ids: np.ndarray = field(init=False)
    seen: np.ndarray = field(init=False)
    longest: int = field(init=False)
    by_text: dict[bytes, int] = field(init=False)

    def __post_init__(self) -> None:
        usable = [i for i, t in enumerate(self.texts) if t and np.isfinite(self.scores[i])]
        sizes = np.array([len(self.texts[i]) for i in usable])
        ends = np.cumsum(sizes)
        data = np.frombuffer(b"".join(self.texts[i] for i in usable), np.uint8)
        keys = span_hashes(data, ends - sizes, ends)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(usable, np.int32)[order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(keys >> np.uint64(44)).astype(np.int64)] = True
        self.longest = int(sizes.max())
        self.by_text = {self.texts[i]: i for i in usable}

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``keys`` that hold a piece, and the piece ids."""
        place = np.flatnonzero(self.seen[(keys >> np.uint64(44)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.keys, keys[place]), len(self.keys) - 1)
        known = self.keys[at] == keys[place]
        return place[known], self.ids[at[known]]


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model with byte fallback.

    Merge-based models store the rank of a merge instead of a log probability. For these a piece
    of rank r gets the score -log(r + 2), as word frequencies follow their ranks. A byte that
    stands alone costs more than any piece.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    stored = np.array([model.get_score(i) for i in range(n)])
    normal = np.array([not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
                            or model.is_unused(i)) for i in range(n)])
    ranked = (stored[normal] == np.rint(stored[normal])).all()
    scores = -np.log(2 + np.minimum(-stored, n)) if ranked else stored.copy()
    byte_ids = np.full(256, model.unk_id(), np.int32)
    texts = [model.id_to_piece(i).replace("▁", " ").encode() if normal[i] else b""
             for i in range(n)]
    lowest = scores[normal].min() - 10
    for i in range(n):
        if model.is_byte(i):
            byte_ids[int(model.id_to_piece(i)[1:-1], 16)] = i
            scores[i] = lowest
    scores[model.unk_id()] = lowest
    return Vocabulary(texts, scores, byte_ids)


def _solve(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, vocabulary: Vocabulary
           ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Viterbi over many short words at once, sorted by falling size.

    Returns the best score up to each byte, the last piece there and its length, and how much
    worse the best segmentation with another last piece is.
    """
    n, most = len(starts), int(sizes[0]) if len(sizes) else 0
    best = np.full((most + 1, n), -np.inf)
    second = np.full((most + 1, n), -np.inf)
    piece, width = np.zeros((most + 1, n), np.int32), np.zeros((most + 1, n), np.int64)
    best[0] = 0
    for end in range(1, most + 1):
        open_ = int(np.searchsorted(-sizes, -end, "right"))
        stop = starts[:open_] + end
        single = vocabulary.byte_ids[data[stop - 1]]
        best[end, :open_] = best[end - 1, :open_] + vocabulary.scores[single]
        piece[end, :open_], width[end, :open_] = single, 1
        for size in range(1, min(end, vocabulary.longest) + 1):
            at, ids = vocabulary.find(span_keys(data, stop - size, size))
            score = best[end - size, at] + vocabulary.scores[ids]
            old = best[end, at]
            better = score > old
            second[end, at] = np.maximum(second[end, at], np.where(better, old, score))
            best[end, at[better]] = score[better]
            piece[end, at[better]], width[end, at[better]] = ids[better], size
    return best, piece, width, np.subtract(best, second, out=np.full_like(best, np.inf),
                                            where=np.isfinite(second))


_sums: dict[str, np.ndarray] = {}


def span_keys(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hashes of byte ranges of one size, from sums prepared by ``_prepare``."""
    ends = starts + size
    return mix((_sums["sums"][ends] - _sums["sums"][starts]) * _sums["down"][starts] + np.uint64(size))


def _prepare(data: np.ndarray) -> None:
    from martkit.llm.text import _power_tables

    up, down = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    _sums.update(sums=sums, down=down)


def _edges(word: bytes, vocabulary: Vocabulary) -> list[list[tuple[int, int]]]:
    """For each end in the word, the start and id of every piece that ends there."""
    data = np.frombuffer(word, np.uint8)
    found: list[list[tuple[int, int]]] = [[] for _ in range(len(word) + 1)]
    for end, single in enumerate(vocabulary.byte_ids[data].tolist(), 1):
        found[end].append((end - 1, single))
    if len(word) <= _SHORT:
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - vocabulary.longest), end):
                piece = vocabulary.by_text.get(word[start:end])
                if piece is not None:
                    found[end].append((start, piece))
        return found
    for size in range(1, min(len(word), vocabulary.longest) + 1):
        starts = np.arange(len(word) - size + 1)
        for at, piece in zip(*(x.tolist() for x in vocabulary.find(
                span_hashes(data, starts, starts + size))), strict=True):
            found[at + size].append((at, piece))
    return found


def n_best(word: bytes, vocabulary: Vocabulary, n: int) -> list[tuple[float, list[int]]]:
    """The ``n`` segmentations of a word with the highest scores, best first."""
    edges, scores = _edges(word, vocabulary), vocabulary.scores
    ahead = [0.0]
    for end in range(1, len(word) + 1):
        ahead.append(max(ahead[start] + scores[piece] for start, piece in edges[end]))
    found: list[tuple[float, list[int]]] = []
    count = 0
    # Among equal scores the search goes on where it is furthest, or a long run of one character
    # with its countless equal segmentations would never end.
    queue: list = [(-ahead[-1], len(word), 0, 0.0, None)]
    while queue and len(found) < n:
        _, end, _, behind, path = heapq.heappop(queue)
        if not end:
            ids = []
            while path:
                piece, path = path
                ids.append(piece)
            found.append((float(behind), ids))
            continue
        for start, piece in edges[end]:
            total = behind + scores[piece]
            count += 1
            heapq.heappush(queue, (-round(ahead[start] + total, 6), start, count, total,
                                   (piece, path)))
    return found


class Encoder:
    """Encodes many texts at once; remembers the words whose alternatives were asked for."""

    def __init__(self, vocabulary: Vocabulary, n: int):
        self.vocabulary, self.n = vocabulary, n
        self.known: dict[bytes, list[tuple[float, list[int]]]] = {}

    def words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Pieces of each word in one array with offsets, scores, and gaps to the second best."""
        sizes = ends - starts
        order = np.argsort(-sizes, kind="stable")
        long = order[:np.searchsorted(-sizes[order], -_SHORT, "left")]
        short = order[len(long):]
        score, gap = np.zeros(len(starts)), np.full(len(starts), np.inf)
        chains = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32))]
        for word in long:
            solved = n_best(data[starts[word]:ends[word]].tobytes(), self.vocabulary, min(self.n, 2))
            score[word], ids = solved[0]
            if len(solved) > 1:
                gap[word] = solved[0][0] - solved[1][0]
            chains.append((np.full(len(ids), word), -np.arange(len(ids)), np.array(ids, np.int32)))
        if len(short):
            _prepare(data)
        for at in range(0, len(short), _GROUP):  # the tables hold a row for each byte of a word
            part = short[at:at + _GROUP]
            best, piece, width, other = _solve(data, starts[part], sizes[part], self.vocabulary)
            column, end, turn = np.arange(len(part)), sizes[part].copy(), 0
            score[part] = best[end, column]
            while len(column):
                chains.append((part[column], np.full(len(column), turn), piece[end, column]))
                gap[part[column]] = np.minimum(gap[part[column]], other[end, column])
                end = end - width[end, column]
                column, end, turn = column[end > 0], end[end > 0], turn + 1
        word, turn, ids = (np.concatenate(x) for x in zip(*chains, strict=True))
        order = np.lexsort((-turn, word))
        return ids[order], np.searchsorted(word[order], np.arange(len(starts) + 1)), score, gap

    def alternatives(self, words: list[bytes], places: np.ndarray) -> list[dict]:
        """The next best segmentations of a text, as changes to its best one.

        ``words`` are those with the smallest gaps; no other word can differ in the n best.
        """
        totals: list[tuple[float, tuple]] = [(0.0, ())]
        for word, place in zip(words, places.tolist(), strict=True):
            options = self.known.get(word)
            if options is None:
                options = n_best(word, self.vocabulary, self.n)
                if len(self.known) >= 20_000:
                    self.known.clear()
                if len(word) <= _SHORT:
                    self.known[word] = options
            totals = heapq.nsmallest(self.n, [
                (lost + options[0][0] - score, (*changes, (place, ids)) if i else changes)
                for lost, changes in totals for i, (score, ids) in enumerate(options)])
        return [{"loss": lost, "changes": [{"word": p, "pieces": ids} for p, ids in changes]}
                for lost, changes in totals[1:]]


class Speller:
    """Turns pieces back into the bytes they spell."""

    def __init__(self, vocabulary: Vocabulary):
        names = vocabulary.texts.copy()
        for byte, piece in enumerate(vocabulary.byte_ids.tolist()):
            names[piece] = bytes([byte])
        self.sizes = np.array([len(t) for t in names])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(names), np.uint8)

    def spell(self, ids: np.ndarray, edges: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bytes of many texts in a row; ``edges`` between texts, in pieces and then in bytes."""
        counts = self.sizes[ids]
        ends = np.cumsum(counts)
        places = np.repeat(self.starts[ids] - ends + counts, counts)
        places += np.arange(len(places))
        return self.data[places].tobytes(), np.append(0, ends)[edges]


def _units(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes with a space before each text, the starts of its words, and those of the texts."""
    data, offsets = utf8(column)
    rows = len(offsets) - 1
    padded = np.full(len(data) + rows, _SPACE, np.uint8)
    padded[np.arange(len(data)) + np.repeat(np.arange(1, rows + 1), np.diff(offsets))] = data
    begins = offsets + np.arange(rows + 1)
    start = np.zeros(len(padded) + 1, bool)
    start[1:-1] = (padded[1:] == _SPACE) & (padded[:-1] != _SPACE)
    start[:-1] |= padded == _BREAK
    start[1:] |= padded == _BREAK
    start[begins] = True
    return padded, np.flatnonzero(start), begins


def encode(docs: DataFrame, vocabulary: Vocabulary, n: int = 3) -> DataFrame:
    """Add ``pieces`` (ids), ``score`` and the next ``n`` - 1 segmentations to every row.

    ``alternatives`` lists what each loses against the best score and which words (counted from
    0) have other pieces; ``restored`` tells whether the pieces, decoded, spell the text again.
    A text starts with an implied space. Null texts count as empty and have that space as their
    only piece. Equal scores are settled by the order of the search. Columns of the same names
    are replaced.
    """
    docs = docs.drop("pieces", "score", "alternatives", "restored")
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = pa.list_(pa.struct([("loss", pa.float64()), ("changes", pa.list_(pa.struct(
        [("word", pa.int32()), ("pieces", pa.list_(pa.int32()))])))]))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, speller = Encoder(shared.value, n), Speller(shared.value)
        for batch in pieces(batches, "text", 1 << 20):
            data, cuts, begins = _units(batch.column("text"))
            starts, ends = cuts[:-1], cuts[1:]
            _, first, which = np.unique(span_hashes(data, starts, ends), return_index=True,
                                        return_inverse=True)
            ids, offsets, score, gap = encoder.words(data, starts[first], ends[first])
            counts = np.diff(offsets)[which]
            total = np.cumsum(counts)
            flat = ids[np.repeat(offsets[:-1][which] - total + counts, counts)
                       + np.arange(total[-1] if len(total) else 0)]
            edges = np.searchsorted(starts, begins)
            of_text = np.append(0, total)[edges].astype(np.int32)
            spelled, ends_at = speller.spell(flat, of_text)
            original = data.tobytes()
            restored = [spelled[a:b] == original[c:d] for a, b, c, d in zip(
                ends_at, ends_at[1:], begins, begins[1:], strict=False)]
            others = []
            for a, b in zip(edges, edges[1:], strict=False):
                gaps = gap[which[a:b]]
                least = np.argpartition(gaps, n - 2)[:n - 1] if len(gaps) >= n > 1 else np.arange(
                    len(gaps) if n > 1 else 0)
                least = least[np.isfinite(gaps[least])]
                others.append(encoder.alternatives(
                    [data[starts[a + i]:ends[a + i]].tobytes() for i in least], least))
            yield pa.record_batch(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(of_text), pa.array(flat)),
                 pa.array(np.add.reduceat(score[which], edges[:-1])), pa.array(others, kind),
                 pa.array(restored, pa.bool_())],
                [*batch.schema.names, "pieces", "score", "alternatives", "restored"])

    schema = docs.withColumns({
        "pieces": F.lit(None).cast("array<int>"), "score": F.lit(0.0),
        "alternatives": F.lit(None).cast(
            "array<struct<loss:double,changes:array<struct<word:int,pieces:array<int>>>>>"),
        "restored": F.lit(None).cast("boolean")}).schema
    return docs.mapInArrow(encoded, schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``pieces`` by ``decoded``, the text they spell; null gives null.

    Bytes that do not form a character become replacement characters.
    """
    encoded = encoded.drop("decoded")
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller = Speller(shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                column = batch.column("pieces")
                lengths = column.value_lengths().fill_null(0).to_numpy()
                data, edges = speller.spell(column.flatten().to_numpy(zero_copy_only=False),
                                            np.append(0, np.cumsum(lengths)))
                texts = [data[a + 1:b].decode("utf-8", "replace") if valid else None
                         for a, b, valid in zip(edges, edges[1:], column.is_valid().to_pylist(),
                                                strict=False)]
                batch = batch.drop_columns(["pieces"])
                yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())],
                                      [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decoded, encoded.drop("pieces").withColumn(
        "decoded", F.lit(None).cast("string")).schema)
