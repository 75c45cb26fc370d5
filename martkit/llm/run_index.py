"""A run-length index of repetitive text: runs of the Burrows-Wheeler transform with samples.

Sort all suffixes; the byte before each one gives the transform. Inside a run of equal bytes, a
suffix matches its neighbour for one byte less than the suffix that starts a byte earlier does.
So the match lengths at the run starts, with their text positions, hold all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


_FIRST = 7


def _suffix_ranks(text: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sorted suffixes, and their ranks by their first 7, 14, 28, ... bytes until none are equal.

    A rank is the place of the first suffix with that start, so a round sorts only the suffixes
    that still tie. The end of the text counts as smaller than any byte.
    """
    n = len(text)
    key = np.zeros(n, np.int64)
    for i in range(_FIRST):
        key *= 257
        key[:max(n - i, 0)] += text[i:].astype(np.int64) + 1
    order = np.argsort(key)
    tied, ordered, levels, step = np.arange(n), key[order], [], _FIRST
    rank = np.empty(n, np.int64)
    while True:
        new = np.append(True, ordered[1:] != ordered[:-1])
        first = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        rank = rank.copy()
        rank[order[tied]] = first
        levels.append(rank.astype(np.int32))  # all levels are kept, so they are kept small
        single = new & np.append(new[1:], True)
        tied = tied[~single]
        if not len(tied):
            return order, levels
        rows = order[tied]
        after = np.full(len(rows), 0, np.int64)
        inside = rows + step < n
        after[inside] = rank[rows[inside] + step] + 1
        key = rank[rows] * (n + 2) + after
        sort = np.argsort(key)
        order[tied], ordered = rows[sort], key[sort]
        step *= 2


def _common(text: np.ndarray, levels: list[np.ndarray], a: np.ndarray, b: np.ndarray
            ) -> np.ndarray:
    """Length of the longest common start of the suffixes at ``a`` and ``b``."""
    length = np.zeros(len(a), np.int64)
    steps = [(_FIRST << i, ranks) for i, ranks in enumerate(levels)][::-1] + [(1, text)] * _FIRST
    for step, ranks in steps:
        x, y = a + length, b + length
        same = np.maximum(x, y) + step <= len(text)
        same[same] = ranks[x[same]] == ranks[y[same]]
        length[same] += step
    return length


@dataclass
class RunIndex:
    """Runs of the transform: their bytes and lengths, and match samples in text order."""
    run_bytes: np.ndarray
    run_lengths: np.ndarray
    positions: list[np.ndarray]
    lengths: list[np.ndarray]
    size: int

    @classmethod
    def build(cls, text: np.ndarray) -> RunIndex:
        suffixes, levels = _suffix_ranks(text)
        before = text[suffixes - 1]  # the first suffix is preceded by the last symbol
        head = np.append(True, before[1:] != before[:-1])
        # Position 0 has none before it to derive its length from.
        start = head | (suffixes == 0)
        start[1:] |= suffixes[:-1] == 0
        heads = np.flatnonzero(head)
        positions, lengths = [], []
        # Matches with the suffix above come from run starts, those with the one below from
        # run ends.
        for at, side in ((np.flatnonzero(start), -1), (np.flatnonzero(
                np.append(start[1:], True) | (suffixes == 0)), 1)):
            neighbour = at + side
            valid = (neighbour >= 0) & (neighbour < len(text))
            length = np.zeros(len(at), np.int64)
            length[valid] = _common(text, levels, suffixes[at[valid]],
                                    suffixes[neighbour[valid]])
            order = np.argsort(suffixes[at])
            positions.append(suffixes[at][order])
            lengths.append(length[order])
        return cls(before[heads], np.diff(np.append(heads, len(text))), positions, lengths, len(text))

    def matching_statistics(self) -> np.ndarray:
        """For each text position, the longest string there that also starts elsewhere."""
        every = np.arange(self.size)
        best = np.zeros(self.size, np.int64)
        for positions, lengths in zip(self.positions, self.lengths, strict=True):
            sample = np.searchsorted(positions, every, "right") - 1
            best = np.maximum(best, lengths[sample] - (every - positions[sample]))
        return best
