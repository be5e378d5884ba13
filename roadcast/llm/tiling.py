"""Greedy string tiling of two token sequences by running Karp-Rabin matching (Wise, 1993)."""

from bisect import bisect_left
from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
# Placeholder for tokens omitted from a document excerpt.
_GAP_SENTINEL = np.uint64(2**64 - 1)


class Tile(NamedTuple):
    """A token span shared by an item and a document, with its start offset in each."""

    item_start: int
    doc_start: int
    length: int


class RollingHashes:
    """Karp-Rabin hashes for windows of any length, precomputed in one pass over a sequence."""

    def __init__(self, tokens: np.ndarray):
        powers = np.full(len(tokens), _BASE, np.uint64).cumprod()
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), (tokens * powers).cumsum()]
        )
        self._inverses = np.full(len(tokens), _INVERSE, np.uint64).cumprod()

    def windows(self, length: int) -> np.ndarray:
        """Return one hash per window, or none if the sequence is shorter than `length`."""
        window_sums = self._sums[length:] - self._sums[:-length]
        return window_sums * self._inverses[: len(window_sums)]


class IndexedDocument:
    """A document indexed so that tiling each item costs about the same for any document length."""

    def __init__(self, tokens: np.ndarray, min_match: int):
        self._tokens = tokens
        self._min_match = min_match
        seeds = RollingHashes(tokens).windows(min_match)
        self._starts = seeds.argsort()
        self._seeds = seeds[self._starts]

    def tiles(self, item: np.ndarray) -> list[Tile]:
        """Run `greedy_tiles` on only the document spans that share a window with the item."""
        seeds = np.unique(RollingHashes(item).windows(self._min_match))
        ranges = zip(
            self._seeds.searchsorted(seeds), self._seeds.searchsorted(seeds, "right")
        )
        starts = [self._starts[first:end] for first, end in ranges if first < end]
        if not starts:
            return []
        positions = np.unique(
            np.concatenate(starts)[:, None] + np.arange(self._min_match)
        )
        positions = np.insert(positions, np.flatnonzero(np.diff(positions) > 1) + 1, -1)
        excerpt = np.where(positions < 0, _GAP_SENTINEL, self._tokens[positions])
        excerpt_tiles = greedy_tiles(item, excerpt, self._min_match)
        return [
            tile._replace(doc_start=int(positions[tile.doc_start]))
            for tile in excerpt_tiles
        ]


def greedy_tiles(item: np.ndarray, doc: np.ndarray, min_match: int) -> list[Tile]:
    """Repeatedly tile the longest common unmarked span that has at least `min_match` tokens.

    Tiles never overlap. Ties on length are broken by the earliest position in the item, then by
    the earliest position in the document.
    """
    item_seq = _MarkedSequence(item)
    doc_seq = _MarkedSequence(doc)

    def has_no_match(length: int) -> bool:
        return not np.isin(
            item_seq.unmarked(length)[1], doc_seq.unmarked(length)[1]
        ).any()

    tiles = []
    lengths = range(min_match, min(len(item), len(doc)) + 1)
    while lengths := lengths[: bisect_left(lengths, True, key=has_no_match)]:
        tiles += _mark_matches(item_seq, doc_seq, lengths[-1])
        lengths = lengths[:-1]
    return tiles


class _MarkedSequence:
    """A token sequence with a mask of the tokens already covered by a tile."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marks = np.zeros(len(tokens), bool)
        self._hashes = RollingHashes(tokens)

    def unmarked(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of windows that contain no marked tokens."""
        cumulative_marks = np.concatenate([[0], self.marks.cumsum()])
        starts = np.flatnonzero(cumulative_marks[length:] == cumulative_marks[:-length])
        return starts, self._hashes.windows(length)[starts]

    def is_occluded(self, start: int, length: int) -> bool:
        """Return whether the window overlaps a tile.

        Checking the endpoints is enough because no existing tile is shorter than the window.
        """
        return self.marks[start] or self.marks[start + length - 1]


def _mark_matches(
    item: _MarkedSequence, doc: _MarkedSequence, length: int
) -> list[Tile]:
    item_starts, item_hashes = item.unmarked(length)
    doc_starts, doc_hashes = doc.unmarked(length)
    is_shared = np.isin(doc_hashes, item_hashes)
    candidates = defaultdict(deque)
    for start, window_hash in zip(
        doc_starts[is_shared].tolist(), doc_hashes[is_shared].tolist()
    ):
        candidates[window_hash].append(start)

    tiles = []
    for start, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        if window_hash not in candidates or item.is_occluded(start, length):
            continue
        while candidates[window_hash] and doc.is_occluded(
            candidates[window_hash][0], length
        ):
            candidates[window_hash].popleft()
        for doc_start in candidates[window_hash]:
            item_span = slice(start, start + length)
            doc_span = slice(doc_start, doc_start + length)
            if not doc.marks[doc_span].any() and np.array_equal(
                item.tokens[item_span], doc.tokens[doc_span]
            ):
                item.marks[item_span] = doc.marks[doc_span] = True
                tiles.append(Tile(start, doc_start, length))
                break
    return tiles
