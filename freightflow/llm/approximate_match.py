"""Helpers for approximate string matching based on the pigeonhole principle.

If a pattern is split into k + 1 segments, k edits leave at least one segment unchanged. Exact matches of the
segments therefore locate every candidate window in a text.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from itertools import pairwise

import ahocorasick


def split_into_segments(length: int, max_edits: int) -> Iterator[tuple[int, int]]:
    """Return the start and end offsets of ``max_edits + 1`` segments of nearly equal length."""
    return pairwise(length * i // (max_edits + 1) for i in range(max_edits + 2))


class AhoCorasickMatcher:
    """Multi-pattern string matcher that scans a text once using an Aho-Corasick automaton."""

    def __init__(self, tagged_seeds: Iterable[tuple[str, tuple]]):
        tags_by_seed = defaultdict(list)
        for seed, tag in tagged_seeds:
            tags_by_seed[seed].append(tag)
        self._automaton = ahocorasick.Automaton()
        for seed, tags in tags_by_seed.items():
            self._automaton.add_word(seed, (len(seed), tags))
        self._automaton.make_automaton()

    def hits(self, text: str) -> Iterator[tuple[int, tuple]]:
        """Yield ``(start, tag)`` for every occurrence of a seed, once per tag."""
        for last_index, (length, tags) in (
            self._automaton.iter(text) if len(self._automaton) else ()
        ):
            for tag in tags:
                yield last_index + 1 - length, tag


def merged(intervals: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    union = []
    for start, end in sorted(intervals):
        if union and start <= union[-1][1]:
            union[-1] = union[-1][0], max(union[-1][1], end)
        else:
            union.append((start, end))
    return union


def best_match_end(
    pattern: Sequence[Hashable], text: Iterable[Hashable]
) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to a substring of ``text``, and its earliest end offset.

    Uses the bit-parallel algorithm of Myers (1999). Bit i of ``vert_pos`` or ``vert_neg`` is set if the distance
    increases or decreases, respectively, from row i to row i + 1 in the current column of the DP matrix.
    """
    symbol_masks = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        best = min(best, (distance, end))
    return best


def best_match(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int, int]:
    """Return ``(distance, start, end)`` of the best match, breaking ties by earliest end, then shortest length."""
    distance, end = best_match_end(pattern, text)
    reversed_window = reversed(text[max(end - len(pattern) - distance, 0) : end])
    return distance, end - best_match_end(pattern[::-1], reversed_window)[1], end
