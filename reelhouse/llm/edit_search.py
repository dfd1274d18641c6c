"""Approximate substring search by edit distance, using pigeonhole filtering and bit-parallel verification."""

from __future__ import annotations

import unicodedata
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
import numpy as np

from reelhouse.llm.characters import SPACE, code_points

_WORD_CATEGORIES = "LMN"
# Unicode character name prefixes for scripts that do not separate words with spaces.
_UNSPACED_SCRIPTS = (
    "CJK",
    "IDEOGRAPHIC",
    "HIRAGANA",
    "KATAKANA",
    "HALFWIDTH KATAKANA",
    "BOPOMOFO",
    "YI ",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
    "TIBETAN",
    "TAI ",
    "NEW TAI",
    "BALINESE",
    "JAVANESE",
)


class Match(NamedTuple):
    """An item's best match. ``start`` and ``end`` (exclusive) are code point offsets into the original text."""

    item_id: int | None
    start: int
    end: int
    distance: int
    similarity: float


class Item(NamedTuple):
    """A normalised item that allows up to ``pieces - 1`` edits. Short items must match on word boundaries."""

    item_id: int | None
    text: str
    pieces: int
    is_short: bool

    def cut(self, piece: int) -> int:
        return piece * len(self.text) // self.pieces

    def ancestors(self, piece: int) -> Iterator[tuple[int, int]]:
        """Yield the aligned ranges of 2, 4, 8... pieces that contain ``piece``, excluding the whole item."""
        size = 2
        while size < self.pieces:
            first = piece - piece % size
            yield first, min(first + size, self.pieces)
            size *= 2


class ItemIndex:
    """An Aho-Corasick automaton over the pieces of a set of items.

    An item that allows k edits is split into k + 1 pieces, so at least one must match exactly. The same argument
    applies to halves and quarters, so hits are verified on progressively longer ranges to reject false positives
    early. An item shorter than ``min_chars`` is a single piece that must match exactly on word boundaries.
    """

    def __init__(
        self, items: Iterable[tuple[int | None, str]], error_rate: float, min_chars: int
    ) -> None:
        normalised_items = (
            (item_id, normalise(text)[0].strip()) for item_id, text in items
        )
        self._items = [
            (
                Item(item_id, text, 1, True)
                if len(text) < min_chars
                else Item(item_id, text, int(error_rate * len(text)) + 1, False)
            )
            for item_id, text in normalised_items
            if text
        ]
        inverted_index = defaultdict(list)
        for item_idx, item in enumerate(self._items):
            for piece in range(item.pieces):
                inverted_index[item.text[item.cut(piece) : item.cut(piece + 1)]].append(
                    (item_idx, piece)
                )
        self._automaton = ahocorasick.Automaton()
        for text, postings in inverted_index.items():
            self._automaton.add_word(text, postings)
        self._automaton.make_automaton()

    def matches(self, original: str) -> Iterator[Match]:
        """Yield the best match for every item found within its maximum edit distance, taking the first on ties."""
        if not self._items:
            return
        text, keep_mask = normalise(original)
        best: dict[int, tuple[int, int]] = {}
        verified, exact_matches = set(), set()
        for last, postings in self._automaton.iter(text):
            for item_idx, piece in postings:
                item = self._items[item_idx]
                origin = last + 1 - item.cut(piece + 1)
                if (
                    item_idx in exact_matches
                    or (item_idx, origin) in verified
                    or not _passes_hierarchical_filter(item, piece, text, origin)
                ):
                    continue
                if item.is_short and not (
                    _is_word_boundary(text, origin)
                    and _is_word_boundary(text, last + 1)
                ):
                    continue
                verified.add((item_idx, origin))
                candidate = _match_piece_range(item, 0, item.pieces, text, origin)
                if candidate < best.get(item_idx, (item.pieces, 0)):
                    best[item_idx] = candidate
                if candidate[0] == 0:
                    exact_matches.add(item_idx)
        for item_idx, (distance, end) in best.items():
            item = self._items[item_idx]
            _, length = find_best_match_end(
                item.text[::-1],
                text[max(end - len(item.text) - distance, 0) : end][::-1],
            )
            span = _original_span(original, keep_mask, end - length, end)
            yield Match(item.item_id, *span, distance, 1 - distance / len(item.text))


def normalise(text: str) -> tuple[str, np.ndarray]:
    """Case-fold and collapse non-word runs to one space. Also return a mask of the case-folded characters retained."""
    codes = code_points(text.casefold(), _WORD_CATEGORIES)
    keep_mask = codes != SPACE
    keep_mask[1:] |= codes[:-1] != SPACE
    return codes.compress(keep_mask).tobytes().decode("utf-32-le"), keep_mask


def has_words(text: str) -> bool:
    """Return whether any searchable characters remain after normalisation."""
    return any(
        unicodedata.category(character)[0] in _WORD_CATEGORIES
        for character in text.casefold()
    )


def find_best_match_end(pattern: str, text: str) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to a substring of ``text``, and its earliest end offset.

    Uses Myers' algorithm (1999), which stores a distance matrix column as bit vectors of positive and negative deltas.
    """
    masks = _build_pattern_bitmasks(pattern)
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, character in enumerate(text, 1):
        match_bits = masks.get(character, 0) | vert_neg
        diag_zero = ((match_bits & vert_pos) + vert_pos) ^ vert_pos | match_bits
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & high_bit:
            distance += 1
        elif horiz_neg & high_bit:
            distance -= 1
            best = min(best, (distance, end))
        horiz_pos <<= 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return best


@lru_cache(maxsize=16_384)
def _build_pattern_bitmasks(pattern: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for i, character in enumerate(pattern):
        masks[character] = masks.get(character, 0) | 1 << i
    return masks


def _is_word_boundary(text: str, position: int) -> bool:
    """Return whether a word can start or end at ``position``. Any position qualifies in scripts without spaces."""
    if position in (0, len(text)):
        return True
    adjacent = text[position - 1 : position + 1]
    return " " in adjacent or any(
        unicodedata.name(char, "").startswith(_UNSPACED_SCRIPTS) for char in adjacent
    )


def _passes_hierarchical_filter(item: Item, piece: int, text: str, origin: int) -> bool:
    return all(
        _match_piece_range(item, first, stop, text, origin)[0] < stop - first
        for first, stop in item.ancestors(piece)
    )


def _match_piece_range(
    item: Item, first: int, stop: int, text: str, origin: int
) -> tuple[int, int]:
    """Return the edit distance and end offset for a piece range. ``origin`` is the item's start assuming no edits."""
    max_edits = stop - first - 1
    start = max(origin + item.cut(first) - max_edits, 0)
    pattern = item.text[item.cut(first) : item.cut(stop)]
    distance, end = find_best_match_end(
        pattern, text[start : origin + item.cut(stop) + max_edits]
    )
    return distance, start + end


def _original_span(
    original: str, keep_mask: np.ndarray, start: int, end: int
) -> tuple[int, int]:
    first, last = np.flatnonzero(keep_mask)[[start, end - 1]].tolist()
    if len(keep_mask) != len(original):
        folded_ends = list(accumulate(map(len, map(str.casefold, original))))
        first = bisect_right(folded_ends, first)
        last = bisect_right(folded_ends, last)
    return first, last + 1
