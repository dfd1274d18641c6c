"""Split text into fragments using minimizers, so identical windows get the same anchor at any position.

A window's anchor (its minimizer) depends only on its content: it is the fixed-length substring whose leading
bytes have the smallest hash. Adjacent windows usually share an anchor, and each such run forms a fragment.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_BITS = np.uint64(0xFFFFFFFF)
_BLOCK_WINDOWS = 1 << 16


class Fragment(NamedTuple):
    """A run of ``windows`` consecutive windows from byte ``start``, with an anchor at relative offset ``lead``.

    ``anchor`` is the hash of the anchor, and ``digest`` is the hash of the whole fragment.
    """

    anchor: int
    digest: int
    lead: int
    start: int
    windows: int


def split_into_fragments(
    data: bytes, window_bytes: int, anchor_bytes: int
) -> list[Fragment]:
    """Split ``data`` into fragments so that each sliding window belongs to exactly one."""
    fragments = []
    for offset in range(0, len(data) - window_bytes + 1, _BLOCK_WINDOWS):
        block = data[offset : offset + _BLOCK_WINDOWS + window_bytes - 1]
        anchors = _find_anchor_positions(block, window_bytes, anchor_bytes)
        starts = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()]
        for start, stop, anchor_pos in zip(
            starts, [*starts[1:], len(anchors)], anchors[starts].tolist()
        ):
            anchor = block[anchor_pos : anchor_pos + anchor_bytes]
            content = block[start : stop + window_bytes - 1]
            fragments.append(
                Fragment(
                    _hash(anchor),
                    _hash(content),
                    anchor_pos - start,
                    offset + start,
                    stop - start,
                )
            )
    return fragments


def _hash(content: bytes) -> int:
    return xxhash.xxh3_64_intdigest(content) - (1 << 63)


def _find_anchor_positions(
    block: bytes, window_bytes: int, anchor_bytes: int
) -> np.ndarray:
    """Find each window's anchor offset using a sliding minimum over hashes with the position in their low bits."""
    num_positions = len(block) - anchor_bytes + 1
    candidates_per_window = window_bytes - anchor_bytes + 1
    prefixes = np.ndarray(
        num_positions, "<u8", block + bytes(8), strides=1
    ) << np.uint64(8 * max(8 - anchor_bytes, 0))
    min_hashes = prefixes * _HASH_MULTIPLIER & ~_POSITION_BITS | np.arange(
        num_positions, dtype=np.uint64
    )
    width = 1
    while width < candidates_per_window:
        step = min(width, candidates_per_window - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return min_hashes & _POSITION_BITS
