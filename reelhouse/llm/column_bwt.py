"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of a string collection.

Based on Bauer, Cox and Rosone (2011, 2012). The strings are the rows of a matrix. Each iteration processes one
column, from last to first, inserting one more suffix of every string. The LF mapping gives the order of the new
suffixes, and range minima over the previous longest common prefix (LCP) array give their LCP values. Only one
iteration is held in memory; the BWT and LCP values go to two files that are written and read sequentially.

Rows are aligned so that identical windows start in the same column, so a symbol can be tagged with its column
without losing a match. Each iteration's suffixes then form a separate segment that can be appended, whereas
the untagged construction would rewrite both files. This makes the cost linear in the number of symbols.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

# Pads a row outside its string and never matches another symbol. Bytes are encoded as their value plus one.
END_MARKER = 0
SYMBOL = np.dtype("<u2")


def build(columns: np.ndarray, bwt_file: BinaryIO, lcp_file: BinaryIO) -> None:
    """Write one segment per column: the symbols preceding the current suffixes, and the new suffixes' LCP values."""
    num_strings = columns.shape[1]
    order = np.arange(num_strings)
    lcp = np.zeros(num_strings + 1, SYMBOL)
    for column in columns[::-1]:
        bwt_segment = column.take(order)
        permutation = np.argsort(bwt_segment, kind="stable")
        order = order.take(permutation)
        first_symbols = bwt_segment.take(permutation)
        extends_prefix = (first_symbols[1:] == first_symbols[:-1]) & (
            first_symbols[1:] != END_MARKER
        )
        lcp[1:num_strings] = (
            np.minimum.reduceat(lcp, permutation + 1)[:-1] + 1
        ) * extends_prefix
        bwt_file.write(bwt_segment.tobytes())
        lcp_file.write(lcp.tobytes())


def read_index_segments(
    num_strings: int, bwt_file: BinaryIO, lcp_file: BinaryIO
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Read the index segments of ``num_strings`` strings, last column first.

    Yields the string indices sorted by their suffix starting at that column, and each suffix's LCP with
    its predecessor. The LCP array has an extra trailing zero.
    """
    order = np.arange(num_strings)
    while bwt_segment := bwt_file.read(num_strings * SYMBOL.itemsize):
        order = order.take(
            np.argsort(np.frombuffer(bwt_segment, SYMBOL), kind="stable")
        )
        yield order, np.frombuffer(
            lcp_file.read((num_strings + 1) * SYMBOL.itemsize), SYMBOL
        )
