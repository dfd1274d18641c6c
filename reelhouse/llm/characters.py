"""Convert text to arrays of Unicode code points."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np

SPACE = ord(" ")


def code_points(text: str, categories: str) -> np.ndarray:
    """Return the code points, replacing those outside the major Unicode ``categories`` (e.g. ``"LN"``) with spaces."""
    return _code_point_lookup(categories).take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32)
    )


@cache
def _code_point_lookup(categories: str) -> np.ndarray:
    codes = range(sys.maxunicode + 1)
    return np.fromiter(
        (c if unicodedata.category(chr(c))[0] in categories else SPACE for c in codes),
        np.uint32,
    )
