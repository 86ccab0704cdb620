"""Code points of text as numpy arrays, for per-character work inside tasks."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

CODE_POINTS = 0x110000


def code_points(text: str) -> np.ndarray:
    """The code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


@lru_cache(maxsize=None)
def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(CODE_POINTS)), bool, CODE_POINTS)


@lru_cache(maxsize=None)
def letters_and_digits() -> np.ndarray:
    """For each code point, whether it is a letter or stands for a number."""
    return np.fromiter((chr(c).isalnum() for c in range(CODE_POINTS)), bool, CODE_POINTS)


@lru_cache(maxsize=None)
def capitals() -> np.ndarray:
    """For each code point, whether it is a capital letter."""
    return np.fromiter((chr(c).isupper() for c in range(CODE_POINTS)), bool, CODE_POINTS)


@lru_cache(maxsize=None)
def table_of(characters: str) -> np.ndarray:
    """For each code point, whether it is one of ``characters``."""
    table = np.zeros(CODE_POINTS, bool)
    table[code_points(characters)] = True
    return table
