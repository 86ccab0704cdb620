"""Words of many texts as numpy arrays, found and hashed without a Python loop."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
# Fixed random values: one per byte, and an odd base whose powers weigh the bytes of a word.
BYTE_VALUES = np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15 & ~7 | 3)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
# Bytes hashed at once.
BLOCK = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


class Words:
    """The words of an array of texts: runs of bytes other than ``separators``, by default ASCII white space.

    ``starts`` and ``ends`` are byte positions in ``data``, and ``first`` holds the
    index of each text's first word, with the number of words at the end.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray = SPACES):
        if texts.offset:
            texts = pa.concat_arrays([texts])
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[: len(texts) + 1]
        self.data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: offsets[-1]]
        inside = ~separators[self.data]
        if texts.null_count:
            for i in np.flatnonzero(texts.is_null().to_numpy(zero_copy_only=False)):
                inside[offsets[i]:offsets[i + 1]] = False
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        cuts = offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(inside))]
        opens[cuts] = inside[cuts]
        closes[cuts - 1] = inside[cuts - 1]
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, offsets)

    def of(self, text: int) -> list[bytes]:
        """The words of one text."""
        begin, end = self.first[text:text + 2]
        return self.data[self.starts[begin]:self.ends[end - 1]].tobytes().split() if end > begin else []

    def coded(self) -> tuple[pa.Array, np.ndarray]:
        """The distinct words as an array of bytes, and each word's index in it."""
        offsets = np.concatenate(([0], np.cumsum(self.ends - self.starts))).astype(np.int64)
        edges = np.zeros(len(self.data) + 1, np.int8)
        edges[self.starts] += 1
        edges[self.ends] -= 1
        letters = self.data[np.cumsum(edges[:-1], dtype=np.int8).astype(bool)]
        words = pa.Array.from_buffers(pa.large_binary(), len(self.starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
        coded = words.dictionary_encode()
        return coded.dictionary, coded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        result = np.empty(len(self.starts), np.uint64)
        at = 0
        while at < len(result):
            begin = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, begin + BLOCK, side="right")))
            data = self.data[begin:self.ends[to - 1]]
            total = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(BYTE_VALUES[data] * _powers(BASE, len(data)), out=total[1:])
            starts = self.starts[at:to] - begin
            result[at:to] = mix((total[self.ends[at:to] - begin] - total[starts])
                                * _powers(INVERSE, len(data))[starts])
            at = to
        return result


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` words from each position; positions near the end hold no meaning.

    Runs of 1, 2, 4 ... words are combined, so the work grows with the logarithm of ``length``.
    """
    result, done, power, size = None, 0, words, 1
    while True:
        if length & size:
            result = power if result is None else _join(result, power, done)
            done += size
        size *= 2
        if size > length:
            return result
        power = _join(power, power, size // 2)


def _join(left: np.ndarray, right: np.ndarray, distance: int) -> np.ndarray:
    joined = left * np.uint64(0xD6E8FEB86659FD93)
    joined[: len(joined) - distance] += right[distance:]
    return mix(joined)
