"""Texts as arrays of code points, so that one numpy call works on many documents at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd

#: Characters handled at once. Longer texts are handled whole, alone.
SLICE = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def slices(frames: Iterator[pd.DataFrame], column: str = "text", size: int = SLICE) -> Iterator[pd.DataFrame]:
    """The same rows in frames of at most ``size`` characters, or of one row. Null texts weigh nothing."""
    for frame in frames:
        part = frame[column].str.len().fillna(0).cumsum().to_numpy(dtype="int64") // size
        for rows in np.split(np.arange(len(frame)), np.flatnonzero(np.diff(part)) + 1):
            if len(rows):
                yield frame.iloc[rows].reset_index(drop=True)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the differences between 64-bit numbers over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(base: int, length: int) -> np.ndarray:
    factors = np.full(length, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def powers(base: int, length: int) -> np.ndarray:
    """1, base, base ** 2, ... in 64 bits; lengths are rounded up so that few are computed."""
    return _powers(base, 1 << max(20, int(length).bit_length()))[:length]


@lru_cache(maxsize=4)
def character_class(kind: Callable[[str], bool]) -> np.ndarray:
    """For every code point, whether ``kind`` (such as ``str.isalnum``) holds."""
    return np.fromiter((kind(chr(c)) for c in range(0x110000)), dtype=bool, count=0x110000)


class Characters:
    """Several texts, one after another, with one space before each and at the end.

    ``codes`` holds the code points, ``starts`` and ``ends`` say where each text lies.
    """

    def __init__(self, texts: list[str]):
        joined = " " + " ".join(texts) + " "
        self.codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        self.starts = np.cumsum(lengths + 1) - lengths
        self.ends = self.starts + lengths

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Number of the text that holds each position."""
        return np.searchsorted(self.starts, positions, side="right") - 1

    def runs(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of characters for which ``members`` holds."""
        inside = members[self.codes].astype(np.int8)
        edges = np.flatnonzero(np.diff(inside, prepend=0, append=0))
        return edges[0::2], edges[1::2]

    @property
    def sums(self) -> np.ndarray:
        """Prefix sums of code point times base ** position, from which any span's hash follows."""
        if not hasattr(self, "_sums"):
            terms = (self.codes.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(self.codes))
            self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
        return self._sums

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of spans; equal strings have equal hashes wherever they lie."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        shift = powers(_INVERSE, len(self.codes) + 1)
        return mixed((self.sums[ends] - self.sums[starts]) * shift[starts])
