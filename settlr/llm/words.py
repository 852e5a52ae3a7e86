"""Words of a text and 64-bit codes for them, shared by the corpus operators.

A word is a run of characters other than the ASCII space, tab, line feed,
vertical tab, form feed and carriage return.  ``bytes.split`` uses exactly
these separators, so texts are handled as UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

#: The same words as a regular expression for Spark's functions.
WORD = r"[^\x20\x09-\x0D]+"

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


class WordCodes(dict):
    """Maps words to 64-bit hashes and remembers the first ``limit`` of them."""

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        code = xxh3_64_intdigest(word)
        if len(self) < self.limit:
            self[word] = code
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


_KEPT: dict[str, object] = {}


def kept[T](name: str, make: Callable[[], T]) -> T:
    """An object that later tasks of a worker process find again, until another one is asked for.

    Only one is kept, so that a process that works for many operators does not gather all they remember.
    """
    if name not in _KEPT:
        _KEPT.clear()
        _KEPT[name] = make()
    return _KEPT[name]


def word_codes() -> WordCodes:
    """The process's codes; later tasks find them filled."""
    return kept("word codes", WordCodes)


def slices(batches: Iterator[pa.RecordBatch], size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``size`` bytes of text; a longer text is not cut."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        number = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(a, b - a)


def texts(batch: pa.RecordBatch | pa.Table, name: str = "text") -> list[bytes]:
    """A string column as UTF-8 bytes, NULL as the empty text."""
    column = batch.column(name)
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def mixed(codes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit codes, one to one."""
    codes = (codes ^ (codes >> np.uint64(32))) * _ODD[0]
    codes = (codes ^ (codes >> np.uint64(29))) * _ODD[1]
    return codes ^ (codes >> np.uint64(32))


def window_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit code for every ``width`` consecutive words; empty for shorter texts."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = codes[:n].copy()
    for k in range(1, width):
        total *= _ODD[2]
        total += codes[k:k + n]
    return mixed(total)


def shingles(codes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct window codes; a shorter text is one window as a whole, an empty one has none."""
    if not len(codes):
        return codes
    return np.unique(window_codes(codes, min(width, len(codes))))
