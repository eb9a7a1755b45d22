"""Vectorised word, shingle and window hashes over batches of texts.

A word is a run of bytes other than the six ASCII white-space characters
(space and U+0009 to U+000D).  Texts arrive as Arrow string columns; their
UTF-8 bytes are hashed in place with NumPy, so no Python object is made per
word.  All arithmetic is modulo 2**64, where an odd base has an inverse; a
polynomial prefix sum then gives the hash of any run in constant time
(Rabin-Karp).  Texts are handled in blocks of a quarter megabyte, which bounds
the memory by the block or the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]


class Words(NamedTuple):
    """Words of the texts ``first .. first + len(bounds) - 1`` of a batch.

    ``hashes`` holds one value per word, text after text; the words of text
    ``i`` of the block are ``hashes[bounds[i]:bounds[i + 1]]``.  ``starts``
    and ``ends`` are the words' byte positions in ``data``, and ``offsets``
    the texts' own."""

    first: int
    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit over all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


@lru_cache(maxsize=4)
def _tables(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(base, size), _powers(pow(base, -1, 1 << 64), size)


def power_tables(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse, at least ``count`` of each."""
    return _tables(base, max(BLOCK_BYTES * 2, 1 << max(count - 1, 1).bit_length()))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of a string column; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return offsets, np.frombuffer(data or b"", dtype=np.uint8)


def blocks_of_words(
    column: pa.Array, fold_case: bool = False, separators: np.ndarray = _IS_SPACE
) -> Iterator[Words]:
    """The words of every text of a column, a block of texts at a time.

    ``fold_case`` treats A-Z as a-z; other letters stay as they are.  Words end at
    the bytes for which ``separators`` is true, white space if not told."""
    if len(column) == 0:
        return
    offsets, data = text_buffers(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield _words(first, offsets[first : last + 1], data, fold_case, separators)
        first = last


def _words(first: int, offsets: np.ndarray, data: np.ndarray, fold_case: bool, separators: np.ndarray) -> Words:
    low, high = int(offsets[0]), int(offsets[-1])
    data, offsets = data[low:high], offsets - low
    size = high - low
    inside = np.zeros(size + 1, dtype=bool)
    np.logical_not(separators[data], out=inside[:size])
    opens = inside[:size].copy()
    opens[1:] &= ~inside[: size - 1] if size else opens[1:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[edges] = inside[edges]
    closes = inside[:size] & ~inside[1 : size + 1]
    closes[edges[1:] - 1] = inside[edges[1:] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    powers, inverses = power_tables(_BYTE_BASE, size)
    sums = np.zeros(size + 1, dtype=np.uint64)
    values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data]
    np.cumsum(values * powers[:size], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * inverses[starts])
    return Words(first, hashes, np.searchsorted(starts, offsets), starts, ends, data, offsets)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``length`` consecutive values."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    powers, inverses = power_tables(_WORD_BASE, len(hashes))
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * powers[: len(hashes)], out=sums[1:])
    return mixed((sums[length:] - sums[:-length]) * inverses[:count])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` consecutive values, by doubling spans; none if
    there are fewer values."""
    if len(values) < width:
        return values[:0]
    span, least = 1, values
    while span * 2 <= width:
        least = np.minimum(least[: len(least) - span], least[span:])
        span *= 2
    rest = width - span
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
