"""Words of Arrow text columns as numpy arrays: positions and 64-bit hashes.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. All of these are single bytes in UTF-8, so words
are found on the raw bytes, without building a Python string for each one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes handled at once. The working arrays take about 40 times this much memory;
# a single longer text is handled alone.
CHUNK_BYTES = 1 << 17

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
    if fold_case:
        values[65:91] = values[97:123]
    values[SPACES] = 0
    return values


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}
_powers = {m: np.ones(1, np.uint64) for m in (_MULTIPLIER, _INVERSE)}


def _power(multiplier: int, n: int) -> np.ndarray:
    if len(_powers[multiplier]) < n:
        row = np.full(max(n, CHUNK_BYTES), multiplier, np.uint64)
        row[0] = 1
        row = np.multiply.accumulate(row)
        if n > CHUNK_BYTES:
            return row
        _powers[multiplier] = row
    return _powers[multiplier][:n]


class Chunk(NamedTuple):
    """Consecutive texts of a column. ``texts[i]:texts[i + 1]`` are the bytes of text i."""

    first: int
    data: np.ndarray
    texts: np.ndarray


class Words(NamedTuple):
    """Words of a chunk; ``bounds[i]:bounds[i + 1]`` are the words of text i."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a string column into chunks of whole texts; a null counts as an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        to = min(to, len(column))
        yield Chunk(at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


def words(chunk: Chunk, fold_case: bool = False) -> Words:
    """The words of a chunk. With ``fold_case``, A-Z hash like a-z."""
    data, texts = chunk.data, chunk.texts
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACES[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = texts[(texts > 0) & (texts < len(data))]
    begins[edges] = inside[edges + 1]
    stops[edges - 1] = inside[edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    if len(starts):
        values = _VALUES[fold_case][data] * _power(_MULTIPLIER, len(data))
        hashes = mix(np.add.reduceat(values, starts) * _power(_INVERSE, len(data))[starts])
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(starts, ends, hashes, np.searchsorted(starts, texts))


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` consecutive words, in order."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * np.uint64(_MULTIPLIER) + hashes[i:n + i]
    return mix(total)


def byte_sums(kind: np.ndarray, data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Number of bytes of a kind (a table of 256 flags) in each text."""
    return np.diff(np.concatenate(([0], np.cumsum(kind[data], dtype=np.int64)))[texts])


def row_hashes(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Hashes of the byte rows that start at ``begins``, without their line feeds."""
    if not len(begins):
        return np.zeros(0, np.uint64)
    values = _ROW_VALUES[data] * _power(_MULTIPLIER, len(data))
    return mix(np.add.reduceat(values, begins) * _power(_INVERSE, len(data))[begins])


_ROW_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_INVERSE))
_ROW_VALUES[10] = 0
