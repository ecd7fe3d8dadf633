"""Vectorised words of Arrow text columns: 64-bit word hashes and shingles.

A word is a run of characters other than space and ``\\x09-\\x0D``, with ASCII
letters lower-cased. Texts are cut into slices of a few megabytes, so temporary
arrays stay small whatever the batch holds; a text is never cut.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
SEED = 20240607
_ROOT = np.uint64(0x9E3779B97F4A7C13)


def release_memory() -> None:
    """Give memory that Python, Arrow and the C library keep for later back to the system.

    Workers are reused, and what a task leaves in them adds up next to the JVM.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def sliced(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so what a task makes of a batch stays small.

    The tables of a worker's last task are dropped before this task builds its own.
    """
    release_memory()
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    release_memory()


class Words(NamedTuple):
    """Words of consecutive texts; text ``i`` has words ``ptr[i]:ptr[i+1]``."""

    first_row: int
    ptr: np.ndarray
    hashes: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def is_space() -> np.ndarray:
    mask = np.zeros(256, bool)
    mask[[0x20, *range(0x09, 0x0E)]] = True
    return mask


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Lower-casing table of bytes, and a random 64-bit number for each byte (0 for white space)."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    value = np.random.default_rng(SEED).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    value = value[lower]
    value[is_space()] = 0
    return lower, value


_powers = np.ones(1, np.uint64)


def _power_table(size: int) -> np.ndarray:
    global _powers
    if len(_powers) < size:
        steps = np.full(max(size, 4096), _ROOT, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, offsets, bytes) of runs of whole texts; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, offsets[row : end + 1] - offsets[row], data[offsets[row] : offsets[end]]
        row = end


def words(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """Hashed words of every text, slice by slice."""
    space = is_space()
    _, value = _tables()
    for row, offsets, data in utf8_slices(texts, slice_bytes):
        if not len(data):
            yield Words(row, np.zeros(len(offsets), np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), data)
            continue
        inside = ~space[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        opening = offsets[:-1][offsets[:-1] < len(data)]
        first[opening] = inside[opening]
        starts = np.flatnonzero(first)
        ptr = np.searchsorted(starts, offsets)
        if not len(starts):
            yield Words(row, ptr, np.zeros(0, np.uint64), np.zeros(0, np.int64), data)
            continue
        # Offset of each byte from the start of its word; white space after a word adds 0 to the sum.
        lengths = np.diff(starts, append=len(data))
        within = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
        part = value[data[starts[0] :]] * _power_table(int(lengths.max()))[within]
        hashes = mix(np.add.reduceat(part, starts - starts[0]))
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        closing = offsets[1:][offsets[1:] > 0] - 1
        last[closing] = inside[closing]
        yield Words(row, ptr, hashes, np.flatnonzero(last) + 1, data)


def shingles(found: Words, size: int = 5) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text of ``found``.

    A text of fewer words than ``size`` has its whole sequence as one shingle; a
    text without words has none.
    """
    h = found.hashes
    scale = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    count = max(0, len(h) - size + 1)
    rolled = np.zeros(count, np.uint64)
    for j in range(size):
        rolled += h[j : j + count] * scale[j]
    rolled = mix(rolled)
    for a, b in zip(found.ptr[:-1].tolist(), found.ptr[1:].tolist()):
        if b - a >= size:
            yield np.unique(rolled[a : b - size + 1])
        elif b > a:
            yield mix((h[a:b] * scale[: b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield h[:0]
