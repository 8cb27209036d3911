"""Words and hashes of whole Arrow batches of text at once, as numpy arrays.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return; in UTF-8 these bytes never occur inside another
character.  Batches are cut into parts of a bounded number of bytes first, so
memory follows the part, or the longest single text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PART_BYTES = 1 << 21

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that close inputs give unrelated outputs."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def multipliers(n: int, seed: int) -> np.ndarray:
    """The first ``n`` odd 64-bit multipliers of a seed."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 40)) | np.uint64(1)


_LONG_SPAN = 4096
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def parts(batch: pa.RecordBatch, column: str, most: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``most`` bytes of text, each with at least one row."""
    if not batch.num_rows:
        return
    _, bounds = utf8(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + most, side="right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column without NULLs, and where each text starts and ends in them."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], (bounds - bounds[0]).astype(np.int64)


@dataclass
class Words:
    """The words of several texts in order; ``first[i]:first[i + 1]`` are those of text ``i``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.start, self.end)


def words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of every text; ``lower`` turns A-Z, and nothing else, into a-z."""
    data, bounds = utf8(texts)
    if lower:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    edges = np.zeros(len(data) + 1, bool)
    edges[bounds] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    start = np.flatnonzero(after & (~before | edges))
    end = np.flatnonzero(before & (~after | edges))
    return Words(data, start, end, np.searchsorted(start, bounds))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, reading eight bytes of every span at a time."""
    out = mix((end - start).astype(np.uint64) + np.uint64(1))
    eight = np.ndarray(len(data) + 1, "<u8", np.concatenate((data, np.zeros(8, np.uint8))), strides=(1,))
    long = end - start > _LONG_SPAN
    for i in np.flatnonzero(long):
        out[i] = int.from_bytes(hashlib.blake2b(data[start[i] : end[i]], digest_size=8).digest(), "little")
    left = np.flatnonzero(~long & (end > start))
    at = start[left]
    while len(left):
        rest = end[left] - at
        value = out[left] ^ (eight[at] & _FIRST_BYTES[np.minimum(rest, 8)])
        value *= np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
        out[left] = value
        more = rest > 8
        left, at = left[more], at[more] + 8
    return mix(out)


def windows(values: np.ndarray, first: np.ndarray, n: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` consecutive values of one text, and the position of each window's first value."""
    if len(values) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    many = len(values) - n + 1
    out = np.zeros(many, np.uint64)
    for k, m in enumerate(multipliers(n, seed)):
        out += values[k : k + many] * m
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(text[:many] == text[n - 1 :])
    return mix(out[at]), at
