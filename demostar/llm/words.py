"""Words of whole Arrow batches as 64-bit hashes, found in the UTF-8 bytes without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C17
WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])


def _byte_codes(separators: bytes, lower: bool = True) -> np.ndarray:
    """A random code per byte, 0 for separators; A-Z share the codes of a-z. UTF-8 keeps bytes from 0x80 apart."""
    codes = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if lower:
        codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


#: Words between white space.
BY_SPACE = _byte_codes(WHITESPACE)
#: Words of ASCII letters, digits and any character outside ASCII.
ALPHANUMERIC = _byte_codes(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]).translate(None, bytes(range(65, 91))))


class Words(NamedTuple):
    """`first[i]:first[i + 1]` are the words of row i; `start` and `end` are byte positions in `data`."""

    data: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = max(PIECE + 1, 1 << (n - 1).bit_length())
        for k, base in enumerate((MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows end to end and the n + 1 row offsets; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(column: pa.Array, codes: np.ndarray = BY_SPACE) -> Words:
    """Hash every word of every row. Works through pieces of about 1 MB that end between words, so memory stays bounded."""
    data, offsets = text_bytes(column)
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    parts: list[tuple[np.ndarray, ...]] = []
    at = 0
    while at < len(data):
        stop = min(len(data), at + PIECE)
        while stop < len(data):
            back = np.flatnonzero((codes[data[at:stop]] == 0) | breaks[at + 1 : stop + 1])
            if len(back):
                stop = at + int(back[-1]) + 1
                break
            stop = min(len(data), at + 2 * (stop - at))
        code = codes[data[at:stop]]
        inside = code != 0
        before = np.empty_like(inside)
        before[0] = False
        before[1:] = inside[:-1]
        after = np.empty_like(inside)
        after[-1] = False
        after[:-1] = inside[1:]
        start = np.flatnonzero(inside & (~before | breaks[at:stop]))
        end = np.flatnonzero(inside & (~after | breaks[at + 1 : stop + 1])) + 1
        power, inverse = power_tables(len(code) + 1)
        total = np.zeros(len(code) + 1, np.uint64)
        np.cumsum(code * power[: len(code)], out=total[1:])
        parts.append((mixed((total[end] - total[start]) * inverse[start]), start + at, end + at))
        at = stop
    hashes, start, end = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 2)
    return Words(data, hashes, start, end, np.searchsorted(start, offsets))


def slices(column: pa.Array, most_bytes: int) -> Iterator[pa.Array]:
    """The rows in order, in slices of at most `most_bytes` of text; a longer text is a slice of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets = text_bytes(column)
    at = 0
    while at < len(column):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, side="right")) - 1)
        yield column.slice(at, stop - at)
        at = stop
