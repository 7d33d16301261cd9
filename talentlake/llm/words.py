"""Vectorised word hashing over Arrow columns of text.

A batch of texts is one run of UTF-8 bytes. Word limits, word hashes and hashes of word runs come
from array operations over that run, a few megabytes at a time, so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_class(inside) -> np.ndarray:
    """A table of 256 flags: which bytes belong to a word."""
    table = np.zeros(256, dtype=bool)
    table[list(inside)] = True
    return table


#: Words are runs of anything but the space and the control characters from tab to carriage return.
NON_SPACE = byte_class(b for b in range(256) if b != 0x20 and not 0x09 <= b <= 0x0D)
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = byte_class([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTER = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest block seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up = np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, _BASE, dtype=np.uint64))])
            self.down = np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, _INVERSE, dtype=np.uint64))])
        return self.up[:n], self.down[:n]


_powers = _Powers()


@dataclass
class Words:
    """The words of some consecutive rows: their hashes, byte limits, and where each row's words begin."""

    first_row: int
    rows: int
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    limits: np.ndarray
    text: np.ndarray
    text_at: np.ndarray

    def of(self, row: int) -> slice:
        return slice(int(self.limits[row]), int(self.limits[row + 1]))


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string array; a null is an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return at.astype(np.int64), raw


def word_blocks(texts: pa.Array, inside: np.ndarray, block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """Split texts into hashed words, lower-casing A-Z, a block of whole rows at a time.

    A block holds about ``block_bytes`` of text, or one row that is longer.
    """
    if not len(texts):
        return
    at, raw = _buffers(texts)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(at, at[row] + block_bytes, side="right")) - 1)
        yield _words(raw[at[row] : at[stop]], at[row : stop + 1] - at[row], row, inside)
        row = stop


def _words(raw: np.ndarray, at: np.ndarray, first_row: int, inside: np.ndarray) -> Words:
    low = _LOWER[raw]
    word = inside[low]
    begins, stops = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    stops[:-1] &= ~word[1:]
    edges = at[(at > 0) & (at < len(raw))]
    begins[edges] = word[edges]
    stops[edges - 1] = word[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    up, down = _powers.of(len(raw) + 1)
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_LETTER[low] * up[:-1], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    return Words(first_row, len(at) - 1, hashes, starts, ends, np.searchsorted(starts, at), raw, at)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, by the position of its first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        out = out * _BASE + hashes[i : i + n]
    return mix(out)


def characters(raw: np.ndarray) -> np.ndarray:
    """Code points that begin before each byte, and their total at the end."""
    counts = np.zeros(len(raw) + 1, dtype=np.int64)
    np.cumsum((raw & 0xC0) != 0x80, out=counts[1:])
    return counts
