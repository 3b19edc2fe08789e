"""Words and spans of many texts at once, hashed as byte arrays.

Texts arrive as Arrow columns. Their bytes are taken in blocks of about a megabyte, and one pass of
array operations hashes every word of a block: a prefix array of the polynomial hash gives the hash
of any span by one subtraction. Arithmetic is modulo 2**64, with a random number for each byte.
"""

from __future__ import annotations

import functools

import numpy as np

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_IN_WORDS = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


@functools.cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, 2**bits of each."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        row = np.full(1 << bits, base, np.uint64)
        row[0] = 1
        out.append(np.multiply.accumulate(row))
    return out[0], out[1]


@functools.cache
def _letters() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class SpanHashes:
    """The hash of any span of a byte array."""

    def __init__(self, data: np.ndarray):
        self.power, self.inverse = _powers(max(20, int(len(data) + 1).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_letters()[data] * self.power[: len(data)], out=self.sums[1:])

    def of(self, starts, stops) -> np.ndarray:
        return mix((self.sums[stops] - self.sums[starts]) * self.inverse[starts] + (stops - starts).astype(np.uint64))


def text_blocks(column, limit: int = BLOCK_BYTES):
    """Runs of a string column's rows, of about ``limit`` bytes: (first row, bytes, offsets).

    A null text has no bytes. One text longer than the limit is a block of its own.
    """
    import pyarrow as pa

    if len(column) == 0:
        return
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if large else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
        yield row, data[at[row] : at[stop]], at[row : stop + 1] - at[row]
        row = stop


def words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and stop of every word of a block, and each text's range of them (as offsets).

    Words are what lies between ASCII white space, or other bytes if ``between`` marks them; none crosses from one text to the next.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~between[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
    stops = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
    return starts, stops, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of each text, and each text's range of them.

    A text of fewer words has one shingle of all its words, and none if it has no word.
    """
    counts = np.diff(offsets)
    full = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(full)])
    text = np.repeat(np.arange(len(counts)), full)
    start = offsets[text] + np.arange(out[-1]) - out[text]
    left = offsets[text + 1] - start
    total = np.zeros(len(start), np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        total = mix(total + np.where(k < left, padded[start + k], np.uint64(k + 1)))
    return total, out
