"""Document fingerprints from prefix polynomial hashes.

The prefix array of a text holds, for each position, the polynomial hash of all before it. Two
subtractions then tell whether any two spans are equal, and a binary search over such comparisons
finds how far two texts agree from given positions. A fingerprint is built from the same array:
the hashes of all spans of ``SPAN`` characters, shorter at the text's end, are dealt to ``PLACES`` places
by their value, and each place keeps its smallest. The share of places on which two fingerprints agree estimates the
share of spans that their texts have in common.
"""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.llm.common import with_columns

PRIMES = (2_147_483_629, 2_147_483_587)
BASES = (1_103_515_245, 1_299_709_873)
SPAN = 12
PLACES = 64
_NONE = 0xFFFF


@functools.cache
def _powers(which: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a base modulo its prime, and of its inverse, 2**bits of each, by doubling."""
    out = []
    prime = PRIMES[which]
    for base in (BASES[which], pow(BASES[which], -1, prime)):
        row = np.ones(1 << bits, np.uint64)
        for k in range(bits):
            half = 1 << k
            row[half : 2 * half] = row[:half] * np.uint64(pow(base, half, prime)) % np.uint64(prime)
        out.append(row)
    return out[0], out[1]


class PrefixHashes:
    """A text's prefix array modulo one or both primes."""

    def __init__(self, text: str, primes: int = 2):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.length, self.rows = len(codes), []
        for k in range(primes):
            power, inverse = _powers(k, max(16, int(self.length + 1).bit_length()))
            sums = np.zeros(self.length + 1, np.uint64)
            # Terms are below 2**31, so their sum stays exact for texts of up to 2**33 characters.
            np.cumsum(codes * power[: self.length] % np.uint64(PRIMES[k]), out=sums[1:])
            self.rows.append((sums, inverse, np.uint64(PRIMES[k])))

    def span(self, start, stop, which: int = 0):
        """Hash of [start, stop), wherever in a text it stands; positions may be arrays."""
        sums, inverse, prime = self.rows[which]
        return (sums[stop] - sums[start]) % prime * inverse[start] % prime

    def equal(self, start: int, other: "PrefixHashes", at: int, length: int) -> bool:
        return all(self.span(start, start + length, k) == other.span(at, at + length, k) for k in range(len(self.rows)))

    def extension(self, start: int, other: "PrefixHashes", at: int) -> int:
        """Length of the longest common span from ``start`` here and ``at`` in the other text."""
        low, high = 0, min(self.length - start, other.length - at)
        while low < high:
            middle = (low + high + 1) // 2
            if self.equal(start, other, at, middle):
                low = middle
            else:
                high = middle - 1
        return low

    def fingerprint(self) -> str:
        """64 places of 16 bits, then the whole text's length and hashes, as hexadecimal digits."""
        places = np.full(PLACES, _NONE, np.uint64)
        if self.length:
            starts = np.arange(self.length)
            spread = np.sort(self.span(starts, np.minimum(starts + SPAN, self.length)) * np.uint64(0x9E3779B97F4A7C15))
            edges = np.arange(PLACES, dtype=np.uint64) << np.uint64(58)
            at = np.searchsorted(spread, edges)
            found = spread[np.minimum(at, len(spread) - 1)]
            held = (at < len(spread)) & (found >> np.uint64(58) == np.arange(PLACES, dtype=np.uint64))
            # A smallest value lies near its place's edge; its low bits tell values apart.
            low = (found * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(48)) % np.uint64(_NONE)
            places = np.where(held, low, places)
        whole = "".join(f"{int(self.span(0, self.length, k)):08x}" for k in range(len(self.rows)))
        return places.astype(">u2").tobytes().hex() + f"{self.length:08x}" + whole


def fingerprints(docs: DataFrame, text: str = "text", more: tuple[str, ...] = ()) -> DataFrame:
    """Add ``n_chars`` and ``fingerprint`` of the column ``text``.

    ``more`` names further text columns: each gets ``<name>_fingerprint`` and ``<name>_shared``, how
    many characters from the start it has in common with ``text``. A null text counts as empty,
    and equal texts have equal fingerprints. Existing columns of these names are replaced, all
    others are kept. Every text is read whole; nothing is shuffled.
    """
    made = ["n_chars", "fingerprint", *[f"{c}_{kind}" for c in more for kind in ("fingerprint", "shared")]]

    def make(batch):
        import pyarrow as pa

        out: list[list] = [[] for _ in made]
        columns = [batch.column(batch.schema.get_field_index(c)) for c in (text, *more)]
        for row in range(batch.num_rows):
            first = PrefixHashes(columns[0][row].as_py() or "")
            found = [first.length, first.fingerprint()]
            for column in columns[1:]:
                other = PrefixHashes(column[row].as_py() or "")
                found += [other.fingerprint(), first.extension(0, other, 0)]
            for values, value in zip(out, found):
                values.append(value)
        return [pa.array(v, pa.string() if c.endswith("fingerprint") else pa.int64()) for c, v in zip(made, out)]

    types = ", ".join(f"{c} {'string' if c.endswith('fingerprint') else 'bigint'}" for c in made)
    return with_columns(docs, types, make)


def likeness(a: Column, b: Column) -> Column:
    """Share of places on which two fingerprints agree, of those that either fills; 1 for equal ones."""
    places = F.sequence(F.lit(0), F.lit(PLACES - 1))
    at = lambda c, i: F.substr(c, i * 4 + 1, F.lit(4))
    none = F.lit(f"{_NONE:04x}")
    filled = F.size(F.filter(places, lambda i: (at(a, i) != none) | (at(b, i) != none)))
    same = F.size(F.filter(places, lambda i: (at(a, i) == at(b, i)) & (at(a, i) != none)))
    return F.when(a == b, 1.0).when(filled == 0, 1.0).otherwise(same / filled).cast("double")
