"""Token counts that follow edits without encoding a document again.

A byte-pair tokenizer first splits a text into pieces by a pattern and then encodes each piece on
its own. A document's pieces are kept in leaves of ``LEAF`` pieces, each with its number of
characters and tokens, under a tree of sums. An edit finds its leaf by descending the sums. From the
leaf before it, text is split again until a split meets an old border between leaves; from there on
the old pieces hold, because a split depends on nothing before it. Only those leaves are encoded,
and only the sums above them change.
"""

from __future__ import annotations

import base64
import functools

from pyspark.sql import DataFrame, SparkSession

from logtide.llm.common import with_columns

LEAF = 32
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
TREE = "leaf_chars array<int>, leaf_tokens array<int>, n_tokens bigint"
KNOWN_PIECES = 500_000


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """A vocabulary file of (base64 piece, rank) lines, from any store that Spark reads; a few megabytes."""
    return "\n".join(r.value for r in spark.read.text(path).collect()).encode()


@functools.cache
def _encoder(ranks: bytes, pattern: str):
    import regex
    import tiktoken

    pieces = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
    encoding = tiktoken.Encoding("pieces", pat_str=pattern, mergeable_ranks=pieces, special_tokens={})
    return regex.compile(pattern), _Counts(encoding)


class _Counts(dict):
    """Tokens of a piece, remembered for pieces seen before."""

    def __init__(self, encoding):
        super().__init__()
        self.encoding = encoding

    def __missing__(self, piece: str) -> int:
        if len(self) >= KNOWN_PIECES:
            self.clear()
        n = self[piece] = len(self.encoding.encode_ordinary(piece))
        return n


class TokenTree:
    """A text with the sums of characters and tokens over its leaves."""

    def __init__(self, text: str, chars: list[int], tokens: list[int], pattern, counts):
        self.text, self.pattern, self.counts, self.encoded = text, pattern, counts, 0
        self._build(chars, tokens)

    @classmethod
    def of(cls, text: str, pattern, counts) -> "TokenTree":
        tree = cls(text, [], [], pattern, counts)
        tree._build(*tree._leaves(pattern.findall(text)))
        return tree

    def _leaves(self, pieces: list[str]) -> tuple[list[int], list[int]]:
        counts, groups = self.counts, [pieces[k : k + LEAF] for k in range(0, len(pieces), LEAF)]
        return [sum(map(len, g)) for g in groups], [sum(map(counts.__getitem__, g)) for g in groups]

    def _build(self, chars: list[int], tokens: list[int]) -> None:
        self.leaves = len(chars)
        self.size = 1 << max(0, self.leaves - 1).bit_length()
        self.sums = []
        for values in (chars, tokens):
            row = [0] * self.size + values + [0] * (self.size - self.leaves)
            for k in range(self.size - 1, 0, -1):
                row[k] = row[2 * k] + row[2 * k + 1]
            self.sums.append(row)

    @property
    def tokens(self) -> int:
        return self.sums[1][1]

    def leaf(self, position: int) -> tuple[int, int]:
        """The leaf that holds a position, and where it starts."""
        chars, k, start = self.sums[0], 1, 0
        while k < self.size:
            k *= 2
            if position >= start + chars[k] and chars[k + 1]:
                start += chars[k]
                k += 1
        return k - self.size, start

    def edit(self, start: int, length: int, new: str) -> None:
        """Replace ``length`` characters from ``start``; both are cut to the text."""
        start = min(max(start, 0), len(self.text))
        length = min(max(length, 0), len(self.text) - start)
        self.text = self.text[:start] + new + self.text[start + length :]
        chars, size = self.sums[0], self.size
        first, at = self.leaf(start)
        while first > 0:  # the piece before may now go on
            first -= 1
            at -= chars[size + first]
            if chars[size + first]:
                break
        last, border = self.leaf(start + length)
        border += chars[size + last] + len(new) - length
        pieces, reached = [], start + len(new)
        for found in self.pattern.finditer(self.text, at):
            pieces.append(found.group())
            end = found.end()
            while border < end and last + 1 < self.leaves:
                last += 1
                border += chars[size + last]
            if end == border and end >= reached and last + 1 < self.leaves:
                break
        else:
            last = self.leaves - 1
        made = self._leaves(pieces)
        self.encoded += sum(made[0])
        slots = last + 1 - first
        if len(made[0]) > slots:
            self._build(*[row[size : size + first] + new_leaves + row[size + last + 1 : size + self.leaves]
                          for row, new_leaves in zip(self.sums, made)])
            return
        for row, new_leaves in zip(self.sums, made):
            row[size + first : size + last + 1] = new_leaves + [0] * (slots - len(new_leaves))
            low, high = (size + first) // 2, (size + last) // 2
            while low:
                for k in range(low, high + 1):
                    row[k] = row[2 * k] + row[2 * k + 1]
                low, high = low // 2, high // 2

    def state(self) -> tuple[list[int], list[int], int]:
        kept = [k for k in range(self.size, self.size + self.leaves) if self.sums[0][k]]
        return [self.sums[0][k] for k in kept], [self.sums[1][k] for k in kept], self.tokens


def _arrays(rows, types):
    import pyarrow as pa

    return [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(types), types)]


def count_tokens(docs: DataFrame, ranks: bytes, text: str = "text", pattern: str = PATTERN) -> DataFrame:
    """Add ``n_tokens`` and the leaves of each text (``leaf_chars``, ``leaf_tokens``), to be kept for edits.

    A null text has no token. Columns of these names are replaced. Texts are read whole.
    """
    at = docs.columns.index(text)

    def make(batch):
        import pyarrow as pa

        split, counts = _encoder(ranks, pattern)
        rows = [TokenTree.of(t.as_py() or "", split, counts).state() for t in batch.column(at)]
        return _arrays(rows, [pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int64()])

    return with_columns(docs, TREE, make)


def apply_edits(counted: DataFrame, ranks: bytes, edits: str = "edits", text: str = "text", pattern: str = PATTERN) -> DataFrame:
    """Apply each row's edits to its text, leaves and token count; add ``chars_encoded``.

    ``edits`` is an array of (start, length, text), applied in order, each to the result of the one
    before; positions count code points and are cut to the text. Null arrays and null edits change
    nothing, a null replacement is empty. ``chars_encoded`` tells how much text was encoded for them.
    """
    columns = [counted.columns.index(c) for c in (text, "leaf_chars", "leaf_tokens", edits)]

    def make(batch):
        import pyarrow as pa

        split, counts = _encoder(ranks, pattern)
        rows = []
        texts, chars, tokens, changes = (batch.column(i) for i in columns)
        for k in range(batch.num_rows):
            tree = TokenTree(texts[k].as_py() or "", chars[k].as_py() or [], tokens[k].as_py() or [], split, counts)
            for change in changes[k].as_py() or []:
                if change:
                    start, length, new = change.values()
                    tree.edit(start or 0, length or 0, new or "")
            rows.append((tree.text, *tree.state(), tree.encoded))
        return _arrays(rows, [pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int64(), pa.int64()])

    return with_columns(counted, f"{text} string, {TREE}, chars_encoded bigint", make)

