"""Benchmark passages in documents, verbatim or reworded, by latent semantic retrieval.

Words are weighted by their inverse document frequency over the whole corpus. A randomised singular
value decomposition of the benchmark's own passages, run as Spark jobs over them, gives a latent
space of half as many dimensions as passages; a larger benchmark has several spaces. Documents are
read in overlapping windows of ``WINDOW`` words. Windows and passages are compared as they lie in
the space, each scaled to length 1 there, so that none is lost for what the space leaves out. A window
whose cosine to a passage reaches ``LEAST_COSINE`` there, and by their own words too, makes a candidate.
Windows with little of their weight on words of the benchmark are spared the projection.

A candidate counts if the longest common subsequence of words of the item and the text around the
window covers ``LEAST_SHARE`` of the item and, for an item with an answer, the answer stands there too.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm import blocks

PLACE_BITS = 18
WINDOW = 32
# Half a window: what is no longer than that lies whole in one of them.
STEP = 16
# Passages that share a latent space, which has half as many dimensions. A longer item has one for itself, no larger.
PASSAGES = 384
# Low enough for short items of which only LEAST_SHARE is left, in a window that holds other text too.
LEAST_COSINE = 0.2
LEAST_SHARE = 0.6
# Items searched for in one pass; a larger benchmark takes more passes.
ITEMS_AT_ONCE = 2_000


def _read(column):
    """Blocks of a string column as (first row, word hashes, ranges), without case and punctuation."""
    import pyarrow.compute as pc

    for row, data, offsets in blocks.text_blocks(pc.utf8_lower(column)):
        starts, stops, ranges = blocks.words(data, offsets, blocks.NOT_IN_WORDS)
        yield row, blocks.SpanHashes(data).of(starts, stops), ranges


def _place(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - PLACE_BITS)).astype(np.int64)


def word_weights(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Inverse document frequency of every hashed word place, over all documents."""
    def run(batches):
        import pyarrow as pa

        seen, texts = np.zeros(1 << PLACE_BITS, np.int64), 0
        for batch in batches:
            texts += batch.num_rows
            for _, hashes, ranges in _read(batch.column(0)):
                places = _place(hashes)
                for start, stop in zip(ranges[:-1], ranges[1:]):
                    seen[places[start:stop]] += 1  # once for each place, however often the text has it
        places = np.append(np.flatnonzero(seen), -1)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(np.append(seen[places[:-1]], texts))], names=["place", "texts"])

    counts = docs.select(F.col(text).cast("string")).mapInArrow(run, "place bigint, texts bigint").groupBy("place").agg(F.sum("texts").alias("texts"))
    found = counts.toArrow()  # at most one row for each place
    places, seen = (found.column(name).to_numpy() for name in ("place", "texts"))
    total = seen[places < 0].sum()
    weights = np.full(1 << PLACE_BITS, np.log(total + 2.0))
    weights[places[places >= 0]] = np.log((total + 2.0) / (seen[places >= 0] + 1.0))
    return weights.astype(np.float32)


def _windows(ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and end of every window; the last one of a text ends with it."""
    counts = np.diff(ranges)
    spare = np.maximum(counts - WINDOW, 0)
    number = np.where(counts > 0, -(-spare // STEP) + 1, 0)
    text = np.repeat(np.arange(len(counts)), number)
    k = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    start = ranges[text] + np.minimum(k * STEP, spare[text])
    return text, start, np.minimum(start + WINDOW, ranges[text + 1])


def _halves(start: np.ndarray, stop: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows as pairs of halves; neighbouring windows share one, which is then there once.

    Returned are the two halves of each window, and for each half which of its ``STEP`` words are
    there and where. A window of no more than one half has an empty one besides.
    """
    words = ranges[-1]
    first, half = np.unique([start, np.where(start + STEP < stop, start + STEP, words)], return_inverse=True)
    end = np.append(ranges, words)[np.searchsorted(ranges, first, "right")]
    at = first[:, None] + np.arange(STEP)
    return half.reshape(2, -1), at < end[:, None], np.minimum(at, words - 1)


def _vectors(places, weights, column_of, start, stop) -> np.ndarray:
    """TF-IDF rows of the windows over the benchmark's places."""
    out = np.zeros((len(start), int(column_of.max()) + 1), np.float32)
    for row, (i, j) in enumerate(zip(start, stop)):
        columns = column_of[places[i:j]]
        known = columns >= 0
        np.add.at(out[row], columns[known], weights[places[i:j]][known])
    return out


def latent_space(items: DataFrame, weights: np.ndarray, column_of: np.ndarray, rank: int = PASSAGES // 2, rounds: int = 2) -> np.ndarray:
    """Orthonormal basis (places x rank) of the leading space of the items' TF-IDF passages.

    Randomised subspace iteration: each round multiplies by the passages' matrix and its transpose,
    summed over Spark's tasks.
    """
    width = int(column_of.max()) + 1
    basis = np.random.default_rng(5).standard_normal((width, min(rank, width))).astype(np.float32)

    def products(batches, basis):
        import pyarrow as pa

        total = np.zeros_like(basis)
        for batch in batches:
            for _, hashes, ranges in _read(batch.column(0)):
                _, start, stop = _windows(ranges)
                for k in range(0, len(start), 500):
                    rows = _vectors(_place(hashes), weights, column_of, start[k : k + 500], stop[k : k + 500])
                    rows = _scaled(rows)
                    total += rows.T @ (rows @ basis)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["part"])

    passages = items.select("text").coalesce(4)
    for _ in range(rounds):
        parts = passages.mapInArrow(lambda batches, basis=basis: products(batches, basis), "part binary").collect()
        total = sum((np.frombuffer(p.part, np.float32).reshape(basis.shape) for p in parts), np.zeros_like(basis))
        basis = _orthonormal(total)
    return basis


def _orthonormal(columns: np.ndarray) -> np.ndarray:
    """Basis of the space of the columns, by their small product matrix; what is only rounding goes."""
    columns = columns.astype(np.float64)
    squares, turned = np.linalg.eigh(columns.T @ columns)
    real = squares > 1e-13 * squares[-1]
    return (columns @ (turned[:, real] / np.sqrt(squares[real]))).astype(np.float32)


def common_words(item: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence, with one bit for each word of the item."""
    places: dict[int, int] = {}
    for k, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << k
    full = left = (1 << len(item)) - 1
    for word in text:
        met = left & places.get(word, 0)
        left = ((left + met) | (left - met)) & full
    return len(item) - left.bit_count()


def _contains(text: list[int], answer: list[int]) -> bool:
    return any(text[k : k + len(answer)] == answer for k in range(len(text) - len(answer) + 1))


def _sharing(items, most: int):
    """Runs of items with at most ``most`` passages together, and their number; a longer item is alone."""
    counts = [np.bincount(_windows(ranges)[0], minlength=len(ranges) - 1) for _, _, ranges in _read(items.column("text").combine_chunks())]
    first = passages = 0
    for k, own in enumerate(np.concatenate(counts).tolist() if counts else []):
        if passages and passages + own > most:
            yield items.slice(first, k - first), passages
            first, passages = k, 0
        passages += own
    if passages:
        yield items.slice(first), passages


def _scaled(rows: np.ndarray) -> np.ndarray:
    """The rows, each scaled to length 1."""
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-6)


class _Search:
    """The items of one latent space, as the tasks need them."""

    def __init__(self, items, weights, column_of, basis):
        import pyarrow as pa

        words = lambda texts: [hashes[ranges[k] : ranges[k + 1]] for _, hashes, ranges in _read(pa.array(texts, pa.string())) for k in range(len(ranges) - 1)]
        self.ids = [i for i, _, _ in items]
        self.items = [w.tolist() for w in words([t for _, t, _ in items])]
        self.distinct = [set(w) for w in self.items]
        self.answers = [w.tolist() for w in words([a or "" for _, _, a in items])]
        self.weights, self.column_of = weights, column_of
        owner, passages = [], []
        for k, w in enumerate(words([t for _, t, _ in items])):
            _, start, stop = _windows(np.array([0, len(w)]))
            rows = _vectors(_place(w), weights, column_of, start, stop)
            owner += [k] * len(rows)
            passages.append(_scaled(rows))
        passages = np.concatenate(passages)
        self.owner, self.passages = np.array(owner), _scaled(passages @ basis).T
        # What each word adds to a text's place in the space, and to its likeness to every passage by words alone.
        # Words that are not the benchmark's have column -1, the last row, and add nothing.
        self.rank = basis.shape[1]
        self.adds = np.concatenate([np.concatenate([basis, passages.T], axis=1), np.zeros((1, self.rank + len(passages)), np.float32)])
        self.most = self.adds[:, self.rank :].max(axis=1).astype(np.float64)

    def find(self, hashes, ranges):
        """(text, item, cosine, share) of every item found in a block of texts."""
        places = _place(hashes)
        weights, columns = self.weights[places], self.column_of[places]
        squares = np.concatenate([[0], np.cumsum(weights.astype(np.float64) ** 2)])
        most = np.concatenate([[0], np.cumsum(weights * self.most[columns])])
        text, start, stop = _windows(ranges)
        least = LEAST_COSINE * np.sqrt(squares[stop] - squares[start])
        # By its words, a window is no more like any passage than if each word stood in the one that it counts most in.
        hopeful = np.flatnonzero((most[stop] - most[start] >= 0.999 * least) & (least > 0))
        best: dict[tuple[int, int], tuple[float, float]] = {}
        for k in range(0, len(hopeful), 200):
            own = hopeful[k : k + 200]
            half, there, at = _halves(start[own], stop[own], ranges)
            # A window lies in the space where the sum of its words does.
            sums = (np.where(there, weights[at], 0)[:, None, :] @ self.adds[columns[at]])[:, 0]
            sums = sums[half[0]] + sums[half[1]]
            cosines = _scaled(sums[:, : self.rank]) @ self.passages
            found = np.flatnonzero((cosines >= LEAST_COSINE) & (sums[:, self.rank :] >= least[own, None]))
            for i, j in zip(*np.divmod(found, cosines.shape[1])):
                row, item = int(text[own[i]]), int(self.owner[j])
                words, answer = self.items[item], self.answers[item]
                low = max(int(ranges[row]), int(start[own[i]]) - len(words))
                around = hashes[low : min(int(ranges[row + 1]), int(stop[own[i]]) + len(words))].tolist()
                # Words that are missing there cannot be common; this spares most candidates the comparison.
                if (len(words) - len(self.distinct[item].difference(around))) / len(words) < LEAST_SHARE:
                    continue
                share = common_words(words, around) / len(words)
                if share >= LEAST_SHARE and (not answer or _contains(around, answer)):
                    best[row, item] = max(best.get((row, item), (0.0, 0.0)), (share, float(cosines[i, j])))
        return [(row, self.ids[item], cosine, share) for (row, item), (share, cosine) in best.items()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
               item_text: str = "text", answer: str | None = None) -> DataFrame:
    """One row for each document and benchmark item found in it: ``doc_id, item_id, cosine, share``.

    ``share`` is the part of the item's words found in order. Ids must be integers. Null and empty
    texts on either side match nothing; rows that repeat an id are searched each on its own. The
    benchmark is the query set: its items go to every task, ``ITEMS_AT_ONCE`` for each pass over the
    documents. Documents are read whole; an empty table on either side gives an empty result.
    """
    import pyarrow as pa

    rows = docs.select(F.col(text).cast("string").alias("text"), F.col(doc_id).cast("bigint").alias("doc_id"))
    items = benchmark.where(F.col(item_text).isNotNull()).select(
        F.col(item_id).cast("bigint").alias("item_id"), F.col(item_text).alias("text"),
        (F.col(answer) if answer else F.lit(None)).cast("string").alias("answer")).orderBy("item_id", "text").toArrow()
    schema = "doc_id bigint, item_id bigint, cosine double, share double"
    found, weights = docs.sparkSession.createDataFrame([], schema), None
    for k in range(0, items.num_rows, ITEMS_AT_ONCE):
        searches = []
        for part, passages in _sharing(items.slice(k, ITEMS_AT_ONCE), PASSAGES):
            places = np.unique(np.concatenate([_place(hashes) for _, hashes, _ in _read(part.column("text").combine_chunks())]))
            weights = word_weights(rows) if weights is None else weights
            column_of = np.full(1 << PLACE_BITS, -1, np.int64)
            column_of[places] = np.arange(len(places))
            basis = latent_space(docs.sparkSession.createDataFrame(part.select(["text"])), weights, column_of, min(passages + 1, PASSAGES) // 2)
            searches.append(_Search([tuple(r.values()) for r in part.to_pylist()], weights, column_of, basis))
        if not searches:
            continue

        def run(batches, searches=searches):
            for batch in batches:
                ids, hits = batch.column(1), []
                for row, hashes, ranges in _read(batch.column(0)):
                    hits += [(ids[row + r].as_py(), *rest) for search in searches for r, *rest in search.find(hashes, ranges)]
                if hits:
                    types = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*hits), types)],
                                                     names=["doc_id", "item_id", "cosine", "share"])

        found = found.unionByName(rows.mapInArrow(run, schema))
    return found
