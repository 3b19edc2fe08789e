"""Hard negatives for contrastive training: near misses within a window of scores below each positive.

The score of two vectors is the inner product of their components scaled to integers, so every
machine gets the same one. An anchor's positives are its best rows of the same label. A positive with
score p accepts as negatives the rows of other labels whose score lies between ``low`` and ``high``
per cent of p. These windows overlap, and they are answered together: the upper limits of an
anchor's positives cut the scores into disjoint slots, every task keeps the best few rows of each
slot, and a window's answer is the merge of its own slot with all lower ones.

Anchors are compared with all rows in blocks of at most ``BLOCK_BYTES``, so neither the driver nor a
task ever holds more of them; rows are read where they lie and only the best of each task move.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.llm.common import stored

BLOCK_BYTES = 8 << 20
# Rows and anchors whose scores are worked out at once in a task.
ROWS_AT_ONCE = 512
ANCHORS_AT_ONCE = 2048
FOUND = "anchor_id bigint, slot int, score bigint, id bigint"


def scaled_vectors(rows: DataFrame, vec_id: str, embedding: str, label: str, scale: int) -> DataFrame:
    """Rows (id, label, vector) with whole components; see :func:`hard_negatives` for what is left out."""
    whole = F.transform(F.col(embedding), lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    square = lambda v: F.aggregate(v, F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    finite = F.forall(F.col(embedding), lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    known = rows.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & finite)
    known = known.select(F.col(vec_id).cast("bigint").alias("id"), F.col(label).cast("string").alias("label"), whole.alias("vector"))
    return known.where(square(F.col("vector")) < 2.0**62).groupBy("id").agg(
        F.min(F.struct("label", F.col("vector").cast("array<int>").alias("vector"))).alias("row")).select("id", "row.*")


def _matrix(column, width: int) -> np.ndarray:
    """The vectors of an Arrow list column as one array, cut or filled with zeros to ``width``."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(lengths), width), values.dtype)
    at = np.concatenate([[0], np.cumsum(lengths)])
    for k, n in enumerate(np.minimum(lengths, width)):
        out[k, :n] = values[at[k] : at[k] + n]
    return out


def _exact_type(a: np.ndarray, b: np.ndarray):
    """The fastest number type in which no partial sum of an inner product can lose a digit."""
    longest = max((float((np.square(m, dtype=np.float64)).sum(axis=1).max()) if len(m) else 0.0) for m in (a, b))
    return np.float32 if longest < 2**24 else np.float64 if longest < 2**53 else np.int64


class _Best:
    """The best ``keep`` rows of every anchor's slots seen so far, by score and then by smaller id."""

    def __init__(self, anchors: int, slots: int, keep: int):
        self.slots, self.keep = slots, keep
        self.held = tuple(np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(anchors * slots, np.iinfo(np.int64).min)

    def add(self, place, score, ids):
        place, score, ids = (np.concatenate(pair) for pair in zip(self.held, (place, score, ids)))
        order = np.lexsort((ids, -score, place))
        place, score, ids = place[order], score[order], ids[order]
        starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]]) if len(place) else np.zeros(0, np.int64)
        rank = np.arange(len(place)) - np.repeat(starts, np.diff(np.r_[starts, len(place)]))
        last = rank == self.keep - 1
        self.least[place[last]] = score[last]
        kept = rank < self.keep
        self.held = place[kept], score[kept], ids[kept]


def _search(batches, anchors: dict, limits: np.ndarray, keep: int, same_label: bool):
    """Each anchor's best rows per slot among ``batches``; slot c lies below its first c limits."""
    import pyarrow as pa

    own, labels, vectors = anchors["id"], anchors["label"], anchors["vector"]
    slots = limits.shape[1] + 1
    blocks = [slice(k, k + ANCHORS_AT_ONCE) for k in range(0, len(own), ANCHORS_AT_ONCE)]
    best = [_Best(len(own[block]), slots, keep) for block in blocks]
    for batch in batches:
        all_ids, all_labels = batch.column(0).to_numpy(), np.array(batch.column(1).to_pylist(), object)
        matrix = _matrix(batch.column(2), vectors.shape[1])
        exact = _exact_type(vectors, matrix)
        for k in range(0, len(all_ids), ROWS_AT_ONCE):
            ids, part = all_ids[k : k + ROWS_AT_ONCE], matrix[k : k + ROWS_AT_ONCE].astype(exact)
            for block, found in zip(blocks, best):
                score = (vectors[block].astype(exact) @ part.T).astype(np.int64)
                slot = np.zeros(score.shape, np.int64)
                for limit in limits[block].T:
                    slot += score <= limit[:, None]
                place = slot + np.arange(len(score))[:, None] * slots
                wanted = (labels[block][:, None] == all_labels[None, k : k + ROWS_AT_ONCE]) == same_label
                wanted &= (own[block][:, None] != ids[None, :]) & (slot > 0) & (score >= found.least[place])
                i, j = np.nonzero(wanted)
                found.add(place[i, j], score[i, j], ids[j])
    for block, found in zip(blocks, best):
        place, score, ids = found.held
        yield pa.RecordBatch.from_arrays([
            pa.array(own[block][place // slots]), pa.array((place % slots).astype(np.int32)), pa.array(score), pa.array(ids),
        ], names=["anchor_id", "slot", "score", "id"])


def _ranked(rows: DataFrame, by: list[str], keep: int) -> DataFrame:
    """The first ``keep`` rows of each group by score and id, with their ``place`` from 1."""
    order = Window.partitionBy(*by).orderBy(F.col("score").desc(), "id")
    return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep)


def _blocks(anchors: DataFrame):
    """The anchors in blocks of bounded size, by ascending id."""
    width = anchors.agg(F.max(F.size("vector"))).first()[0] or 1
    rows, last = max(1, BLOCK_BYTES // (4 * width)), None
    while True:
        following = anchors if last is None else anchors.where(F.col("id") > last)
        block = following.orderBy("id").limit(rows).toArrow().combine_chunks()
        if not block.num_rows:
            return
        vectors = _matrix(block.column("vector").combine_chunks(), width)
        yield {"id": block.column("id").to_numpy(), "label": np.array(block.column("label").to_pylist(), object), "vector": vectors}
        last = block.column("id")[-1].as_py()


def hard_negatives(rows: DataFrame, is_anchor: Column, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the first negatives of the positive's window.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Higher scores come first, ties by smaller id. An anchor of fewer positives uses
    all of them; a positive whose window is empty, as with every negative score, gives no row.

    Rows without an id, a label or a vector take no part, nor do those with a null or non-finite
    component, or so long that scores exceed a bigint. Rows that repeat an id count once, the one with
    the smallest label and vector. Shorter vectors are filled with zeros. Other columns are ignored; an
    empty table gives an empty one.
    """
    known = stored(scaled_vectors(rows, vec_id, embedding, label, scale), "negatives")
    ids = rows.where(is_anchor).select(F.col(vec_id).cast("bigint").alias("id")).distinct()
    anchors = stored(known.join(ids, "id", "left_semi"), "negatives")
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    answers = rows.sparkSession.createDataFrame([], schema)
    for block in _blocks(anchors):
        answers = answers.unionByName(_block_negatives(known, block, positives, negatives, low, high))
    return answers


def _block_negatives(known: DataFrame, block: dict, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    everything = np.full((len(block["id"]), 1), np.iinfo(np.int64).max)
    liked = known.mapInArrow(lambda batches: _search(batches, block, everything, positives, True), FOUND)
    liked = stored(_ranked(liked, ["anchor_id"], positives), "negatives")

    # One row of upper limits per anchor; places without a positive stay below every score.
    limits = np.full((len(block["id"]), positives), np.iinfo(np.int64).min)
    best = liked.select("anchor_id", "place", "score").toArrow()
    at = np.searchsorted(block["id"], best.column("anchor_id").to_numpy())
    limits[at, best.column("place").to_numpy() - 1] = best.column("score").to_numpy() * high // 100
    others = known.mapInArrow(lambda batches: _search(batches, block, limits, negatives, False), FOUND)
    others = _ranked(others, ["anchor_id", "slot"], negatives).drop("place")

    windows = liked.select("anchor_id", F.col("place").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    merged = others.join(windows, "anchor_id").where(
        (F.col("slot") >= F.col("window")) & (F.col("score") * 100 >= F.col("positive_score") * low) & (F.col("score") * 100 <= F.col("positive_score") * high))
    return _ranked(merged, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", F.col("place").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
