"""Near-duplicate documents: a self-join on the Jaccard similarity of five-word shingles.

Texts with the same shingles are one text from the start. Each other text is hashed to ``HASHES``
MinHash values, whose bands of ``ROWS`` put similar texts into common buckets; two texts at the
threshold miss each other in all of them with a probability of 1 in 100,000.

The texts of a bucket are compared by their MinHash values, read in steps. After each step a pair
goes if, given the agreement so far, the posterior probability that it reaches the threshold is
below ``TOLERANCE``. What stays connects texts to groups, in which all are compared exactly, by the
product of their shingle matrices. Large buckets and groups are dealt out in pairs of blocks, and
only what connects texts leaves a task, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm import blocks
from logtide.llm.common import stored, with_columns
from logtide.llm.components import connected

WORDS = 5
SIMILARITY = 0.8
ROWS = 5
BANDS = 30
HASHES = ROWS * BANDS
STEP = 25
TOLERANCE = 1e-5
# A block of texts that are compared exactly holds about so many of them, or so many shingles.
BLOCK_TEXTS = 800
BLOCK_SHINGLES = 1_500_000


def fewest_matches(similarity: float, tolerance: float, step: int = STEP, hashes: int = HASHES) -> list[tuple[int, int]]:
    """For each number of values read, the agreements below which a pair is dropped.

    With a uniform prior and m of n values equal, the probability that the similarity is at least t
    equals that of at most m successes in n + 1 trials of probability t.
    """
    out = []
    for n in range(step, hashes + 1, step):
        total, m = 0.0, -1
        while total < tolerance:
            m += 1
            total += math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        out.append((n, m))
    return out


def _shingles(column):
    """For each text of a string column: its row and its distinct shingle hashes, sorted."""
    for row, data, offsets in blocks.text_blocks(column):
        starts, stops, ranges = blocks.words(data, offsets)
        hashes, ranges = blocks.shingles(blocks.SpanHashes(data).of(starts, stops), ranges, WORDS)
        for k in range(len(offsets) - 1):
            yield row + k, np.unique(hashes[ranges[k] : ranges[k + 1]])


def _marks(batch, at: int):
    """Digest of the shingles, their number, MinHash values and band keys of each text."""
    import pyarrow as pa

    random = np.random.default_rng(11)
    factors = random.integers(1, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
    masks = random.integers(1, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32)
    bands = random.integers(1, 1 << 63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)
    digest, count, sketch, keys = [], [], [], []
    for _, own in _shingles(batch.column(at)):
        count.append(len(own))
        if not len(own):
            digest.append(None), sketch.append(None), keys.append(None)
            continue
        digest.append(np.array([own.sum(), blocks.mix(own * np.uint64(3)).sum()], np.uint64).tobytes())
        short, least = (own >> np.uint64(32)).astype(np.uint32), np.full(HASHES, 0xFFFFFFFF, np.uint32)
        for k in range(0, len(short), 4096):
            part = short[k : k + 4096]
            least = np.minimum(least, ((part[None, :] ^ masks[:, None]) * factors[:, None]).min(axis=1))
        values = least.astype(np.uint64)
        keys.append(blocks.mix((values.reshape(BANDS, ROWS) * bands).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
        sketch.append(blocks.mix(values).astype(np.int16).tobytes())
    return [pa.array(digest, pa.binary()), pa.array(count, pa.int64()), pa.array(sketch, pa.binary()),
            pa.array(keys, pa.list_(pa.int64()))]


def _likely(sketches_a, sketches_b, fewest):
    """Which pairs of texts may reach the threshold, by their MinHash values read step by step."""
    a, b = (np.array([np.frombuffer(s, np.int16) for s in side]) for side in (sketches_a, sketches_b))
    agreed = np.zeros((len(a), len(b)), np.int16)
    for k in range(STEP):
        agreed += a[:, k, None] == b[None, :, k]
    i, j = np.nonzero(agreed >= fewest[0][1])
    agreed = agreed[i, j]
    for n, least in fewest[1:]:
        agreed = agreed + (a[i, n - STEP : n] == b[j, n - STEP : n]).sum(axis=1)
        kept = agreed >= least
        i, j, agreed = i[kept], j[kept], agreed[kept]
    near = np.zeros((len(a), len(b)), bool)
    near[i, j] = True
    return near


def _linked(sets_a, sets_b, similarity: float):
    """Which pairs of texts reach the similarity, exactly."""
    sets_a, sets_b = ([np.frombuffer(s, np.uint64) for s in side] for side in (sets_a, sets_b))
    sizes = [np.array([len(s) for s in sets], np.int64) for sets in (sets_a, sets_b)]
    values, places = np.unique(np.concatenate([*sets_a, *sets_b]), return_inverse=True)
    cut = int(sizes[0].sum())
    sides = []
    for places_of, size in ((places[:cut], sizes[0]), (places[cut:], sizes[1])):
        order = np.argsort(places_of, kind="stable")
        sides.append((places_of[order], np.repeat(np.arange(len(size)), size)[order], len(size)))
    common = np.zeros((sides[0][2], sides[1][2]), np.float32)
    for low in range(0, len(values), 4096):
        parts = []
        for place, text, n in sides:
            i, j = np.searchsorted(place, [low, low + 4096])
            part = np.zeros((n, 4096), np.float32)
            part[text[i:j], place[i:j] - low] = 1
            parts.append(part)
        common += parts[0] @ parts[1].T
    return common >= similarity * (sizes[0][:, None] + sizes[1][None, :] - common) - 1e-3


def _compare(ids, side, data, near_of, alone):
    """Links among one block's texts, or between two blocks: (text, its links here, a text that it reaches)."""
    ids, side = np.array(ids), np.array(side)
    a = np.flatnonzero(side == 0)
    b = a if alone else np.flatnonzero(side == 1)
    if not len(a) or not len(b) or len(ids) < 2:
        return
    near = near_of([data[k] for k in a], [data[k] for k in b])
    if alone:
        np.fill_diagonal(near, False)
    if not near.any():
        return
    reach, top = [ids[a].copy(), ids[b].copy()], np.iinfo(np.int64).max
    while True:  # the smallest id in reach, until nothing changes
        before = [r.copy() for r in reach]
        reach[0] = np.minimum(reach[0], np.where(near, reach[1][None, :], top).min(axis=1))
        reach[1] = np.minimum(reach[1], np.where(near, reach[0][:, None], top).min(axis=0))
        if all((x == y).all() for x, y in zip(before, reach)):
            break
    found = [(ids[a], near.sum(axis=1), reach[0])] + [(ids[b], near.sum(axis=0), reach[1])] * (not alone)
    for texts, links, reached in found:
        some = links > 0
        yield from zip(texts[some].tolist(), links[some].tolist(), reached[some].tolist())


def _compare_runs(batches, near_of):
    """Compare the texts of each (part, i, j), which lie one after another."""
    import pyarrow as pa

    def pack(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["id", "links", "reaches"])

    key, held, done = (None, 0, 0), ([], [], []), []
    for batch in batches:
        keys = zip(*[batch.column(k).to_pylist() for k in range(3)])
        ids, sides, data = (batch.column(k).to_pylist() for k in range(3, 6))
        for row, now in enumerate(keys):
            if now != key:
                done.extend(_compare(*held, near_of, key[1] == key[2]))
                key, held = now, ([], [], [])
            for values, value in zip(held, (ids[row], sides[row], data[row])):
                values.append(value)
        if len(done) > 10_000:
            yield pack(done)
            done = []
    done.extend(_compare(*held, near_of, key[1] == key[2]))
    if done:
        yield pack(done)


def _links_within(rows: DataFrame, near_of) -> DataFrame:
    """Compare all texts of each part: rows (part, blocks, id, data) to (id, links, reaches).

    A part of several blocks is compared block by block, each pair of blocks in a task of its own.
    ``reaches`` is a text that links lead to; the rows hold enough of them to connect the part.
    """
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(own, other).alias("i"), F.greatest(own, other).alias("j"), F.when(own > other, 1).otherwise(0).alias("side")))
    dealt = rows.select("part", "id", "data", F.inline(pairs)).select("part", "i", "j", "id", "side", "data")
    dealt = dealt.repartition("part", "i", "j").sortWithinPartitions("part", "i", "j")
    return dealt.mapInArrow(lambda batches: _compare_runs(batches, near_of), "id bigint, links bigint, reaches bigint")


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                      tolerance: float = TOLERANCE) -> DataFrame:
    """One row per document: ``doc_id``, ``same_as``, ``class_id`` and ``links``.

    ``same_as`` is the smallest id whose text has the same shingles. ``links`` counts the other
    texts, each taken once, whose similarity to this one reaches the threshold, exactly.
    ``class_id`` is the smallest id that a chain of links reaches. Words lie between white space; a
    text of fewer than five is one shingle. Null texts and texts without words are linked to
    nothing. Ids must be integers; rows without one are left out, and rows that repeat an id stay
    rows of their own. Other columns are ignored. An empty table gives an empty one.
    """
    rows = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).cast("string").alias("text"))
    marks = with_columns(rows, "digest binary, n bigint, sketch binary, bands array<bigint>", lambda batch: _marks(batch, 1))
    marks = stored(marks.drop("text"), "jaccard")
    texts = stored(marks.where("digest is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.min_by(F.struct("n", "sketch", "bands"), "id").alias("of")).select("id", "digest", "of.*"), "jaccard")

    # Buckets of at least two texts. What may be similar there is connected to groups.
    keyed = texts.select("id", F.explode("bands").alias("part"))
    shared = keyed.groupBy("part").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select(
        "part", F.ceil(F.col("texts") / BLOCK_TEXTS).cast("int").alias("blocks"))
    members = stored(keyed.join(shared, "part"), "jaccard")
    fewest = fewest_matches(similarity, tolerance)
    likely = _links_within(members.join(texts.select("id", F.col("sketch").alias("data")), "id"), lambda a, b: _likely(a, b, fewest))
    groups = connected(likely.select(F.col("id").alias("a"), F.col("reaches").alias("b")))

    # All texts of a group are compared exactly.
    sized = groups.select(F.col("node").alias("id"), F.col("root").alias("part")).join(texts.select("id", "n"), "id")
    blocks_of = sized.groupBy("part").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    needed = rows.join(stored(sized.join(blocks_of, "part").select("id", "part", "blocks"), "jaccard"), "id")
    at = needed.columns.index("text")
    sets = with_columns(needed, "data binary", lambda batch: _sets(batch, at)).drop("text")
    exact = stored(_links_within(sets, lambda a, b: _linked(a, b, similarity)), "jaccard")

    classes = connected(exact.select(F.col("id").alias("a"), F.col("reaches").alias("b")))
    found = exact.select("id", "links", F.lit(None).cast("bigint").alias("root")).unionByName(
        classes.select(F.col("node").alias("id"), F.lit(0).cast("bigint").alias("links"), "root"))
    found = found.groupBy("id").agg(F.sum("links").alias("links"), F.min("root").alias("root"))
    of_text = texts.select("id", "digest").join(found, "id", "left").select(
        "digest", F.col("id").alias("same_as"), F.coalesce("root", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
    return marks.select("id", "digest").join(of_text, "digest", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("same_as", "id").alias("same_as"),
        F.coalesce("class_id", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))


def _sets(batch, at: int):
    import pyarrow as pa

    return [pa.array([own.tobytes() for _, own in _shingles(batch.column(at))], pa.binary())]
