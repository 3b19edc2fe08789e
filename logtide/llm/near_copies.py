"""Near copies of documents: fast similarity sketches of two-word shingles, bands, exact comparison.

A sketch has ``PLACES`` places. In every round each shingle is hashed to one place and a value, and a
place keeps the smallest value of the first round that reached it. After ``PLACES`` rounds, a place
still empty takes the smallest value of all shingles, so none stays empty however short the text.
Two sketches agree in a place with a probability equal to the Jaccard similarity of their sets.

Bands of ``ROWS`` places put similar texts into common buckets. All texts of a bucket are compared with
its first one, which settles a group of near copies in one comparison each: those linked to it belong
together already. What is left is compared by sketches and then on full sets. Jaccard distance obeys
the triangle inequality, so a linked text much closer to the first one than any text that is not
linked can have no link to those, and is left out of that second step.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm import blocks
from logtide.llm.common import stored, with_columns
from logtide.llm.components import connected
from logtide.llm.jaccard_join import BLOCK_SHINGLES, BLOCK_TEXTS, HASHES, _likely, _links_within, _linked, fewest_matches

WORDS = 2
SIMILARITY = 0.8
PLACES = HASHES
ROWS = 5
# Texts that one task compares with the first text of their bucket.
STAR_TEXTS = 20_000


def _sets(column):
    """For each run of a string column's rows: the first row and every text's distinct shingles, sorted."""
    for row, data, offsets in blocks.text_blocks(column):
        lowered = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        starts, stops, ranges = blocks.words(lowered, offsets)
        hashes, ranges = blocks.shingles(blocks.SpanHashes(lowered).of(starts, stops), ranges, WORDS)
        yield row, [np.unique(hashes[i:j]) for i, j in zip(ranges[:-1], ranges[1:])]


def sketches(sets: list[np.ndarray], places: int = PLACES) -> np.ndarray:
    """One row of ``places`` values for each set of hashes; the sets must not be empty."""
    values, of = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    empty = np.iinfo(np.uint64).max
    best = np.full((len(sets), places), empty)
    flat = best.reshape(-1)
    for step in range(2 * places):
        drawn = blocks.mix(values ^ blocks.mix(np.uint64([step + 1]))[0])
        value = (drawn & np.uint64(0xFFFFFFFF)) + (np.uint64(step) << np.uint64(32))
        place = ((drawn >> np.uint64(32)) * np.uint64(places) >> np.uint64(32)).astype(np.int64) if step < places else step - places
        np.minimum.at(flat, of * places + place, value)
        if step % 4 == 3:
            missing = (best == empty).any(axis=1)
            left = missing[of]
            values, of = values[left], of[left]
            if not len(of):
                break
    return best


def _marks(batch, at: int):
    """Digest and number of the shingles, a short sketch and the band keys of each text."""
    import pyarrow as pa

    digest, count, sketch, keys = [], [], [], []
    factors = np.random.default_rng(13).integers(1, 1 << 63, ROWS, dtype=np.uint64) | np.uint64(1)
    for _, sets in _sets(batch.column(at)):
        some = [s for s in sets if len(s)]
        best = blocks.mix(sketches(some)) if some else np.zeros((0, PLACES), np.uint64)
        bands = (best.reshape(len(some), PLACES // ROWS, ROWS) * factors).sum(axis=2) + np.arange(PLACES // ROWS, dtype=np.uint64)
        rows = zip(some, best.astype(np.int16), blocks.mix(bands).view(np.int64))
        for own in sets:
            count.append(len(own))
            if not len(own):
                digest.append(None), sketch.append(None), keys.append(None)
                continue
            _, short, bucket = next(rows)
            digest.append(np.array([own.sum(), blocks.mix(own * np.uint64(3)).sum()], np.uint64).tobytes())
            sketch.append(short.tobytes()), keys.append(bucket)
    return [pa.array(digest, pa.binary()), pa.array(count, pa.int64()), pa.array(sketch, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]


def _sets_of(rows: DataFrame, needed: DataFrame) -> DataFrame:
    """(id, data) with the packed shingles of the texts whose ids are in ``needed``.

    The join is planned alike at every size: texts cross one shuffle, here and nowhere else.
    """
    texts = rows.hint("merge").join(needed, "id")

    def packed(batch):
        import pyarrow as pa

        return [pa.array([own.tobytes() for _, sets in _sets(batch.column(1)) for own in sets], pa.binary())]

    return with_columns(texts.select("id", "text"), "data binary", packed).drop("text")


def _from_first(batches, similarity: float):
    """Distance of each text to the first one of its group, which leads the group's rows."""
    import pyarrow as pa

    first, lead = None, None
    for batch in batches:
        group, ids, data = (batch.column(k).to_pylist() for k in (0, 3, 4))
        apart, linked = np.zeros(len(ids)), np.zeros(len(ids), bool)
        for k, own in enumerate(data):
            own = np.frombuffer(own, np.uint64)
            if group[k] == ids[k]:
                first, lead = group[k], own
            common = int((lead[np.minimum(np.searchsorted(lead, own), len(lead) - 1)] == own).sum())
            union = len(lead) + len(own) - common
            apart[k], linked[k] = 1 - common / union, common >= similarity * union - 1e-3
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(3), pa.array(apart), pa.array(linked)],
                                         names=["first", "id", "apart", "linked"])


def _stars(sets: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """(first, id, apart, linked) for each pair of a text and the first one of a bucket that it is in."""
    sizes = pairs.groupBy("first").agg(F.ceil(F.count(F.lit(1)) / STAR_TEXTS).cast("int").alias("parts"))
    members = pairs.join(sizes, "first").select("first", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part"), "id")
    leads = sizes.select("first", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("first").alias("id"))
    groups = members.unionByName(leads).withColumn("follows", F.col("id") != F.col("first"))
    groups = groups.join(sets.hint("merge"), "id").select("first", "part", "follows", "id", "data")
    groups = groups.repartition("first", "part").sortWithinPartitions("first", "part", "follows")
    return groups.mapInArrow(lambda batches: _from_first(batches, similarity), "first bigint, id bigint, apart double, linked boolean")


def _other_links(sets: DataFrame, texts: DataFrame, unsettled: DataFrame, similarity: float) -> DataFrame:
    """Links (id, reaches) among the texts that share a part of ``unsettled`` (part, id)."""
    shared = unsettled.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS).cast("int").alias("blocks"))
    fewest = fewest_matches(similarity, 1e-5)
    known = unsettled.join(shared, "part").join(texts.select("id", F.col("sketch").alias("data")), "id")
    likely = _links_within(known, lambda a, b: _likely(a, b, fewest))
    groups = connected(likely.select(F.col("id").alias("a"), F.col("reaches").alias("b")))
    sized = groups.select(F.col("node").alias("id"), F.col("root").alias("part")).join(texts.select("id", "n"), "id")
    blocks_of = sized.groupBy("part").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    return _links_within(sized.join(blocks_of, "part").join(sets.hint("merge"), "id"), lambda a, b: _linked(a, b, similarity)).select("id", "reaches")


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if the Jaccard similarity of their sets of two-word shingles reaches
    ``similarity``. ``component_id`` is the smallest id that links lead to, and ``kept`` marks the document
    that has it. A to Z count as lower case; words lie between white space; a text of one word is one
    shingle. Null texts and texts without words have no shingle and no link. Ids must be integers; rows
    without one are left out; rows that repeat an id stay rows of their own but share its component. Other
    columns are ignored. An empty table gives an empty one.
    """
    rows = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).cast("string").alias("text"))
    marks = stored(with_columns(rows, "digest binary, n bigint, sketch binary, bands array<bigint>", lambda batch: _marks(batch, 1)).drop("text"), "near")
    # Equal sets are one text from here on.
    texts = stored(marks.where("digest is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.min_by(F.struct("n", "sketch", "bands"), "id").alias("of")).select("id", "digest", "of.*"), "near")

    keyed = texts.select("id", F.explode("bands").alias("bucket"))
    firsts = keyed.groupBy("bucket").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("texts")).where("texts > 1").drop("texts")
    members = stored(keyed.join(firsts, "bucket").where("id != first"), "near")
    shared = members.select("id").unionByName(members.select(F.col("first").alias("id"))).distinct()
    sets = stored(_sets_of(rows, shared), "near")
    stars = stored(_stars(sets, members.select("first", "id").distinct(), similarity), "near")

    compared = members.join(stars, ["first", "id"]).select("bucket", "id", "apart", "linked")
    open_buckets = compared.where("not linked").groupBy("bucket").agg(F.min("apart").alias("closest"))
    unsettled = compared.join(open_buckets, "bucket").where(~F.col("linked") | (F.col("apart") >= F.col("closest") - (1 - similarity) - 1e-9))
    unsettled = stored(unsettled.select(F.col("bucket").alias("part"), "id"), "near")
    links = stars.where("linked").select(F.col("first").alias("a"), F.col("id").alias("b")).unionByName(
        _other_links(sets, texts, unsettled, similarity).select(F.col("id").alias("a"), F.col("reaches").alias("b")))

    classes = connected(links)
    of_text = texts.join(classes, F.col("id") == F.col("node"), "left").select("digest", F.coalesce("root", "id").alias("component_id"))
    return marks.select("id", "digest", "n").join(of_text, "digest", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"),
        (F.col("id") == F.coalesce("component_id", "id")).alias("kept"))
