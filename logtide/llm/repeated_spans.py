"""Removing spans of ``LENGTH`` bytes or more that an earlier document holds too, exactly.

Texts are parsed into phrases at content-defined triggers. Of the ``GRAM``-byte strings in a span of
``LENGTH`` bytes, the one with the smallest rolling hash is its trigger; neighbouring spans with one
trigger form a phrase. Phrases overlap, so every span lies whole in exactly one, and equal spans lie
in phrases of the same trigger wherever they stand. Repetitive text thus shrinks to a dictionary of
distinct phrases with the first document of each.

A phrase that an earlier document has is repeated whole. Where phrases of one trigger differ, as at
the ends of a repeated passage, their suffixes are brought together by trigger and compared over
``LENGTH`` bytes. Since no comparison reaches beyond a phrase, that settles the corpus order.

Most phrases with a common trigger share no more than that. A span they share holds the trigger and
``SIDE`` bytes or more on its left or on its right, so only phrases that agree there are compared.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.llm import blocks
from logtide.llm.common import with_columns

LENGTH = 50
GRAM = 16
SIDE = (LENGTH - GRAM) // 2
_AT = np.uint64((1 << 28) - 1)
_16, _32, _48, _LOW_48 = (np.uint64(n) for n in (16, 32, 48, (1 << 48) - 1))


def phrases(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and stop of a text's phrases, their names and their places.

    A name is 16 bits for the trigger with what stands left of it, then 48 bits for the phrase. A place
    is 32 bits for the trigger, then 16 for the trigger with what stands right of it. Where a phrase
    has less than ``SIDE`` bytes on a side, its own hash stands for that side.
    """
    spans = len(data) - LENGTH + 1
    if spans <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    hashes = blocks.SpanHashes(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = hashes.of(at, at + GRAM)
    least, size, width = (grams & ~_AT) | at.astype(np.uint64), 1, LENGTH - GRAM + 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:spans], least[width - size : width - size + spans]) & _AT
    change = np.flatnonzero(least[1:] != least[:-1]) + 1
    start = np.concatenate([[0], change])
    stop = np.concatenate([change, [spans]]) + LENGTH - 1
    at, own = least[start].astype(np.int64), hashes.of(start, stop)
    left = np.where(at - SIDE >= start, hashes.of(np.maximum(at - SIDE, 0), at + GRAM), own)
    right = np.where(at + GRAM + SIDE <= stop, hashes.of(at, np.minimum(at + GRAM + SIDE, len(data))), own)
    name = (left >> _48) << _48 | own & _LOW_48
    return start, stop, name.view(np.int64), ((grams[at] >> _32) << _16 | right >> _48).view(np.int64)


def _texts(column):
    for _, data, offsets in blocks.text_blocks(column):
        for k in range(len(offsets) - 1):
            yield data[offsets[k] : offsets[k + 1]]


def _parse(batches):
    import pyarrow as pa

    for batch in batches:
        for low in range(0, batch.num_rows, 200):
            part = batch.slice(low, 200)
            ids, found = part.column(0).to_numpy(), [phrases(t)[2:] for t in _texts(part.column(1))]
            numbers = [len(f[0]) for f in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([f[k] for f in found])) for k in (0, 1)] + [pa.array(np.repeat(ids, numbers))],
                names=["name", "place", "id"])


def _locate(batches, id_at: int, text_at: int):
    """Runs of repeated phrases, with no text, and the phrases that are yet to be compared, with theirs."""
    import pyarrow as pa

    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["trigger", "id", "start", "stop", "span"])
    for batch in batches:
        rows = []
        for text, id_, marks in zip(_texts(batch.column(text_at)), batch.column(id_at), batch.column(batch.num_columns - 1)):
            if not marks.is_valid:
                continue
            start, stop, name, place = phrases(text)
            id_ = id_.as_py()
            for first, last in _runs(np.flatnonzero(np.isin(name, marks["whole"].values.to_numpy()))):
                rows.append((id_, id_, int(start[first]), int(stop[last]), None))
            for k in np.flatnonzero(np.isin(name, marks["open"].values.to_numpy())):
                rows.append((int(place[k]) >> 16, id_, int(start[k]), int(stop[k]), text[start[k] : stop[k]].tobytes()))
            if len(rows) > 20_000:
                yield pack(rows)
                rows = []
        if rows:
            yield pack(rows)


def _runs(numbers) -> list[tuple[int, int]]:
    """First and last of each run of consecutive numbers."""
    numbers = np.asarray(numbers, np.int64)
    cuts = np.flatnonzero(np.diff(numbers) > 1)
    return list(zip(numbers[np.append(0, cuts + 1)].tolist(), numbers[np.append(cuts, -1)].tolist())) if len(numbers) else []


def _compare(batches):
    """Spans of ``LENGTH`` bytes that an earlier document has, among phrases in order of trigger and id.

    Rows without text are spans already known to be repeated.
    """
    import pyarrow as pa

    now, first = None, {}
    for batch in batches:
        rows = []
        for trigger, id_, start, stop, span in zip(*(c.to_pylist() for c in batch.columns)):
            if span is None:
                rows.append((id_, start, stop))
                continue
            if trigger != now:
                now, first = trigger, {}
            hits = [k for k in range(len(span) - LENGTH + 1) if first.setdefault(span[k : k + LENGTH], id_) < id_]
            rows += [(id_, start + first, start + last + LENGTH) for first, last in _runs(hits)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["id", "start", "stop"])


def _cut(batch, text_at: int, spans_at: int):
    import pyarrow as pa

    rows = []
    for text, spans in zip(_texts(batch.column(text_at)), batch.column(spans_at)):
        change = np.zeros(len(text) + 1, np.int64)
        for span in spans.as_py() or []:
            change[span["start"]] += 1
            change[span["stop"]] -= 1
        gone = np.cumsum(change[:-1]) > 0
        runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        rows.append((len(text), int(gone.sum()), runs, text[~gone].tobytes()))
    return [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, [pa.int64()] * 3 + [pa.binary()])]


def drop_repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the remaining bytes) to each document.

    Removed is every byte in a span of 50 bytes that also starts in a document with a smaller id.
    Spans never cross documents and are judged on the texts as given. ``n_spans`` counts the removed
    runs. A null text has no bytes. Ids must be integers; rows without one are kept whole and are no
    source of repetition, and rows that repeat an id are cut by the spans found in any of them.
    Other columns are kept, those of the new names and ``span_list`` replaced. All phrases of one trigger
    that differ are compared in one task, with each distinct span in memory once.
    """
    rows = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("bigint").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    trigger = F.shiftright("place", 16)
    parsed = rows.mapInArrow(_parse, "name bigint, place bigint, id bigint").repartition(trigger).select(
        "id", "name", trigger.alias("trigger"), F.shiftright("name", 48).alias("left"), F.col("place").bitwiseAND(0xFFFF).alias("right")
    ).sortWithinPartitions("trigger", "left", "name")
    alike = Window.partitionBy("trigger")
    shared = parsed.withColumn("shared", F.min("id").over(alike) != F.max("id").over(alike)).where("shared")
    same = Window.partitionBy("trigger", "left", "name")
    sides = [Window.partitionBy("trigger", side) for side in ("left", "right")]
    differ = [(F.min("name").over(w) != F.max("name").over(w)) & (F.min("id").over(w) != F.max("id").over(w)) for w in sides]
    marked = shared.select("id", "name", (F.min("id").over(same) < F.col("id")).alias("whole"), (differ[0] | differ[1]).alias("open"))
    marks = marked.where("whole or open").groupBy(F.col("id").alias("span_id")).agg(F.struct(
        F.collect_set(F.when(F.col("whole"), F.col("name"))).alias("whole"),
        F.collect_set(F.when(~F.col("whole"), F.col("name"))).alias("open")).alias("span_list"))
    # Both joins are outer ones over the same columns, so that Spark shuffles the texts once for the two.
    docs = docs.drop("span_list")
    with_found = lambda found: docs.join(found, F.col(doc_id) == F.col("span_id"), "left").drop("span_id")
    at = [docs.columns.index(c) for c in (doc_id, text)]
    spans = (
        with_found(marks).mapInArrow(lambda batches: _locate(batches, *at), "trigger bigint, id bigint, start bigint, stop bigint, span binary")
        .repartition("trigger").sortWithinPartitions("trigger", "id").mapInArrow(_compare, "id bigint, start bigint, stop bigint")
        .groupBy(F.col("id").alias("span_id")).agg(F.collect_list(F.struct("start", "stop")).alias("span_list"))
    )
    joined = with_found(spans)
    at = [joined.columns.index(c) for c in (text, "span_list")]
    return with_columns(joined, "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary", lambda batch: _cut(batch, *at)).drop("span_list")
