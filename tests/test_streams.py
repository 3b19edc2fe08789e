"""Streaming and rerun behaviour: replays after failures, idempotent reruns, stream equals batch."""

# All rows here are made up for the tests; several are deliberately malformed or corrupted.
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from logtide.operators import batching as B
from logtide.plans import delivery
from logtide.sinks import delivery as D
from logtide.sources import records as S
from logtide.sources import tables as TB
from logtide.streaming import consumers as C


class FailingSender(D.AlwaysSucceeds):
    def __call__(self, tag, messages, key):
        raise RuntimeError("sink unavailable")


def fresh():
    return tempfile.mkdtemp(prefix="stream-test-", dir="/tmp")


def ledger_rows(spark, paths):
    return sorted(C.read_epochs(spark, paths["ledger"], C.LEDGER_SCHEMA).collect(), key=repr)


def test_catastrophic_send_commits_nothing_and_replays(spark, sf001):
    path = os.path.join(sf001, "stream_records.parquet")
    root = fresh()
    stream = S.read_records(spark, path, streaming=True, max_files_per_trigger=1)
    query, paths = C.batch_consumer(stream, root, f"{root}/checkpoint", sender=FailingSender())
    with pytest.raises(Exception):
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    assert C.read_epochs(spark, paths["ledger"], C.LEDGER_SCHEMA).count() == 0
    stream = S.read_records(spark, path, streaming=True, max_files_per_trigger=1)
    query, paths = C.batch_consumer(stream, root, f"{root}/checkpoint")
    query.awaitTermination()
    replayed = ledger_rows(spark, paths)

    clean_root = fresh()
    stream = S.read_records(spark, path, streaming=True, max_files_per_trigger=1)
    query, clean_paths = C.batch_consumer(stream, clean_root, f"{clean_root}/checkpoint")
    query.awaitTermination()
    assert replayed == ledger_rows(spark, clean_paths)
    statuses = {r.status for r in replayed}
    assert statuses <= {"sent", "ignored", "dead"} and "sent" in statuses

    stream = S.read_records(spark, path, streaming=True, max_files_per_trigger=1)
    query, paths = C.batch_consumer(stream, root, f"{root}/checkpoint")
    query.awaitTermination()
    assert ledger_rows(spark, paths) == replayed


def split_by_order(spark, path, column, parts, names):
    """The stored table in files that hold successive ranges of ``column``, named so that they are read in the given order."""
    import pyarrow.parquet as pq

    table = pq.read_table(path).sort_by(column)
    folder = fresh()
    size = table.num_rows // parts + 1
    for k, name in enumerate(names):
        pq.write_table(table.slice(k * size, size), os.path.join(folder, f"{name}.parquet"))
        os.utime(os.path.join(folder, f"{name}.parquet"), (1_700_000_000 + 60 * name,) * 2)
    return folder


@pytest.mark.parametrize("order, hold", [((0, 1, 2, 3), None), ((3, 1, 2, 0), None), ((0, 1, 2, 3), 3 * 3600), ((1, 0, 2, 3), 40 * 3600)])
def test_stream_batches_equal_one_pass_whatever_the_order_of_files(spark, sf001, order, hold):
    folder = split_by_order(spark, os.path.join(sf001, "outbound.parquet"), "sequence_number", 4, order)
    root, released = fresh(), []
    for _ in range(2):  # the second run finds nothing new
        stream = TB.read_stream(spark, folder, TB.schema_of(spark, folder), 1)
        job = C.batches_in_order(f"{root}/batches", hold_seconds=hold)
        C.stream_batches(B.fan_out_tags(B.route_messages(stream)), job, f"{root}/checkpoint").awaitTermination()
        released.append(job.result(spark).count())
        job.end(spark)
    assert (released[0] > 0) == (hold is not None)
    fan = delivery._fanned(spark, sf001)
    batch = B.pack_batches(fan.where(F.col("bytes") <= B.DEFAULT_MAX_BYTES), gap_seconds=B.DEFAULT_GAP_SECONDS)
    cols = C.STREAM_BATCH_SCHEMA.names
    assert sorted(job.result(spark).select(cols).collect()) == sorted(batch.select(cols).collect())


def test_by_tag_epoch_replay_does_not_double(spark, sf001):
    fan = delivery._fanned(spark, sf001, keep=[*B.MESSAGE_KEY, "arrival_ts", "message"])
    packed = B.bounded_batches(fan).select(*delivery.PACKED_COLUMNS, F.col("message").alias("line")).drop("tag_index")
    path = os.path.join(fresh(), "by_tag")
    D.write_epoch_by_tag(packed, path, 3)
    D.write_epoch_by_tag(packed, path, 3)
    D.write_epoch_by_tag(packed.limit(5), path, 4)
    assert D.read_epochs(spark, path, delivery.BY_TAG_SCHEMA, 3).count() == packed.count()
    assert D.read_epochs(spark, path, delivery.BY_TAG_SCHEMA, 4).count() == 5
    D.write_epoch_by_tag(packed.limit(2).withColumn("tag", F.lit("007")), path, 3)
    assert [r.tag for r in D.read_epochs(spark, path, delivery.BY_TAG_SCHEMA, 3).collect()] == ["007"] * 2
    assert D.read_epochs(spark, path, delivery.BY_TAG_SCHEMA).count() == 7


def test_reading_epochs_leaves_the_schema_unchanged(spark):
    before = len(C.STREAM_BATCH_SCHEMA.fields)
    path = os.path.join(fresh(), "out")
    C.write_epoch(spark.createDataFrame([("s", "t", 0, 0, "1", 0, 0, 0)], C.STREAM_BATCH_SCHEMA), path, 0)
    for _ in range(2):
        assert C.read_epochs(spark, path, C.STREAM_BATCH_SCHEMA).count() == 1
    assert len(C.STREAM_BATCH_SCHEMA.fields) == before


def test_every_message_has_an_outcome(spark):
    import base64
    from collections import Counter

    def route(message):
        text = message.decode()
        if text == "quiet":
            return None
        if text == "broken":
            raise ValueError("no route")
        tags = {"untagged": [], "blank": ["a", ""], "twice": ["a", "b"]}.get(text, ["a"])
        return tags, message

    class RefusesSome(D.AlwaysSucceeds):
        def __call__(self, tag, messages, key):
            return [i for i, m in enumerate(messages) if m == b"refused"]

    # Made-up messages, one for each outcome, and a record that is not base64.
    texts = ["fine", "twice", "quiet", "broken", "untagged", "blank", "refused", "long" * 20]
    rows = [("s", str(i), 0, "k", base64.b64encode(t.encode()).decode(), None) for i, t in enumerate(texts)]
    records = spark.createDataFrame([*rows, ("s", "99", 0, "k", "not base64!", None)], S.RECORD_SCHEMA)
    root = fresh()
    paths = C.consumer_paths(root)
    for _ in range(2):  # a replay changes nothing
        C.consume_batch(records, 0, paths, C.python_router(route), RefusesSome(), max_bytes=50)
    done = C.read_epochs(spark, paths["ledger"], C.OUTCOME_SCHEMA).collect()
    assert Counter((int(r.sequence_number), r.tag, r.status, r.reason) for r in done) == Counter([
        (0, "a", "sent", None), (1, "a", "sent", None), (1, "b", "sent", None), (2, None, "ignored", None),
        (3, None, "dead", "unknown-error"), (4, None, "dead", "no-tags"), (5, None, "dead", "blank-tag"),
        (6, "a", "dead", "refused"), (7, "a", "dead", "over-size"), (99, None, "dead", "invalid")])
    letters = {int(r.sequence_number): (bytes(r.message), r.detail) for r in C.dead_letters(spark, paths).collect()}
    assert letters[3] == (b"broken", "ValueError: no route") and letters[6][0] == b"refused"
    assert letters[99][0] == b"not base64!" and letters[7][0] == b"long" * 20
    stats = {r.name: r.value for r in C.read_epochs(spark, paths["stats"], C.STATS_SCHEMA).collect()}
    assert stats == {"processed-messages": 8, "unknown-error": 1, "no-tags": 1, "blank-tag": 1, "msg-batched": 5,
                     "batches-sent": 2, "batch-log-failures": 1, "checkpoints-sent": 1, "tag-count": 2}


def test_a_round_that_fails_is_taken_again(spark):
    from logtide.sources.rounds import consume_in_rounds

    records = spark.createDataFrame([("s", 1, str(k), 0) for k in range(7)], "shard_id string, pos_len int, pos_seq string, pos_sub int")
    starts = spark.createDataFrame([], "shard_id string, start struct<len: int, seq: string, sub: int>")
    root, seen = fresh(), []

    def handle(rows, number):
        seen.append((number, sorted(r.pos_seq for r in rows.collect())))
        if len(seen) == 2:
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        consume_in_rounds(records, starts, root, 3, handle)
    taken = consume_in_rounds(records, starts, root, 3, handle)
    assert seen == [(1, ["0", "1", "2"]), (2, ["3", "4", "5"]), (2, ["3", "4", "5"]), (3, ["6"])]
    assert sorted((r.round, r.pos_seq) for r in taken.collect()) == [(k // 3 + 1, str(k)) for k in range(7)]
