# All rows here are made up for the tests; several are deliberately malformed or corrupted.

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from logtide.operators import batching as B
from logtide.plans import delivery

T0 = dt.datetime(2026, 12, 1)


def fanned(spark, rows):
    """rows: (seq, tag, bytes, seconds); one shard, one message per record."""
    data = [("s", str(seq), 0, 0, 0, tag, T0 + dt.timedelta(seconds=sec), b) for seq, tag, b, sec in rows]
    return spark.createDataFrame(
        data, "shard_id string, sequence_number string, sub_sequence_number int, msg_index int, "
              "tag_index int, tag string, arrival_ts timestamp, bytes int")


def batches(df):
    out = {}
    for r in df.collect():
        out.setdefault((r.tag, r.batch_no), []).append((r.idx, int(r.sequence_number)))
    return {k: [s for _, s in sorted(v)] for k, v in sorted(out.items())}


def test_count_limit(spark):
    df = fanned(spark, [(i, "a", 1, i) for i in range(1, 9)])
    assert list(batches(B.bounded_batches(df, max_count=2)).values()) == [[1, 2], [3, 4], [5, 6], [7, 8]]


def test_byte_limit_is_sequential_and_exact_fit_joins(spark):
    assert list(batches(B.bounded_batches(fanned(spark, [(1, "a", 6, 0), (2, "a", 6, 1), (3, "a", 6, 2)]), max_bytes=10)).values()) == [[1], [2], [3]]
    assert list(batches(B.bounded_batches(fanned(spark, [(1, "a", 4, 0), (2, "a", 11, 1), (3, "a", 6, 2)]), max_bytes=10)).values()) == [[1, 3]]
    assert list(batches(B.bounded_batches(fanned(spark, [(1, "a", 4, 0), (2, "a", 6, 1), (3, "a", 1, 2)]), max_bytes=10)).values()) == [[1, 2], [3]]


def test_numeric_position_order(spark):
    df = fanned(spark, [(10, "a", 1, 0), (9, "a", 1, 1), (100, "a", 1, 2)])
    assert list(batches(B.bounded_batches(df)).values()) == [[9, 10, 100]]


def test_idle_gap_splits_at_exactly_one_gap(spark):
    df = fanned(spark, [(1, "a", 1, 0), (2, "a", 1, 9), (3, "a", 1, 18), (4, "a", 1, 28), (5, "a", 1, 38)])
    assert list(batches(B.idle_batches(df, 10)).values()) == [[1, 2, 3], [4], [5]]


def brute_force(rows, max_count, max_bytes):
    groups = {}
    for r in rows:
        if r["bytes"] > max_bytes:
            continue
        groups.setdefault((r["shard_id"], r["tag"]), []).append(r)
    out = {}
    for key, items in groups.items():
        items.sort(key=lambda r: (len(r["sequence_number"].lstrip("0") or "0"), r["sequence_number"].lstrip("0") or "0",
                                  r["sub_sequence_number"], r["msg_index"], r["tag_index"]))
        batch, count, size = 0, 0, 0
        for r in items:
            if count and (count >= max_count or size + r["bytes"] > max_bytes):
                batch, count, size = batch + 1, 0, 0
            out[(r["shard_id"], r["sequence_number"], r["sub_sequence_number"], r["msg_index"], r["tag_index"])] = (batch, count)
            count += 1
            size += r["bytes"]
    return out


def test_interleaved_tags_match_brute_force(spark):
    rng = random.Random(21)
    df = fanned(spark, [(i, rng.choice("pqr"), rng.randrange(1, 9), i) for i in range(200)])
    rows = [r.asDict() for r in df.collect()]
    for max_count, max_bytes in [(2, 1000), (7, 20)]:
        want = {(k[1], v) for k, v in brute_force(rows, max_count, max_bytes).items()}
        got = {(r.sequence_number, (r.batch_no, r.idx)) for r in B.bounded_batches(df, max_count, max_bytes).collect()}
        assert got == want


def test_bounded_batches_match_brute_force_on_stored_outbound(spark, sf001):
    for max_count, max_bytes in [(500, 4 * 1024 * 1024), (3, 4 * 1024 * 1024), (4, 2000)]:
        got = delivery.bounded_batches(spark, sf001, max_count, max_bytes).collect()
        fan = [r.asDict() for r in delivery.fan_out_tags(spark, sf001).collect()]
        want = brute_force(fan, max_count, max_bytes)
        have = {(r.shard_id, r.sequence_number, r.sub_sequence_number, r.msg_index, r.tag_index): (r.batch_no, r.idx) for r in got}
        assert have == want


def test_batches_do_not_depend_on_partitioning(spark, sf001):
    fan = delivery._fanned(spark, sf001)
    a = B.pack_batches(fan, 3, 5000, partitions=1).select("shard_id", "tag", "sequence_number", "msg_index", "tag_index", "batch_no", "idx")
    b = B.pack_batches(fan.repartition(7).sortWithinPartitions(F.rand(3)), 3, 5000, partitions=13).select(a.columns)
    assert sorted(a.collect()) == sorted(b.collect())


def ledger_df(spark, rows):
    return spark.createDataFrame(
        [("s", str(seq), 0, 0, tag, status, T0) for seq, tag, status in rows],
        "shard_id string, sequence_number string, sub_sequence_number int, msg_index int, tag string, status string, recorded_at timestamp")


def test_deliver_with_partial_failure_marks_listed_messages_dead(spark, sf001):
    from logtide.sinks.delivery import AlwaysSucceeds

    class FirstFails(AlwaysSucceeds):
        def __call__(self, tag, messages, key):
            return [0]

    outbound = spark.read.parquet(os.path.join(sf001, "outbound.parquet"))
    ok = delivery.ledger(outbound, AlwaysSucceeds()).groupBy("status").count().collect()
    partial = delivery.ledger(outbound, FirstFails()).collect()
    counts = {r.status: r["count"] for r in ok}
    sent_partial = sum(1 for r in partial if r.status == "sent")
    dead_partial = sum(1 for r in partial if r.status == "dead")
    batches_n = delivery.bounded_batches(spark, sf001).select("shard_id", "tag", "batch_no").distinct().count()
    assert sent_partial == counts["sent"] - batches_n
    assert dead_partial == counts.get("dead", 0) + batches_n


def test_parallel_packing_with_many_chunks_per_group_matches_brute_force(spark, sf001):
    fan_df = delivery._fanned(spark, sf001)
    fan = [r.asDict() for r in fan_df.collect()]
    for chunks, max_count, max_bytes in [(37, 3, 2000), (64, 500, 4 * 1024 * 1024), (5, 7, 900)]:
        packed = B.bounded_batches(fan_df, max_count, max_bytes, chunks=chunks).collect()
        have = {(r.shard_id, r.sequence_number, r.sub_sequence_number, r.msg_index, r.tag_index): (r.batch_no, r.idx)
                for r in packed}
        assert have == brute_force(fan, max_count, max_bytes)


def test_one_hot_group_is_split_across_chunks(spark):
    rows = [(i, "hot", (i * 7919) % 13 + 1, i) for i in range(1, 2001)]
    df = fanned(spark, rows)
    packed = B.bounded_batches(df, max_count=9, max_bytes=40, chunks=16).collect()
    want = brute_force([{"shard_id": "s", "tag": "hot", "sequence_number": str(s), "sub_sequence_number": 0,
                         "msg_index": 0, "tag_index": 0, "bytes": b} for s, _, b, _ in rows], 9, 40)
    have = {(r.shard_id, r.sequence_number, r.sub_sequence_number, r.msg_index, r.tag_index): (r.batch_no, r.idx)
            for r in packed}
    assert have == want
