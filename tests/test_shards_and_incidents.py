"""Reports on shards, crashes and notifications equal plain Python over the stored rows."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest

from logtide.plans import incidents, logs, shards
from logtide.plans.routes import notification_routes
from test_decode_brute_force import decode

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def table(spark, base, name):
    return spark.read.parquet(os.path.join(base, f"{name}.parquet")).collect()


def first_arrivals(records):
    """Per shard position, the copy kept: the earliest arrival, then the smaller data and sequence."""
    kept = {}
    for r in records:
        if re.fullmatch("[0-9]+", r.sequence_number):
            key = (r.shard_id, int(r.sequence_number), r.sub_sequence_number)
            row = (r.arrival_ts, r.data, r.sequence_number, r.partition_key)
            kept[key] = min(kept.get(key, row), row)
    return kept


@FOLDERS
def test_commit_delays(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    points = [(c.shard_id, (int(c.sequence_number), c.sub_sequence_number or 0), c.checkpointed_at, c.lease_owner)
              for c in table(spark, base, "shard_checkpoints") if re.fullmatch("[0-9]+", c.sequence_number)]
    wanted = defaultdict(list)
    for (shard, seq, sub), (arrival, *_) in first_arrivals(table(spark, base, "stream_records")).items():
        covers = [(at, owner) for s, pos, at, owner in points if s == shard and pos >= (seq, sub)]
        at, owner = min(covers, default=(None, None))
        wanted[shard, owner].append((arrival, (at - arrival).total_seconds() if at else None))
    got = {(r.shard_id, r.lease_owner): r for r in shards.commit_delay_by_worker(spark, base).collect()}
    assert set(got) == set(wanted)
    for key, rows in wanted.items():
        r, delays = got[key], [d for _, d in rows if d is not None]
        assert (r.records, r.oldest_arrival) == (len(rows), min(a for a, _ in rows))
        assert (r.max_delay, r.mean_delay) == ((None, None) if not delays else (max(delays), pytest.approx(sum(delays) / len(delays))))


@FOLDERS
def test_records_keep_their_order_in_new_shards(spark, data_dir, folder, tmp_path):
    base, clock, wanted = os.path.join(data_dir, folder), {}, defaultdict(list)
    for (shard, seq, sub), (arrival, data, _, key) in sorted(first_arrivals(table(spark, base, "stream_records")).items()):
        clock[shard] = max(clock.get(shard, arrival), arrival)
        new = int(hashlib.md5(key.encode()).hexdigest(), 16) * 24 >> 128
        wanted[new].append((clock[shard], shard, seq, sub, key, data, arrival))
    rows = {(new, k + 1, r[1], str(r[2]), *r[3:]) for new, found in wanted.items() for k, r in enumerate(sorted(found))}
    got = shards.reshard_records(spark, base, path=str(tmp_path / "new")).collect()
    assert len(got) == len(rows) and set(map(tuple, got)) == rows
    stream = spark.read.parquet(str(tmp_path / "new"))
    assert stream.columns == spark.read.parquet(os.path.join(base, "stream_records.parquet")).columns and stream.count() == len(rows)


@FOLDERS
def test_crashes_by_their_frames(spark, data_dir, folder):
    base, wanted = os.path.join(data_dir, folder), defaultdict(list)
    for line in {r.line_id: r.line for r in table(spark, base, "log_lines")}.values():
        log = decode(line)
        lines = [t.removesuffix("\r") for t in log[0][3].split("\n")] if log else []
        frames = [re.fullmatch(r"[ \t]+at ([^ \t]+) \(.*\)", t, re.S) for t in lines]
        if any(frames):
            first = next(k for k, f in enumerate(frames) if f)
            error = lines[first - 1].split(":")[0].strip(" \t") if first else ""
            wanted[error, tuple(f.group(1) for f in frames if f)].append((log[0][0], log[0][9]))
    got = {(r.error, tuple(r.frames)): (r.crashes, r.apps, r.first_seen, r.last_seen) for r in incidents.crash_groups(spark, base).collect()}
    assert got == {k: (len(v), len({a for _, a in v} - {None}), min(t for t, _ in v), max(t for t, _ in v)) for k, v in wanted.items()}


def test_a_stack_made_up_for_the_test(spark):
    text = "2026 boom\n  Error : no\r\n\tat a.b (x:1)\r\n  at c (y) \n   at d (z)(\n at e ()\nat f (g)"
    row = incidents.with_stack(spark.createDataFrame([(text,), (" at x (y)",), ("none",)], "rawlog string")).collect()
    assert [(r.error, r.frames) for r in row] == [("Error", ["a.b", "e"]), ("", ["x"]), ("", [])]


@FOLDERS
@pytest.mark.parametrize("quiet", [4.0, 0.5])
def test_repeated_notifications_are_held_back(spark, data_dir, folder, quiet):
    base = os.path.join(data_dir, folder)
    at = {r.line_id: r.timestamp for r in logs.decode_logs(spark, base).select("line_id", "timestamp").collect()}
    found = {(r.line_id, r.route_index): r for r in notification_routes(spark, base).collect()}
    last, held = {}, Counter()
    for r in sorted(found.values(), key=lambda r: (at[r.line_id], r.line_id, r.route_index)):
        key = (r.channel, r.message)
        if key not in last or (at[r.line_id] - at[last[key].line_id]).total_seconds() >= quiet * 3600:
            last[key] = r
            held[r.line_id, r.route_index] = 0
        else:
            held[last[key].line_id, last[key].route_index] += 1
    got = incidents.notifications_to_post(spark, base, quiet).collect()
    assert len(got) == len(held)
    for r in got:
        own = found[r.line_id, r.route_index]
        assert (r.channel, r.message, r.icon, r.user, r.rule) == (own.channel, own.message, own.icon, own.user, own.rule)
        assert (r.posted_at, r.held_back) == (at[r.line_id], held[r.line_id, r.route_index])
