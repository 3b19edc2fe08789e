"""Approximate reports stay within their stated error of the exact answer (made-up test data)."""

import bisect
import collections

from pyspark.sql import functions as F

from logtide.plans import delivery, logs


def rank_ok(sorted_values, value, q):
    n = len(sorted_values)
    lo, hi = bisect.bisect_left(sorted_values, value), bisect.bisect_right(sorted_values, value)
    if lo == hi:
        return False
    target = q * n
    return min(abs(r - target) for r in (lo, hi - 1, hi)) <= 0.01 * n + 1


def test_latency_quantiles_are_actual_delays_near_the_exact_rank(spark, sf001):
    decoded = logs._good_logs(spark, sf001).select(
        "line_id", "decoder_msg_type", ((F.unix_micros("received_at") - F.unix_micros("timestamp")) / 1e6).alias("d")
    ).dropDuplicates(["line_id"]).collect()
    delays = collections.defaultdict(list)
    for r in decoded:
        delays[r.decoder_msg_type].append(r.d)
    for r in logs.ingest_latency_quantiles(spark, sf001).collect():
        values = sorted(delays[r.decoder_msg_type])
        assert r.n == len(values) and r.max == values[-1]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_ok(values, v, q)


def test_message_size_quantiles(spark, sf001):
    sizes = collections.defaultdict(list)
    for r in delivery.fan_out_tags(spark, sf001).collect():
        sizes[r.tag].append(r.bytes)
    for r in delivery.message_size_quantiles(spark, sf001).collect():
        values = sorted(sizes[r.tag])
        assert r.n == len(values) and r.max == values[-1]
        assert rank_ok(values, r.p50, 0.5) and rank_ok(values, r.p95, 0.95)


def test_distinct_tasks_within_five_percent_and_exact_when_small(spark, sf001):
    rows = logs._good_logs(spark, sf001).where("container_app IS NOT NULL AND container_task IS NOT NULL").select(
        "line_id", "container_app", F.to_date("timestamp").alias("day"), "container_task").collect()
    tasks, lines = collections.defaultdict(set), collections.defaultdict(set)
    for r in rows:
        tasks[(r.container_app, r.day)].add(r.container_task)
        lines[(r.container_app, r.day)].add(r.line_id)
    got = {(r.container_app, r.day): (r.tasks, r.lines) for r in logs.distinct_tasks_approx(spark, sf001).collect()}
    assert set(got) == set(tasks)
    for k, (approx, n) in got.items():
        exact = len(tasks[k])
        assert n == len(lines[k])
        assert approx == exact if exact < 100 else abs(approx - exact) <= 0.05 * exact
