"""More jobs against plain-Python versions of their rules (made-up test data)."""

import collections
import datetime as dt
import math
import os

from logtide.plans import bundles, logs
from test_decode_brute_force import decode


def test_decode_bundle_events_decodes_each_rendered_line(spark, sf001):
    rendered = {(r.bundle_id, r.event_index): r.line for r in bundles.render_syslog_lines(spark, sf001).collect()}
    for r in bundles.decode_bundle_events(spark, sf001).collect():
        want = decode(rendered[(r.bundle_id, r.event_index)])
        if want is None:
            assert r.error is not None and r.timestamp is None
            continue
        cols, _ = want
        assert (r.timestamp, r.hostname, r.programname, r.rawlog, r.decoder_msg_type) == cols[:5]
        assert (r.container_env, r.container_app, r.container_task, r.user, r.user_id) == cols[8:]


def kind(v):
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    return "number"


def decoded_rows(spark, base):
    out = {}
    for r in spark.read.parquet(os.path.join(base, "log_lines.parquet")).collect():
        d = decode(r.line)
        if d is not None:
            out[r.line_id] = d
    return out


def test_payload_key_profile(spark, sf001):
    acc = collections.defaultdict(lambda: [set(), None])
    for line_id, (cols, fields) in decoded_rows(spark, sf001).items():
        for key, value in fields.items():
            a = acc[(key, kind(value))]
            a[0].add(line_id)
            a[1] = cols[0] if a[1] is None else min(a[1], cols[0])
    want = {k: (len(v[0]), v[1]) for k, v in acc.items()}
    got = {(r.key, r.json_type): (r.lines, r.first_seen) for r in logs.payload_key_profile(spark, sf001).collect()}
    assert got == want


def test_hourly_volume_anomalies(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    hourly = collections.Counter()
    for cols, _ in decoded_rows(spark, base).values():
        if cols[9] is not None:
            hourly[(cols[9], cols[0].replace(minute=0, second=0, microsecond=0))] += 1
    want = {}
    for app in {a for a, _ in hourly}:
        hours = sorted(h for a, h in hourly if a == app)
        n = int((hours[-1] - hours[0]).total_seconds() // 3600) + 1
        series = [(hours[0] + dt.timedelta(hours=i)) for i in range(n)]
        values = [hourly.get((app, h), 0) for h in series]
        mean = sum(values) / n
        std = math.sqrt(sum((v - mean) ** 2 for v in values) / n)
        if std > 0:
            for h, v in zip(series, values):
                if abs((v - mean) / std) > 3:
                    want[(app, h)] = v
    got = {(r.container_app, r.hour): r.lines for r in logs.hourly_volume_anomalies(spark, base).collect()}
    assert got == want
