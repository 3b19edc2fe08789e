"""Reports over decoded lines equal plain-Python aggregation of the plain-Python decoder's rows
(made-up test data)."""

import collections
import os

import pytest

from logtide.plans import logs
from test_decode_brute_force import decode


@pytest.fixture(scope="module")
def decoded(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    lines = {r.line_id: (r.line, r.received_at) for r in spark.read.parquet(os.path.join(base, "log_lines.parquet")).collect()}
    out = {}
    for line_id, (line, received) in lines.items():
        d = decode(line)
        if d is not None:
            cols, fields = d
            out[line_id] = dict(zip(["ts", "host", "prog", "raw", "kind", "prefix", "postfix", "env", "cenv", "capp",
                                     "ctask", "user", "user_id"], cols), fields=fields, received=received)
    return base, out


def hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


def test_container_app_hourly(spark, decoded):
    base, rows = decoded
    acc = collections.defaultdict(lambda: [0, 0, set(), set()])
    for r in rows.values():
        a = acc[(r["cenv"], r["capp"], hour(r["ts"]))]
        a[0] += 1
        a[1] += len(r["raw"].encode())
        a[2].add(r["host"])
        if r["ctask"] is not None:
            a[3].add(r["ctask"])
    want = {k: (v[0], v[1], len(v[2]), len(v[3])) for k, v in acc.items()}
    got = {(r.container_env, r.container_app, r.hour): (r.lines, r.bytes, r.hosts, r.tasks)
           for r in logs.container_app_hourly(spark, base).collect()}
    assert got == want


def test_task_lifetimes_and_slow_queries(spark, decoded):
    base, rows = decoded
    tasks = collections.defaultdict(list)
    slow = collections.defaultdict(list)
    for r in rows.values():
        if r["ctask"] is not None:
            tasks[(r["cenv"], r["capp"], r["ctask"])].append(r)
        if r["host"] == "aws-rds":
            slow[(r["prog"], r["user"])].append(r)
    want = {k: (min(x["ts"] for x in v), max(x["ts"] for x in v), len(v), len({x["host"] for x in v}),
                sum(len(x["raw"].encode()) for x in v)) for k, v in tasks.items()}
    got = {(r.container_env, r.container_app, r.container_task): (r.first_ts, r.last_ts, r.lines, r.hosts, r.bytes)
           for r in logs.task_lifetimes(spark, base).collect()}
    assert got == want
    want = {k: (len(v), len({x["user_id"] for x in v if x["user_id"] is not None}), min(x["ts"] for x in v),
                max(x["ts"] for x in v)) for k, v in slow.items()}
    got = {(r.database, r.user): (r.entries, r.connections, r.first_ts, r.last_ts)
           for r in logs.slow_query_by_user(spark, base).collect()}
    assert got == want


def top(counter, n):
    ranked = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0] is None, (kv[0] or "").encode()))
    return [(i + 1, k, c) for i, (k, c) in enumerate(ranked[:n])]


def test_top_programs_titles_and_error_share(spark, decoded):
    base, rows = decoded
    progs = collections.defaultdict(collections.Counter)
    titles = collections.defaultdict(collections.Counter)
    levels = collections.defaultdict(lambda: [0, 0])
    for r in rows.values():
        progs[r["host"]][r["prog"]] += 1
        title, level = r["fields"].get("title"), r["fields"].get("level")
        if r["capp"] is not None and isinstance(title, str):
            titles[r["capp"]][title] += 1
        if r["capp"] is not None and isinstance(level, str):
            a = levels[(r["capp"], hour(r["ts"]))]
            a[0] += 1
            a[1] += level.strip().lower() in ("error", "critical")
    want = {(h, rank): (p, c) for h, cnt in progs.items() for rank, p, c in top(cnt, 3)}
    got = {(r.hostname, r.rank): (r.programname, r.lines) for r in logs.top_programs_by_host(spark, base).collect()}
    assert got == want
    want = {(a, rank): (t, c) for a, cnt in titles.items() for rank, t, c in top(cnt, 5)}
    got = {(r.container_app, r.rank): (r.title, r.lines) for r in logs.top_titles_per_app(spark, base).collect()}
    assert got == want
    want = {k: (v[0], v[1]) for k, v in levels.items()}
    got = {(r.container_app, r.hour): (r.leveled, r.errors) for r in logs.error_level_share(spark, base).collect()}
    assert got == want
