"""Route tables and the reports on them equal plain-Python extraction from decoded payloads, on
every stored line (made-up test data, with malformed routing blocks)."""

import collections
import os

import pytest

from logtide.plans import routes
from test_decode_brute_force import decode


def text(v):
    return v if isinstance(v, str) else ""


def non_empty_or(v, default):
    return v if isinstance(v, str) and v else default


def dims(v):
    return list(v) if isinstance(v, list) and all(isinstance(x, str) for x in v) else []


def route_rows(lines):
    meta_rows, named, typed = [], [], collections.defaultdict(list)
    for line_id, line in lines:
        out = decode(line)
        if out is None:
            continue
        fields = out[1]
        meta = fields.get("_kvmeta")
        obj = isinstance(meta, dict)
        raw = meta.get("routes") if obj else None
        raw = raw if isinstance(raw, list) else []
        meta_rows.append((line_id, text(meta.get("team")) if obj else "", text(meta.get("kv_version")) if obj else "",
                          text(meta.get("kv_language")) if obj else ""))
        for i, r in enumerate(raw):
            if not isinstance(r, dict):
                continue
            kind, rule = text(r.get("type")), text(r.get("rule"))
            named.append((line_id, i, kind, rule))
            series = text(r.get("series"))
            if kind == "metrics" and series:
                typed["metrics"].append((line_id, i, rule, series, dims(r.get("dimensions")),
                                         non_empty_or(r.get("value_field"), "value")))
            if kind == "analytics" and series:
                typed["analytics"].append((line_id, i, rule, series))
            if kind == "notifications" and text(r.get("channel")) and text(r.get("message")):
                typed["notifications"].append((line_id, i, rule, r["channel"], non_empty_or(r.get("icon"), ":ghost:"),
                                               r["message"], non_empty_or(r.get("user"), "logging-pipeline")))
            if kind == "alerts" and series:
                typed["alerts"].append((line_id, i, rule, series, dims(r.get("dimensions")),
                                        non_empty_or(r.get("stat_type"), "counter"), non_empty_or(r.get("value_field"), "value")))
    return meta_rows, named, typed


def rows(df):
    return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def canon(items):
    return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in items)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_route_tables_equal_plain_python(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    lines = [(r.line_id, r.line) for r in spark.read.parquet(os.path.join(base, "log_lines.parquet")).collect()]
    meta_rows, named, typed = route_rows(lines)
    assert rows(routes.extract_route_meta(spark, base).select("line_id", "team", "kv_version", "kv_language")) == canon(meta_rows)
    assert rows(routes.rule_names(spark, base)) == canon(named)
    assert rows(routes.metric_routes(spark, base)) == canon(typed["metrics"])
    assert rows(routes.analytics_routes(spark, base)) == canon(typed["analytics"])
    assert rows(routes.notification_routes(spark, base)) == canon(typed["notifications"])
    assert rows(routes.alert_routes(spark, base)) == canon(typed["alerts"])


def test_metric_series_totals_equal_plain_python(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    lines = {r.line_id: r.line for r in spark.read.parquet(os.path.join(base, "log_lines.parquet")).collect()}
    totals = collections.defaultdict(lambda: [0, 0, 0.0])
    for line_id, line in lines.items():
        out = decode(line)
        if out is None:
            continue
        fields = out[1]
        _, _, typed = route_rows([(line_id, line)])
        for _, _, _, series, _, value_field in typed["metrics"]:
            value = fields.get(value_field)
            t = totals[series]
            t[0] += 1
            if isinstance(value, (int, float)) and not isinstance(value, bool):
                t[1] += 1
                t[2] += float(value)
    got = {r.series: (r.events, r.valued, r.total) for r in routes.metric_series_totals(spark, base).collect()}
    assert set(got) == set(totals)
    for series, (events, valued, total) in totals.items():
        g = got[series]
        assert (g[0], g[1]) == (events, valued)
        assert (g[2] is None and valued == 0) or abs(g[2] - total) <= 1e-6 * max(1.0, abs(total))
