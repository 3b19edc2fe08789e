# All rows here are made up for the tests; several are deliberately malformed or corrupted.

import json

from logtide.operators import decode as dec
from logtide.operators import routes as R

T = "2024-01-01T00:00:07+00:00"


def named(spark, payloads):
    lines = [f"{T} h p: {json.dumps(p) if not isinstance(p, str) else p}" for p in payloads]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    logs = dec.decode_logs(df, "e", 2024)
    return logs, R.rule_names(logs, "fields", keep=["line_id", "fields"])


def test_missing_or_empty_metadata_gives_no_routes(spark):
    logs, rules = named(spark, [{"a": 1}, {"_kvmeta": {}}, {"_kvmeta": {"team": "t"}}, {"_kvmeta": 5}])
    assert rules.count() == 0
    meta = {r.line_id: r for r in R.extract_route_meta(logs).collect()}
    assert meta[2].team == "t" and meta[2].routes == []
    assert meta[3].team == "" and meta[3].kv_version == ""


def test_typed_routes_with_defaults_and_drops(spark):
    routes = [
        {"type": "metrics", "rule": "m1", "series": "s1", "dimensions": ["a", "b"]},
        {"type": "metrics", "rule": "m2", "series": "s2", "dimensions": ["a", 1], "value_field": "v"},
        {"type": "metrics", "rule": "m3", "series": 5},
        None,
        {"type": "analytics", "rule": "a1", "series": "as"},
        {"type": "notifications", "rule": "n1", "channel": "#c", "message": "hi"},
        {"type": "notifications", "rule": "n2", "channel": "#c"},
        {"type": "alerts", "rule": "al", "series": "x", "stat_type": "gauge"},
        {"type": "Metrics", "rule": "odd", "series": "s"},
        {"type": 7, "rule": 8},
    ]
    logs, rules = named(spark, [{"_kvmeta": {"team": "t", "kv_version": "1", "routes": routes}}])
    listed = [(r.route_index, r.route_type, r.rule) for r in rules.orderBy("route_index").collect()]
    assert listed == [(0, "metrics", "m1"), (1, "metrics", "m2"), (2, "metrics", "m3"), (4, "analytics", "a1"),
                      (5, "notifications", "n1"), (6, "notifications", "n2"), (7, "alerts", "al"),
                      (8, "Metrics", "odd"), (9, "", "")]
    metrics = {r.route_index: r for r in R.metric_routes(rules).collect()}
    assert set(metrics) == {0, 1}
    assert metrics[0].dimensions == ["a", "b"] and metrics[0].value_field == "value"
    assert metrics[1].dimensions == [] and metrics[1].value_field == "v"
    notes = R.notification_routes(rules).collect()
    assert [(n.rule, n.icon, n.user) for n in notes] == [("n1", ":ghost:", "logging-pipeline")]
    alerts = R.alert_routes(rules).collect()
    assert [(a.series, a.stat_type, a.value_field) for a in alerts] == [("x", "gauge", "value")]
    assert [r.series for r in R.analytics_routes(rules).collect()] == ["as"]
