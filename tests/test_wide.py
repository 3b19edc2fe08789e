"""The wide log table loses no payload value and keeps its columns' types as it widens."""

import json
import os

from logtide.plans import logs, wide


def _logs(spark, payloads):
    rows = spark.createDataFrame([(k, json.dumps(p)) for k, p in enumerate(payloads)], "line_id bigint, payload string")
    nothing = [f"cast(null as string) as {c}" for c in wide.LOG[1:]]
    return rows.selectExpr("line_id", *nothing, "cast(parse_json(payload) as map<string, variant>) as fields")


def test_new_keys_widen_the_table_and_odd_values_stay(spark):
    first = _logs(spark, [{"n": 1, "x": 1.5, "ok": True, "hostname": "h"}, {"n": 2, "x": 2, "N": 3, "who": None}])
    columns = wide.payload_columns(first)
    assert columns == {"N": "bigint", "x": "double", "ok": "boolean", "who": "string"}
    later = _logs(spark, [{"N": 1.5, "x": 2, "new": {"a": 1}}])
    columns = wide.payload_columns(later, columns)
    assert columns["N"] == "bigint" and columns["new"] == "string"
    row = wide.widen(later, columns).first()
    assert (row["N"], row["x"], row["ok"], json.loads(row["new"])) == (None, 2.0, None, {"a": 1})
    assert list(row[wide.REST]) == ["N"]


def test_every_line_and_value_is_kept(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    table = wide.wide_log_table(spark, odd)
    added = [c for c in table.columns if c not in [*wide.LOG, wide.REST]]
    found = {r.line_id: sum(r[c] is not None for c in added) + len(r[wide.REST] or {}) for r in table.collect()}
    wanted = {r.line_id: r.n for r in logs._good_logs(spark, odd).selectExpr("line_id", "coalesce(cardinality(fields), 0) as n").collect()}
    assert added and {k: max(v, 0) for k, v in wanted.items()} == found
