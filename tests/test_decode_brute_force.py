"""decode_logs equals a plain-Python decoder written straight from the decoding rules, on every
stored line (made-up test data, including malformed lines)."""

import datetime as dt
import json
import os
import re

import pytest

from logtide.plans import logs

HEADER = re.compile(
    r"([A-Z][a-z]{2} [ 0-9][0-9] [0-9]{2}:[0-9]{2}:[0-9]{2}|[0-9]{4}-[0-9]{2}-[0-9]{2}T[^\t\n\f\r\v ]+)"
    r" ([^\t\n\f\r\v ]+) ([^\[: ]*)(?:\[[^\]]*\])?:? ?"
)
RFC3339 = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,9}))?(Z|[+-][0-9]{2}:[0-9]{2})")
FLUENT = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,9}))?([+-][0-9]{4})")
CONTAINER = re.compile(
    r"([a-z0-9-]+)--([a-z0-9-]+)/arn%3Aaws%3Aecs%3Aus-(?:west|east)-[1-2]%3A[0-9]{12}%3Atask%2F"
    r"([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}|[a-z0-9]{32}|jr_[a-z0-9-]+)"
)
SLOW = re.compile(r"#[\t\n\f\r ]User@Host:[\t\n\f\r ]([a-zA-Z]+\[[a-zA-Z]+\])[\t\n\f\r ]@[\t\n\f\r ][^\n]*Id:[\t\n\f\r ]+([0-9]+)")
RESERVED = {"prefix", "postfix", "decoder_msg_type", "timestamp", "hostname", "rawlog"}
MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()


def strict_json(text):
    def bad_constant(name):
        raise ValueError(name)

    try:
        return True, json.loads(text, parse_constant=bad_constant)
    except (ValueError, RecursionError):
        return False, None


def instant(groups, offset):
    y, mo, d, h, mi, s, frac = groups
    micros = int((frac or "0").ljust(9, "0")[:6])
    try:
        local = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros)
    except ValueError:
        return None
    if offset in ("Z",):
        minutes = 0
    else:
        sign = -1 if offset[0] == "-" else 1
        digits = offset[1:].replace(":", "")
        minutes = sign * (int(digits[:2]) * 60 + int(digits[2:]))
    return local - dt.timedelta(minutes=minutes)


def syslog(line, year):
    m = HEADER.match(line)
    if not m:
        return None
    stamp, host, prog = m.groups()
    if re.match(r"[A-Z][a-z]{2} ", stamp):
        mon, day, clock = stamp[:3], stamp[4:6].strip(), stamp[7:]
        if mon not in MONTHS or not day.isdigit():
            return None
        try:
            ts = dt.datetime(year, MONTHS.index(mon) + 1, int(day), *map(int, clock.split(":")))
        except ValueError:
            return None
    else:
        r = RFC3339.fullmatch(stamp)
        ts = instant(r.groups()[:7], r.group(8)) if r else None
        if ts is None:
            return None
    return ts, host, prog, line[m.end():]


def fluent(line):
    ok, env = strict_json(line)
    if not ok or not isinstance(env, dict):
        return None
    text = env.get("fluent_ts")
    if not isinstance(text, str) or text == "":
        return None
    m = FLUENT.fullmatch(text)
    ts = instant(m.groups()[:7], m.group(8)) if m else None
    if ts is None or not isinstance(env.get("log"), str):
        return None
    definition, arn = env.get("ecs_task_definition"), env.get("ecs_task_arn")
    parts = definition.split("--", 2) if isinstance(definition, str) else []
    task = arn.rsplit("/", 1)[1] if isinstance(arn, str) and "/" in arn else None
    return ts, env["log"], (parts[0] if len(parts) == 3 else None), (parts[1] if len(parts) == 3 else None), task


def payload(text):
    first, last = text.find("{"), text.rfind("}")
    if first < 0 or last <= first:
        return None
    ok, obj = strict_json(text[first:last + 1])
    if not ok or not isinstance(obj, dict) or not obj:
        return None
    return text[:first], text[last + 1:], {k: v for k, v in obj.items() if k not in RESERVED}


def text_of(fields, key):
    value = fields.get(key)
    return value if isinstance(value, str) else None


def decode(line, env="production", year=2026):
    s = syslog(line, year)
    if s is not None:
        ts, host, prog, raw = s
        p = payload(raw)
        fields = p[2] if p else {}
        program = text_of(fields, "programname") if "programname" in fields else prog
        meta = CONTAINER.search(program) if program else None
        cont = []
        for i, key in enumerate(("container_env", "container_app", "container_task")):
            mine = text_of(fields, key)
            cont.append((mine if mine else meta.group(i + 1)) if meta else mine)
        slow = SLOW.search(raw) if host == "aws-rds" else None
        user = slow.group(1) if slow else text_of(fields, "user")
        user_id = slow.group(2) if slow else text_of(fields, "user_id")
        kind = "Kayvee" if p else "syslog"
    else:
        f = fluent(line)
        if f is None:
            return None
        ts, raw, f_env, f_app, f_task = f
        host = "aws-fargate"
        p = payload(raw)
        fields = p[2] if p else {}
        program = text_of(fields, "programname")
        cont = [text_of(fields, k) if k in fields else v
                for k, v in (("container_env", f_env), ("container_app", f_app), ("container_task", f_task))]
        user, user_id = text_of(fields, "user"), text_of(fields, "user_id")
        kind = "Kayvee" if p else "fluentbit"
    prefix, postfix = (p[0], p[1]) if p else (None, None)
    return (ts, host, program, raw, kind, prefix, postfix, env, *cont, user, user_id), fields


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_logs_equals_plain_python(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    lines = {r.line_id: r.line for r in spark.read.parquet(os.path.join(base, "log_lines.parquet")).collect()}
    rows = logs.decode_logs(spark, base).collect()
    assert len(rows) >= len(lines)
    for r in rows:
        want = decode(lines[r.line_id])
        if want is None:
            assert r.error is not None and r.timestamp is None and r.fields is None, r.line_id
            continue
        columns, fields = want
        got = (r.timestamp, r.hostname, r.programname, r.rawlog, r.decoder_msg_type, r.prefix, r.postfix, r.env,
               r.container_env, r.container_app, r.container_task, r.user, r.user_id)
        assert r.error is None, r.line_id
        assert got == columns, r.line_id
        assert {k: json.loads(v.toJson()) for k, v in r.fields.items()} == fields, r.line_id
