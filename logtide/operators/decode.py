"""Decoding log lines into structured logs, entirely with native Spark expressions.

A line is tried as syslog (without a priority) first, then as a Fluent Bit JSON envelope; a
line that is neither is an error row. The log body may embed a JSON payload, whose keys are
lifted into ``fields``. Program names that carry an ECS task ARN yield container identity, and
database slow-query entries yield the database user and connection id.

Every function here is a projection: no shuffle and no Python, so decoding runs inside
whole-stage code generation next to the scan that feeds it. Heavy intermediate values (the
header match, each JSON parse) are staged as their own columns so each is computed once per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions import json as J

# Header of a syslog line without priority: stamp, host, program, optional [pid], optional ':',
# optional single space. The body is everything after it, newlines included.
SYSLOG_HEADER = (
    r"^([A-Z][a-z]{2} [ 0-9][0-9] [0-9]{2}:[0-9]{2}:[0-9]{2}|[0-9]{4}-[0-9]{2}-[0-9]{2}T\S+)"
    r" (\S+) ([^\[: ]*)(?:\[[^\]]*\])?:? ?"
)
TRADITIONAL_STAMP = r"^[A-Z][a-z]{2} "
TRADITIONAL_FORMAT = "MMM d HH:mm:ss yyyy"
RFC3339_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"
# Fluent Bit times carry a numeric offset such as +0000; a trailing Z is rejected.
FLUENT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]Z"

# Payload keys that never become fields: the decoder owns them.
RESERVED_KEYS = ["prefix", "postfix", "decoder_msg_type", "timestamp", "hostname", "rawlog"]

# Container identity inside a program name: env--app/<task ARN prefix><task id>. Only the four
# US regions match; the task id is a UUID, 32 lower-case alphanumerics or a Glue job run id.
# What follows the name is tested first, and from a name's first character only, so that long
# names without it cost one pass. Groups: task, env, app.
CONTAINER_META = (
    r"(?<![a-z0-9-])(?=[a-z0-9-]++/arn%3Aaws%3Aecs%3Aus-(?:west|east)-[1-2]%3A[0-9]{12}%3Atask%2F"
    r"([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}|[a-z0-9]{32}|jr_[a-z0-9-]+))"
    r"([a-z0-9-]+)--([a-z0-9-]++)"
)

# Database slow-query header line: '# User@Host: name[name] @ ... Id: digits'. White space is
# the ASCII set [\t\n\f\r ], and the gap before 'Id:' stays on one line.
SLOW_QUERY_USER = (
    r"(?d)#[\t\n\f\r ]User@Host:[\t\n\f\r ]([a-zA-Z]+\[[a-zA-Z]+\])[\t\n\f\r ]@[\t\n\f\r ]"
    r".*Id:[\t\n\f\r ]+([0-9]+)"
)
RDS_HOST = "aws-rds"
FARGATE_HOST = "aws-fargate"
_MAXLEN = 2147483647


def _year(year: int | None) -> Column:
    if year is None:
        return F.lit(_dt.datetime.now(_dt.timezone.utc).year)
    return F.lit(int(year))


def parse_syslog(df: DataFrame, col: str = "line", year: int | None = None, prefix: str = "") -> DataFrame:
    """Add timestamp, hostname, programname, rawlog and error parsed from syslog ``col``.

    Only the short header is matched by the pattern; the body is cut off by length, so a long
    body is never scanned by the regular expression. ``prefix`` names the added columns.
    """
    hdr, stamp, ts = f"__{prefix}hdr", f"__{prefix}stamp", f"__{prefix}ts"
    line = F.col(col)
    staged = df.withColumn(hdr, F.regexp_extract(line, SYSLOG_HEADER, 0))
    staged = staged.withColumn(stamp, F.regexp_extract(F.col(hdr), SYSLOG_HEADER, 1))
    traditional = F.col(stamp).rlike(TRADITIONAL_STAMP)
    parsed = F.when(
        traditional,
        F.try_to_timestamp(
            F.concat(F.regexp_replace(F.col(stamp), "  ", " "), F.lit(" "), _year(year).cast("string")),
            F.lit(TRADITIONAL_FORMAT),
        ),
    ).when(F.col(hdr) != "", F.try_to_timestamp(F.col(stamp), F.lit(RFC3339_FORMAT)))
    staged = staged.withColumn(ts, parsed)
    ok = F.col(ts).isNotNull()
    out = staged.withColumns(
        {
            f"{prefix}timestamp": F.col(ts),
            f"{prefix}hostname": F.when(ok, F.regexp_extract(F.col(hdr), SYSLOG_HEADER, 2)),
            f"{prefix}programname": F.when(ok, F.regexp_extract(F.col(hdr), SYSLOG_HEADER, 3)),
            f"{prefix}rawlog": F.when(ok, F.substring(line, F.length(F.col(hdr)) + 1, F.lit(_MAXLEN))),
            f"{prefix}error": F.when(line.isNull(), F.lit("syslog: no line"))
            .when(F.col(hdr) == "", F.lit("syslog: line does not match the syslog layout"))
            .when(~ok, F.lit("syslog: unparsable timestamp")),
        }
    ).drop(hdr, stamp, ts)
    return J.fence_columns(
        out, [f"{prefix}{c}" for c in ("timestamp", "hostname", "programname", "rawlog", "error")]
    )


def parse_fluentbit(df: DataFrame, col: str = "line", prefix: str = "") -> DataFrame:
    """Add timestamp, hostname, rawlog, container env/app/task and error of a Fluent Bit line.

    Checks run in order: one JSON object; ``fluent_ts`` a non-empty string; it parses with a
    numeric offset; ``log`` a string (possibly empty). Unknown keys are ignored.
    """
    stem = f"__fb_{prefix}"
    env = f"{stem}env"
    staged = J.add_strict_json(df, col, env)
    v = F.col(env)
    staged = staged.withColumns(
        {
            f"{stem}tstext": J.as_string(J.member(v, "fluent_ts")),
            f"{stem}log": J.as_string(J.member(v, "log")),
            f"{stem}def": J.as_string(J.member(v, "ecs_task_definition")),
            f"{stem}arn": J.as_string(J.member(v, "ecs_task_arn")),
            f"{stem}obj": v.isNotNull() & J.text_is_object(F.col(col)),
        }
    )
    tstext = F.col(f"{stem}tstext")
    ts = F.try_to_timestamp(tstext, F.lit(FLUENT_FORMAT))
    staged = staged.withColumn(f"{stem}ts", ts)
    error = (
        F.when(~F.col(f"{stem}obj"), F.lit("fluentbit: not one JSON object"))
        .when(tstext.isNull() | (tstext == ""), F.lit("fluentbit: no timestamp"))
        .when(F.col(f"{stem}ts").isNull(), F.lit("fluentbit: timestamp has bad format"))
        .when(F.col(f"{stem}log").isNull(), F.lit("fluentbit: no log"))
    )
    staged = staged.withColumn(f"{prefix}error", error)
    ok = F.col(f"{prefix}error").isNull()
    parts = F.split(F.col(f"{stem}def"), "--", 3)
    three = F.coalesce(F.size(parts) == 3, F.lit(False))
    arn = F.col(f"{stem}arn")
    has_slash = F.coalesce(F.instr(arn, "/") > 0, F.lit(False))
    out = staged.withColumns(
        {
            f"{prefix}timestamp": F.when(ok, F.col(f"{stem}ts")),
            f"{prefix}hostname": F.when(ok, F.lit(FARGATE_HOST)),
            f"{prefix}rawlog": F.when(ok, F.col(f"{stem}log")),
            f"{prefix}container_env": F.when(ok & three, parts[0]),
            f"{prefix}container_app": F.when(ok & three, parts[1]),
            f"{prefix}container_task": F.when(ok & has_slash, F.substring_index(arn, "/", -1)),
        }
    )
    out = out.drop(*[c for c in out.columns if c.startswith(f"{stem}")])
    names = ("timestamp", "hostname", "rawlog", "container_env", "container_app", "container_task", "error")
    return J.fence_columns(out, [f"{prefix}{c}" for c in names])


def extract_json_payload(df: DataFrame, col: str = "rawlog", prefix: str = "") -> DataFrame:
    """Add has_payload, prefix, postfix and fields of the JSON object embedded in ``col``.

    The candidate runs from the first '{' to the last '}' and must be exactly one JSON object
    with at least one key. Reserved keys are dropped after that test.
    """
    text = F.col(col)
    first, last, cand, obj = (f"__{prefix}first", f"__{prefix}last", f"__{prefix}cand", f"__{prefix}obj")
    staged = df.withColumns(
        {
            first: F.instr(text, "{"),
            # Position of the last '}': the text after it is what substring_index keeps.
            last: F.when(F.instr(text, "}") > 0, F.length(text) - F.length(F.substring_index(text, "}", -1))),
        }
    )
    has_span = F.coalesce((F.col(first) > 0) & (F.col(last) > F.col(first)), F.lit(False))
    staged = staged.withColumn(
        cand, F.when(has_span, F.substring(text, F.col(first), F.col(last) - F.col(first) + 1))
    )
    staged = J.add_strict_json(staged, cand, f"__{prefix}json")
    staged = staged.withColumn(obj, J.as_object(F.col(f"__{prefix}json")))
    found = F.coalesce(F.size(F.col(obj)) > 0, F.lit(False))
    staged = staged.withColumn(f"{prefix}has_payload", found)
    found = F.col(f"{prefix}has_payload")
    reserved = F.array(*[F.lit(k) for k in RESERVED_KEYS])
    out = staged.withColumns(
        {
            f"{prefix}prefix": F.when(found, F.substring(text, F.lit(1), F.col(first) - 1)),
            f"{prefix}postfix": F.when(found, F.substring(text, F.col(last) + 1, F.lit(_MAXLEN))),
            f"{prefix}fields": F.when(
                found, F.map_filter(F.col(obj), lambda k, v: ~F.array_contains(reserved, k))
            ),
        }
    )
    out = out.drop(first, last, cand, obj, f"__{prefix}json")
    return J.fence_columns(out, [f"{prefix}{c}" for c in ("has_payload", "prefix", "postfix", "fields")])


def slow_query_columns(hostname: Column, rawlog: Column) -> dict[str, Column]:
    gate = F.coalesce(hostname == RDS_HOST, F.lit(False)) & F.coalesce(
        rawlog.rlike(SLOW_QUERY_USER), F.lit(False)
    )
    return {
        "user": F.when(gate, F.regexp_extract(rawlog, SLOW_QUERY_USER, 1)),
        "user_id": F.when(gate, F.regexp_extract(rawlog, SLOW_QUERY_USER, 2)),
    }


def enrich_slow_queries(df: DataFrame, hostname: str = "hostname", rawlog: str = "rawlog") -> DataFrame:
    """Add user and user_id from slow-query entries of the database host."""
    return df.withColumns(slow_query_columns(F.col(hostname), F.col(rawlog)))


def container_meta_columns(programname: Column) -> dict[str, Column]:
    matched = F.coalesce(programname.rlike(CONTAINER_META), F.lit(False))
    return {
        "container_env": F.when(matched, F.regexp_extract(programname, CONTAINER_META, 2)),
        "container_app": F.when(matched, F.regexp_extract(programname, CONTAINER_META, 3)),
        "container_task": F.when(matched, F.regexp_extract(programname, CONTAINER_META, 1)),
    }


def enrich_container_meta(df: DataFrame, programname: str = "programname") -> DataFrame:
    """Add container env, app and task found in a program name carrying a task ARN."""
    return df.withColumns(container_meta_columns(F.col(programname)))


LOG_COLUMNS = [
    "timestamp",
    "hostname",
    "programname",
    "rawlog",
    "decoder_msg_type",
    "prefix",
    "postfix",
    "env",
    "container_env",
    "container_app",
    "container_task",
    "user",
    "user_id",
    "fields",
    "error",
]


def decode_logs(
    df: DataFrame, env: str, year: int | None = None, col: str = "line", keep: list[str] | None = None
) -> DataFrame:
    """Whole decode: detect the format of ``col`` and produce one structured log per row.

    Syslog is tried first, then Fluent Bit. Payload keys are merged with per-path precedence:
    on syslog, the payload's programname wins and container identity derived from it yields to
    non-empty payload strings, while a slow-query match beats payload user fields; on Fluent Bit,
    payload container keys always win and programname and users come only from the payload.
    A winning value that is not a string gives NULL in its column and stays in ``fields``.

    ``keep`` lists input columns to carry through (default: all input columns except ``col``).
    """
    keep = [c for c in df.columns if c != col] if keep is None else keep
    line = "__line"
    staged = df.select(*[F.col(c) for c in keep], F.col(col).alias(line))
    staged = parse_syslog(staged, line, year, prefix="s_")
    syslog_ok = F.col("s_error").isNull()
    staged = staged.withColumn("__fline", F.when(~syslog_ok, F.col(line)))
    staged = parse_fluentbit(staged, "__fline", prefix="f_")
    fluent_ok = ~syslog_ok & F.col("f_error").isNull()
    staged = staged.withColumns(
        {
            "__path": J.fence(F.when(syslog_ok, F.lit("s")).when(fluent_ok, F.lit("f"))),
            "__raw": F.when(syslog_ok, F.col("s_rawlog")).when(fluent_ok, F.col("f_rawlog")),
        }
    )
    staged = extract_json_payload(staged, "__raw", prefix="p_")
    fields = F.col("p_fields")

    def pv(key: str) -> Column:
        return F.try_element_at(fields, F.lit(key))

    staged = staged.withColumns(
        {f"__pv_{k}": pv(k) for k in ("programname", "container_env", "container_app", "container_task", "user", "user_id")}
    )
    staged = staged.withColumns(
        {f"__ps_{k}": J.as_string(F.col(f"__pv_{k}")) for k in ("programname", "container_env", "container_app", "container_task", "user", "user_id")}
    )
    is_syslog = F.col("__path") == "s"
    is_fluent = F.col("__path") == "f"
    staged = staged.withColumn(
        "__prog",
        F.when(
            is_syslog,
            F.when(F.col("__pv_programname").isNotNull(), F.col("__ps_programname")).otherwise(
                F.col("s_programname")
            ),
        ).when(is_fluent, F.col("__ps_programname")),
    )
    staged = staged.withColumns(
        {f"__m_{k}": v for k, v in container_meta_columns(F.when(is_syslog, F.col("__prog"))).items()}
    )
    staged = staged.withColumns(
        {f"__q_{k}": v for k, v in slow_query_columns(F.col("s_hostname"), F.col("s_rawlog")).items()}
    )
    meta_hit = F.col("__m_container_env").isNotNull()

    def container(key: str) -> Column:
        payload_text = F.col(f"__ps_{key}")
        syslog_value = F.when(
            meta_hit,
            F.when(payload_text.isNotNull() & (payload_text != ""), payload_text).otherwise(
                F.col(f"__m_{key}")
            ),
        ).otherwise(payload_text)
        fluent_value = F.when(F.col(f"__pv_{key}").isNotNull(), payload_text).otherwise(F.col(f"f_{key}"))
        return F.when(is_syslog, syslog_value).when(is_fluent, fluent_value)

    slow_hit = F.col("__q_user").isNotNull()
    payload_type = F.when(F.col("p_has_payload"), F.lit("Kayvee"))
    empty = F.create_map().cast(J.VARIANT_MAP)
    decoded = staged.select(
        *[F.col(c) for c in keep],
        F.when(is_syslog, F.col("s_timestamp")).when(is_fluent, F.col("f_timestamp")).alias("timestamp"),
        F.when(is_syslog, F.col("s_hostname")).when(is_fluent, F.col("f_hostname")).alias("hostname"),
        F.col("__prog").alias("programname"),
        F.col("__raw").alias("rawlog"),
        F.when(is_syslog, F.coalesce(payload_type, F.lit("syslog")))
        .when(is_fluent, F.coalesce(payload_type, F.lit("fluentbit")))
        .alias("decoder_msg_type"),
        F.col("p_prefix").alias("prefix"),
        F.col("p_postfix").alias("postfix"),
        F.when(F.col("__path").isNotNull(), F.lit(env)).alias("env"),
        *[container(k).alias(k) for k in ("container_env", "container_app", "container_task")],
        F.when(is_syslog & slow_hit, F.col("__q_user"))
        .when(F.col("__path").isNotNull(), F.col("__ps_user"))
        .alias("user"),
        F.when(is_syslog & slow_hit, F.col("__q_user_id"))
        .when(F.col("__path").isNotNull(), F.col("__ps_user_id"))
        .alias("user_id"),
        F.when(F.col("__path").isNotNull(), F.coalesce(fields, empty)).alias("fields"),
        F.when(
            F.col("__path").isNull(),
            F.concat_ws("; ", F.lit("unable to parse log line"), F.col("s_error"), F.col("f_error")),
        ).alias("error"),
    )
    return J.fence_columns(decoded, LOG_COLUMNS)
