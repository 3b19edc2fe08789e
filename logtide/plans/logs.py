"""Jobs over shipped log lines (table ``log_lines``): decoding and the reports built on it.

Each public function takes ``(spark, base)``, where ``base`` is the folder holding the tables,
and returns a DataFrame. Decoding is a narrow projection over every row; reports add one
aggregation each. Lines shipped twice share a ``line_id``: a report first projects the few
small columns it needs and only then drops copies (a map-side combined aggregation on
``line_id``), so the raw line text never crosses a shuffle and a hot group of copies is
combined in every task before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide import session
from logtide.functions import json as J
from logtide.operators import decode as dec

# Environment name stamped on decoded logs, and the year assumed for syslog stamps that carry
# none (traditional 'Mmm d HH:mm:ss' stamps); the stored logs are from that year.
DEFAULT_ENV = "production"
DEFAULT_YEAR = 2026


def _lines(spark: SparkSession, base: str) -> DataFrame:
    session.prepare(spark)
    return session.table(spark, base, "log_lines")


def _unique_lines(spark: SparkSession, base: str) -> DataFrame:
    """One row per line_id (rows sharing a line_id are copies of one shipped line)."""
    return _lines(spark, base).dropDuplicates(["line_id"])


def decoded_lines(
    spark: SparkSession, base: str, env: str = DEFAULT_ENV, year: int = DEFAULT_YEAR, unique: bool = True
) -> DataFrame:
    lines = _unique_lines(spark, base) if unique else _lines(spark, base)
    return dec.decode_logs(lines, env, year, col="line")


def _good_logs(spark: SparkSession, base: str) -> DataFrame:
    """Decoded lines without error, every shipped copy included (see :func:`once`)."""
    return decoded_lines(spark, base, unique=False).where(F.col("error").isNull())


def once(df: DataFrame, key: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Drop shipped copies: one row per ``key`` (copies of a line decode identically)."""
    return df.dropDuplicates(list(key))


def _syslog_ok(spark: SparkSession, base: str, year: int) -> DataFrame:
    parsed = dec.parse_syslog(_lines(spark, base).select("line_id", "line"), "line", year)
    return parsed.where(F.col("error").isNull())


def parse_syslog(spark: SparkSession, base: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Split each syslog line into timestamp, hostname, programname and body (rawlog)."""
    parsed = dec.parse_syslog(_lines(spark, base).select("line_id", "line"), "line", year)
    return parsed.select("line_id", "timestamp", "hostname", "programname", "rawlog", "error")


def parse_fluentbit(spark: SparkSession, base: str) -> DataFrame:
    """Read each line as a Fluent Bit JSON envelope."""
    parsed = dec.parse_fluentbit(_lines(spark, base).select("line_id", "line"), "line")
    return parsed.select(
        "line_id", "timestamp", "hostname", "rawlog", "container_env", "container_app",
        "container_task", "error",
    )


def extract_json_payload(spark: SparkSession, base: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Lift the JSON object embedded in each syslog body into prefix, postfix and fields."""
    rows = dec.extract_json_payload(_syslog_ok(spark, base, year), "rawlog")
    return rows.select("line_id", "has_payload", "prefix", "postfix", "fields")


def enrich_slow_queries(spark: SparkSession, base: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Database user and connection id of slow-query entries (NULL elsewhere)."""
    rows = dec.enrich_slow_queries(_syslog_ok(spark, base, year))
    return rows.select("line_id", "user", "user_id")


def enrich_container_meta(spark: SparkSession, base: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Container env, app and task derived from program names carrying a task ARN."""
    rows = dec.enrich_container_meta(_syslog_ok(spark, base, year))
    return rows.select("line_id", "container_env", "container_app", "container_task")


def decode_logs(
    spark: SparkSession, base: str, env: str = DEFAULT_ENV, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Whole decode of every shipped line (copies kept) into one structured log row."""
    rows = decoded_lines(spark, base, env, year, unique=False)
    return rows.select("line_id", *dec.LOG_COLUMNS)


def decode_outcome_report(spark: SparkSession, base: str) -> DataFrame:
    """Decoded and failed lines per source file and decoder result, with their share."""
    rows = dec.decode_logs(_lines(spark, base), DEFAULT_ENV, DEFAULT_YEAR, col="line", keep=["line_id", "source_path"])
    outcome = F.when(F.col("error").isNotNull(), F.lit("error")).otherwise(F.col("decoder_msg_type"))
    counted = rows.groupBy("source_path", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("line_id").alias("distinct_lines")
    )
    per_file = Window.partitionBy("source_path")
    return counted.withColumn("share", F.col("rows") / F.sum("rows").over(per_file))


def _hour(ts: str = "timestamp"):
    return F.date_trunc("hour", F.col(ts))


def container_app_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly log volume per container env and app: lines, body bytes, hosts and tasks."""
    logs = once(_good_logs(spark, base).select(
        "line_id", "container_env", "container_app", _hour().alias("hour"),
        F.octet_length("rawlog").alias("size"), "hostname", "container_task",
    ))
    return logs.groupBy("container_env", "container_app", "hour").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"),
        F.count_distinct("hostname").alias("hosts"),
        F.count_distinct("container_task").alias("tasks"),
    )


def _top_n(counted: DataFrame, group: str, item: str, n: int) -> DataFrame:
    """Top ``n`` items per group by lines; ties go to the smaller item in binary order."""
    order = Window.partitionBy(group).orderBy(F.col("lines").desc(), F.col(item).cast("binary").asc_nulls_last())
    ranked = counted.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= n).select(group, "rank", item, "lines")


def top_titles_per_app(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The most frequent payload titles per container app."""
    logs = _good_logs(spark, base).where(F.col("container_app").isNotNull())
    title = J.as_string(F.try_element_at("fields", F.lit("title")))
    counted = (
        once(logs.select("line_id", "container_app", title.alias("title")).where(F.col("title").isNotNull()))
        .groupBy("container_app", "title")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return _top_n(counted, "container_app", "title", n)


def top_programs_by_host(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """The busiest program names on each host."""
    rows = once(_good_logs(spark, base).select("line_id", "hostname", "programname"))
    counted = rows.groupBy("hostname", "programname").agg(
        F.count(F.lit(1)).alias("lines")
    )
    return _top_n(counted, "hostname", "programname", n)


def error_level_share(spark: SparkSession, base: str) -> DataFrame:
    """Per app and hour, the share of leveled lines at error or critical level."""
    logs = _good_logs(spark, base).where(F.col("container_app").isNotNull())
    raw = J.as_string(F.try_element_at("fields", F.lit("level")))
    level = F.lower(F.regexp_replace(raw, r"(?U)^\s+|\s+$", ""))
    leveled = once(
        logs.select("line_id", "container_app", _hour().alias("hour"), level.alias("level")).where(
            F.col("level").isNotNull()
        )
    )
    return leveled.groupBy("container_app", "hour").agg(
        F.count(F.lit(1)).alias("leveled"),
        F.count(F.when(F.col("level").isin("error", "critical"), 1)).alias("errors"),
    ).withColumn("share", F.col("errors") / F.col("leveled"))


def ingest_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quantiles of shipping delay (receipt minus log time) per decoder result."""
    logs = _good_logs(spark, base)
    delay = (F.unix_micros("received_at") - F.unix_micros("timestamp")) / F.lit(1e6)
    rows = once(logs.select("line_id", "decoder_msg_type", delay.alias("delay")))
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], 10000)
    return rows.groupBy("decoder_msg_type").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"), F.max("delay").alias("max")
    ).select(
        "decoder_msg_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"), "max",
    )


def distinct_tasks_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct container tasks per app and day (HLL sketch, exact when small)."""
    logs = _good_logs(spark, base).where(
        F.col("container_app").isNotNull() & F.col("container_task").isNotNull()
    )
    logs = once(logs.select("line_id", "container_app", F.to_date("timestamp").alias("day"), "container_task"))
    return logs.groupBy("container_app", "day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("container_task", 15)).alias("tasks"),
        F.count(F.lit(1)).alias("lines"),
    )


def task_lifetimes(spark: SparkSession, base: str) -> DataFrame:
    """Per container task: first and last log time, lines, hosts and body bytes."""
    logs = once(_good_logs(spark, base).where(F.col("container_task").isNotNull()).select(
        "line_id", "container_env", "container_app", "container_task", "timestamp", "hostname",
        F.octet_length("rawlog").alias("size"),
    ))
    return logs.groupBy("container_env", "container_app", "container_task").agg(
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("hostname").alias("hosts"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"),
    )


def slow_query_by_user(spark: SparkSession, base: str) -> DataFrame:
    """Slow-query entries and distinct connections per database and database user."""
    logs = once(_good_logs(spark, base).where(F.col("hostname") == dec.RDS_HOST).select(
        "line_id", F.col("programname").alias("database"), "user", "user_id", "timestamp"
    ))
    return logs.groupBy("database", "user").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("user_id").alias("connections"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def payload_key_profile(spark: SparkSession, base: str) -> DataFrame:
    """Every payload key with its JSON type: distinct lines carrying it and first sighting."""
    logs = _good_logs(spark, base)
    keys = logs.select("line_id", "timestamp", F.explode("fields").alias("key", "value"))
    typed = once(
        keys.select("line_id", "timestamp", "key", J.json_kind(F.col("value")).alias("json_type")),
        ("line_id", "key"),
    )
    return typed.groupBy("key", "json_type").agg(
        F.count(F.lit(1)).alias("lines"), F.min("timestamp").alias("first_seen")
    )


def hourly_volume_anomalies(spark: SparkSession, base: str, threshold: float = 3.0) -> DataFrame:
    """Hours in which an app logged far more or fewer lines than its own usual level.

    Each app's series spans every hour from its first to its last active hour, quiet hours
    counting zero. Mean and population deviation come from sums over the active hours and the
    span length, so the zero hours never need to be materialised to be counted; a quiet hour is
    only generated (from the gap to the next active hour) when zero itself is an outlier.
    """
    hourly = (
        container_app_hourly(spark, base)
        .where(F.col("container_app").isNotNull())
        .groupBy("container_app", "hour")
        .agg(F.sum("lines").cast("double").alias("lines"))
    )
    per_app = Window.partitionBy("container_app")
    ordered = per_app.orderBy("hour")
    hours = (F.unix_seconds(F.max("hour").over(per_app)) - F.unix_seconds(F.min("hour").over(per_app))) / 3600 + 1
    stats = hourly.select(
        "container_app",
        "hour",
        "lines",
        F.lead("hour").over(ordered).alias("next_hour"),
        hours.alias("n"),
        F.sum("lines").over(per_app).alias("s"),
        F.sum(F.col("lines") * F.col("lines")).over(per_app).alias("q"),
    )
    stats = stats.withColumn("mean", F.col("s") / F.col("n")).withColumn(
        "std", F.sqrt(F.greatest(F.col("q") / F.col("n") - F.col("mean") * F.col("mean"), F.lit(0.0)))
    )
    stats = stats.where(F.col("std") > 0)
    active = stats.select("container_app", "hour", "lines", "mean", "std")
    zero_z = -F.col("mean") / F.col("std")
    gaps = stats.where(
        (F.abs(zero_z) > threshold)
        & F.col("next_hour").isNotNull()
        & (F.col("next_hour") > F.col("hour") + F.expr("INTERVAL 1 HOUR"))
    ).select(
        "container_app",
        F.explode(
            F.sequence(
                F.col("hour") + F.expr("INTERVAL 1 HOUR"),
                F.col("next_hour") - F.expr("INTERVAL 1 HOUR"),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("hour"),
        F.lit(0.0).alias("lines"),
        "mean",
        "std",
    )
    scored = active.unionByName(gaps).withColumn("z", (F.col("lines") - F.col("mean")) / F.col("std"))
    return scored.where(F.abs("z") > threshold).select(
        "container_app", "hour", F.col("lines").cast("bigint").alias("lines"), "mean", "std", "z"
    )
