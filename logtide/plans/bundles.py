"""Jobs over stored log-service subscription bundles (table ``log_bundles``).

Bundles explode to one row per event (a narrow ``explode``), events are attributed to a source
kind, host and program by ordered rules, rendered as syslog lines and decoded like any line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide import session
from logtide.operators import decode as dec
from logtide.operators import unbundle as U
from logtide.plans.logs import DEFAULT_ENV, DEFAULT_YEAR

EVENT_COLUMNS = ["bundle_id", "event_index", "messageType", "owner", "logGroup", "logStream",
                 "event_id", "event_ts", "message", "error"]


def _bundles(spark: SparkSession, base: str) -> DataFrame:
    session.prepare(spark)
    return session.table(spark, base, "log_bundles")


def explode_log_bundles(spark: SparkSession, base: str) -> DataFrame:
    """One row per bundle event with its group, stream, owner and exact time."""
    return U.explode_log_bundles(_bundles(spark, base)).select(*EVENT_COLUMNS)


EXPLODE_KEEP = ["bundle_id", "messageType", "owner", "logGroup", "logStream"]
_WHO = ["source_kind", "hostname", "program", "lambda_prefix"]


def _good_events(spark: SparkSession, base: str) -> DataFrame:
    return U.explode_log_bundles(_bundles(spark, base)).where(F.col("error").isNull())


def _attributed_good_events(spark: SparkSession, base: str) -> DataFrame:
    """Good events with source kind, host and program; the group and stream rules run once per
    bundle, before the explode, and only the per-event part (a function's request UUID) after."""
    bundles = _bundles(spark, base)
    who = U.bundle_attribution(F.col("logGroup"), F.col("logStream"))
    bundles = bundles.withColumns({f"__{k}": who[k] for k in _WHO})
    events = U.explode_log_bundles(bundles, keep=EXPLODE_KEEP + [f"__{k}" for k in _WHO])
    events = events.where(F.col("error").isNull())
    program = U.event_program(F.col("__source_kind"), F.col("__program"), F.col("__lambda_prefix"), F.col("message"))
    return events.withColumns(
        {"source_kind": F.col("__source_kind"), "hostname": F.col("__hostname"), "programname": program}
    ).drop(*[f"__{k}" for k in _WHO])


def attribute_log_events(spark: SparkSession, base: str) -> DataFrame:
    """Source kind, host and program of each event by the six ordered rules."""
    return _attributed_good_events(spark, base).select(
        "bundle_id", "event_index", "source_kind", "hostname", "programname"
    )


def rendered_events(events: DataFrame) -> DataFrame:
    return events.withColumn(
        "line", U.render_line(F.col("event_ts"), F.col("hostname"), F.col("programname"), F.col("message"))
    )


def render_syslog_lines(spark: SparkSession, base: str) -> DataFrame:
    """Each attributed event as one RFC 3339 syslog line."""
    return rendered_events(_attributed_good_events(spark, base)).select("bundle_id", "event_index", "line")


def decode_bundle_events(spark: SparkSession, base: str) -> DataFrame:
    """Explode, attribute, render and decode every bundle event into a structured log."""
    rows = rendered_events(_attributed_good_events(spark, base)).select("bundle_id", "event_index", "source_kind", "line")
    decoded = dec.decode_logs(rows, DEFAULT_ENV, DEFAULT_YEAR, col="line", keep=["bundle_id", "event_index", "source_kind"])
    return decoded.select(
        "bundle_id", "event_index", "source_kind", "timestamp", "hostname", "programname", "rawlog",
        "decoder_msg_type", "container_env", "container_app", "container_task", "user", "user_id",
        "fields", "error",
    )


def source_kind_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly events, bundles and programs per source kind and log group."""
    rows = _attributed_good_events(spark, base)
    return rows.groupBy("source_kind", "logGroup", F.date_trunc("hour", "event_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("bundle_id").alias("bundles"),
        F.count_distinct("programname").alias("programs"),
    )


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per event id: the copy of the smallest bundle id, then event index; with copies."""
    kept = F.min_by(
        F.struct("bundle_id", "event_index", "logGroup", "logStream", "event_ts", "message"),
        F.struct("bundle_id", "event_index"),
    )
    agg = events.groupBy("event_id").agg(kept.alias("k"), F.count(F.lit(1)).alias("copies"))
    return agg.select(
        "event_id", "k.bundle_id", "k.event_index", "k.logGroup", "k.logStream", "k.event_ts", "k.message", "copies"
    )


def dedup_log_events(spark: SparkSession, base: str) -> DataFrame:
    """One copy of each log event across repeated bundle deliveries, counting the copies."""
    return dedup_events(_good_events(spark, base)).drop("event_index")


def lambda_request_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per function and hour: events, distinct request ids and events without one.

    Function and request id are read before copies are dropped, so that no message is shuffled.
    """
    # The function-group rule comes first, so matching its pattern alone is exactly the
    # 'lambda' source kind; the other five rules need not run.
    function = F.regexp_extract("logGroup", U.LAMBDA_GROUP, 1)
    request = F.regexp_extract("message", U.UUID, 0)
    events = _good_events(spark, base).select(
        "event_id", "bundle_id", "event_index", F.date_trunc("hour", "event_ts").alias("hour"),
        F.when(F.col("logGroup").rlike(U.LAMBDA_GROUP), function).alias("function"), F.nullif(request, F.lit("")).alias("request"),
    )
    first = F.min_by(F.struct("function", "hour", "request"), F.struct("bundle_id", "event_index"))
    rows = events.groupBy("event_id").agg(first.alias("k")).select("k.*").where(F.col("function").isNotNull())
    return rows.groupBy("function", "hour").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("request").alias("requests"),
        F.count(F.when(F.col("request").isNull(), 1)).alias("without_id"),
    )
