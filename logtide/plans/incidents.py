"""Jobs for developers on call: crashes grouped by their stack, and notifications without their repeats."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide import session
from logtide.operators import routes as R
from logtide.plans.logs import _good_logs, once
from logtide.plans.routes import ROUTE_KEY, _named_routes

# A stack frame: indented, "at", a name, and a place in parentheses.
FRAME = r"^[ \t]+at ([^ \t]+) \([\s\S]*\)\z"
QUIET_HOURS = 4.0


def with_stack(logs: DataFrame, text: str = "rawlog") -> DataFrame:
    """Add ``frames``, the names of all stack frames in order, and ``error``, what the line before them says."""
    lines = F.transform(F.split(text, "\n", -1), lambda line: F.regexp_replace(line, r"\r\z", ""))
    first = F.array_position(F.transform("lines", lambda line: line.rlike(FRAME)), True).cast("int")
    said = F.btrim(F.substring_index(F.get("lines", first - 2), ":", 1), F.lit(" \t"))
    return logs.withColumn("lines", lines).withColumns({
        "frames": F.transform(F.filter("lines", lambda line: line.rlike(FRAME)), lambda line: F.regexp_extract(line, FRAME, 1)),
        "error": F.coalesce(F.when(first > 1, said), F.lit(""))}).drop("lines")


def crash_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every crash once, by its error and the names of its frames, with how often and where it happened."""
    logs = _good_logs(spark, base).select("line_id", "rawlog", "container_app", "timestamp").where(F.col("rawlog").rlike(r"[ \t]at [^ \t]+ \("))
    stacks = once(with_stack(logs).where(F.size("frames") > 0).drop("rawlog"))
    return stacks.groupBy("error", "frames").agg(
        F.count(F.lit(1)).alias("crashes"), F.count_distinct("container_app").alias("apps"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))


POST = ["line_id", "route_index", "channel", "message", "posted_at", "icon", "user", "rule"]


def _posts(batches, quiet: int):
    """The rows that are posted, each with the repeats held back until the next; rows come in order."""
    import pyarrow as pa

    post, held, schema = None, 0, None
    for batch in batches:
        schema = schema or batch.schema.append(pa.field("held_back", pa.int64()))
        done = []
        for row in batch.to_pylist():
            same = post and (post["channel"], post["message"]) == (row["channel"], row["message"])
            if same and row["posted_at"] - post["posted_at"] < quiet:
                held += 1
                continue
            if post:
                done.append({**post, "held_back": held})
            post, held = row, 0
        yield pa.RecordBatch.from_pylist(done, schema=schema)
    if post:
        yield pa.RecordBatch.from_pylist([{**post, "held_back": held}], schema=schema)


def posts(notifications: DataFrame, quiet_hours: float = QUIET_HOURS) -> DataFrame:
    """Hold back notifications that repeat a post of the same channel and message within the quiet time.

    ``notifications`` has the columns of :data:`POST`. Those held back don't prolong the wait.
    """
    session.ship_by_value(sys.modules[__name__])
    rows = notifications.select(*POST).withColumn("posted_at", F.unix_micros("posted_at"))
    rows = rows.repartition("channel", "message").sortWithinPartitions("channel", "message", "posted_at", "line_id", "route_index")
    quiet = int(quiet_hours * 3_600_000_000)
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(lambda batches: _posts(batches, quiet), f"{types}, held_back bigint").withColumn("posted_at", F.timestamp_micros("posted_at"))


def notifications_to_post(spark: SparkSession, base: str, quiet_hours: float = QUIET_HOURS) -> DataFrame:
    """The notifications of all logs that are worth a post, each with the number of repeats held back after it."""
    found = R.notification_routes(_named_routes(spark, base, keep=("line_id", "timestamp"))).withColumnRenamed("timestamp", "posted_at")
    return posts(once(found.select(*POST), ROUTE_KEY), quiet_hours)
