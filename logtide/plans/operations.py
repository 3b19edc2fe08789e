"""Reports for those who run the log pipeline: retries, incidents, slow statements, costs, shards.

Each job takes ``(spark, base)``, where ``base`` holds the tables. All of them reduce rows to small
columns before the first shuffle, and order only summaries, whose number does not follow a hot
app's or shard's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide import session
from logtide.functions import json as J
from logtide.operators import decode as dec
from logtide.operators import routes as R
from logtide.plans.logs import DEFAULT_ENV, DEFAULT_YEAR, _good_logs, once
from logtide.plans.logtables import decoded_records
from logtide.sources import records as S

QUIET_SECONDS = 30 * 60


def sender_retry_report(spark: SparkSession, base: str) -> DataFrame:
    """Per tag: batches sent more than once, never delivered, or delivered twice.

    A batch is one idempotency key. A partial failure counts as delivered, as it is not retried.
    """
    session.prepare(spark)
    attempts = session.table(spark, base, "send_attempts").dropDuplicates(["attempt_id"])
    sent = F.count(F.when(F.col("outcome").isin("sent", "partial"), 1))
    batches = attempts.groupBy("epoch", "shard_id", "tag", "batch_no").agg(F.count(F.lit(1)).alias("n"), sent.alias("sent"))
    return batches.groupBy("tag").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("n").alias("attempts"),
        F.count_if(F.col("n") > 1).alias("retried"),
        F.max("n").alias("max_attempts"),
        F.count_if(F.col("sent") == 0).alias("unsent"),
        F.count_if(F.col("sent") > 1).alias("sent_twice"),
    )


def error_incidents(spark: SparkSession, base: str, quiet: int = QUIET_SECONDS) -> DataFrame:
    """Each app's error lines as incidents with at least ``quiet`` seconds between them."""
    raw = J.as_string(F.try_element_at("fields", F.lit("level")))
    level = F.lower(F.regexp_replace(raw, r"(?U)^\s+|\s+$", ""))
    lines = _good_logs(spark, base).where(F.col("container_app").isNotNull()).select(
        "line_id", "container_app", "container_task", "timestamp", level.alias("level"))
    return incidents(once(lines.where(F.col("level").isin("error", "critical"))), quiet)


def incidents(lines: DataFrame, quiet: int = QUIET_SECONDS) -> DataFrame:
    """Incidents of rows (container_app, container_task, timestamp, level).

    Lines in one slot of ``quiet`` seconds always share an incident, so slots are summed first and
    only they are put in order.
    """
    slot = F.floor(F.unix_micros("timestamp") / F.lit(quiet * 1_000_000)).cast("bigint")
    slots = lines.groupBy("container_app", slot.alias("slot"), "container_task").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("level") == "critical").alias("critical"))
    in_order = Window.partitionBy("container_app").orderBy("slot")
    earlier = in_order.rangeBetween(Window.unboundedPreceding, -1)
    dated = slots.select("*", F.min("first").over(in_order.rangeBetween(0, 0)).alias("opens"), F.max("last").over(earlier).alias("before"))
    apart = F.unix_micros("opens") - F.unix_micros("before") >= quiet * 1_000_000
    opened = F.when(F.col("before").isNull() | apart, F.col("opens"))
    started = F.max(opened).over(in_order.rangeBetween(Window.unboundedPreceding, 0))
    return dated.withColumn("started", started).groupBy("container_app", "started").agg(
        F.max("last").alias("ended"), F.sum("n").alias("errors"), F.sum("critical").alias("critical"),
        F.count_distinct("container_task").alias("tasks"))


def statement_shape(statement):
    """A statement without its literals, spacing and case, so that equal queries compare equal."""
    shape = F.regexp_replace(statement, r"'[^']*'", "?")
    shape = F.regexp_replace(shape, r"(?<![A-Za-z0-9_])[0-9]+(?![A-Za-z0-9_])", "?")
    shape = F.trim(F.regexp_replace(shape, r"[ \t\r\n]+", " "))
    return F.translate(shape, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def slow_query_digest(spark: SparkSession, base: str) -> DataFrame:
    """Per database and statement shape: slow queries, their time and the rows they examined."""
    logs = _good_logs(spark, base).where(F.col("hostname") == dec.RDS_HOST)
    entry = r"(?:^|\n)# Query_time:([^\n]*)\n?([\s\S]*)"
    numbers = F.regexp_extract("rawlog", entry, 1)
    rows = once(logs.select(
        "line_id", F.col("programname").alias("database"),
        F.when(F.col("rawlog").rlike(entry), statement_shape(F.regexp_extract("rawlog", entry, 2))).alias("shape"),
        F.regexp_extract(numbers, r"^\s*([0-9]+(?:\.[0-9]+)?)", 1).try_cast("double").alias("seconds"),
        F.regexp_extract(numbers, r"Rows_examined:\s*([0-9]+)", 1).try_cast("bigint").alias("examined"),
    ))
    return rows.groupBy("database", "shape").agg(
        F.count(F.lit(1)).alias("queries"), F.sum("seconds").alias("total_seconds"),
        F.max("seconds").alias("max_seconds"), F.sum("examined").alias("rows_examined"))


def team_log_costs(spark: SparkSession, base: str) -> DataFrame:
    """Lines and bytes charged to each team; lines without a team go to the owner of their app."""
    logs = R.extract_route_meta(_good_logs(spark, base).select("line_id", "container_app", "rawlog", "fields"))
    return charged(once(logs.select("line_id", "container_app", "team", F.octet_length("rawlog").alias("size"))))


def charged(lines: DataFrame) -> DataFrame:
    """Charge rows (container_app, team, size). An app belongs to the team that most of its lines name."""
    sums = lines.groupBy("container_app", "team").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
    claims = Window.partitionBy("container_app").orderBy(F.col("team") == "", F.col("n").desc(), F.col("team").cast("binary"))
    owner = F.when(F.col("container_app").isNull(), "").otherwise(F.first("team").over(claims))
    owned = sums.withColumn("owner", owner).withColumn("charged", F.when(F.col("team") != "", F.col("team")).otherwise(F.col("owner")))
    inherited = F.when((F.col("team") == "") & (F.col("charged") != ""), F.col("n")).otherwise(0)
    return owned.groupBy(F.col("charged").alias("team")).agg(
        F.sum("n").alias("lines"), F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"),
        F.sum(inherited).alias("inherited"), F.count_distinct("container_app").alias("apps"))


def _digested(spark: SparkSession, base: str) -> DataFrame:
    """Stream records with a digest of their data, by which copies are told without moving it."""
    session.prepare(spark)
    return S.read_records(spark, f"{base}/stream_records.parquet").withColumn("digest", F.sha2("data", 256))


def shard_split_points(spark: SparkSession, base: str) -> DataFrame:
    """Per shard: the hash key that halves its bytes, and the partition key with the most bytes.

    Keys are summed by the first four digits of their hash; only those of the range in which the
    half is reached are put in order one by one.
    """
    rows = _digested(spark, base).withColumn("size", F.length("data")).drop("data").distinct()
    keys = session.cut_lineage(rows.groupBy("shard_id", "partition_key").agg(F.sum("size").alias("size")).withColumn(
        "hash", F.md5(F.col("partition_key").cast("binary"))).withColumn("range", F.substring("hash", 1, 4)))
    totals = keys.groupBy("shard_id").agg(
        F.sum("size").alias("bytes"),
        F.min_by(F.struct("partition_key", "size"), F.struct(-F.col("size"), F.col("partition_key").cast("binary"))).alias("top"))
    by_range = Window.partitionBy("shard_id").orderBy("range")
    ranges = keys.groupBy("shard_id", "range").agg(F.sum("size").alias("size")).withColumn("upto", F.sum("size").over(by_range))
    half = ranges.join(totals, "shard_id").where(F.col("upto") * 2 >= F.col("bytes")).groupBy("shard_id", "bytes", "top").agg(
        F.min("range").alias("range"), F.min_by(F.col("upto") - F.col("size"), "range").alias("before"))
    within = keys.join(half, ["shard_id", "range"]).withColumn(
        "lower", F.col("before") + F.sum("size").over(Window.partitionBy("shard_id").orderBy("hash")))
    found = within.where(F.col("lower") * 2 >= F.col("bytes")).groupBy("shard_id", "bytes", "top").agg(
        F.min("hash").alias("split_at"), F.min("lower").alias("lower"))
    share = F.nullif(F.col("bytes"), F.lit(0))
    return found.select("shard_id", "bytes", "split_at", (F.col("lower") / share).alias("lower_share"),
                        F.col("top.partition_key").alias("top_key"), (F.col("top.size") / share).alias("top_share"))


def ingest_latency_by_shard(spark: SparkSession, base: str) -> DataFrame:
    """Per shard: seconds from a log's own time to its record's arrival, and the slowest producer."""
    record = ["shard_id", "sequence_number", "sub_sequence_number", "partition_key", "arrival_ts", "digest"]
    logs = decoded_records(_digested(spark, base), DEFAULT_ENV, DEFAULT_YEAR, keep=record).where(F.col("error").isNull())
    copy = [*record, "agg_index", "msg_index"]
    delay = (F.unix_micros("arrival_ts") - F.unix_micros("timestamp")) / F.lit(1e6)
    rows = once(logs.select(*copy, delay.alias("delay")), tuple(copy))
    quantiles = F.percentile_approx("delay", [0.5, 0.95], 10_000)
    return rows.groupBy("shard_id").agg(
        F.count(F.lit(1)).alias("logs"), quantiles.alias("q"), F.max("delay").alias("max_delay"),
        F.min_by("partition_key", F.struct(-F.col("delay"), F.col("partition_key").cast("binary"))).alias("slowest_key"),
    ).select("shard_id", "logs", F.col("q")[0].alias("p50_delay"), F.col("q")[1].alias("p95_delay"), "max_delay", "slowest_key")
