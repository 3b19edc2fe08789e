"""Jobs over outbound messages (table ``outbound``): tagging, batching, delivery and reports.

Tag fan-out is narrow; batching shuffles once on (shard_id, tag). Delivery runs the sender on
the executors and writes the ledger once; the reports aggregate with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide import session
from logtide.operators import batching as B
from logtide.sinks import delivery as D

PACKED_COLUMNS = ["shard_id", "tag", "batch_no", "idx", "sequence_number", "sub_sequence_number",
                  "msg_index", "tag_index"]


def _outbound(spark: SparkSession, base: str) -> DataFrame:
    session.prepare(spark)
    return session.table(spark, base, "outbound")


def _fanned(spark: SparkSession, base: str, keep: list[str] | None = None) -> DataFrame:
    return B.fan_out_tags(B.route_messages(_outbound(spark, base)), keep=keep)


def route_messages(spark: SparkSession, base: str) -> DataFrame:
    """Each message's verdict: ok, silently ignored, or an error with its counter name."""
    return B.route_messages(_outbound(spark, base)).select(*B.MESSAGE_KEY, "status", "reason", "tags")


def fan_out_tags(spark: SparkSession, base: str) -> DataFrame:
    """One row per valid message and tag; repeated tags deliver twice."""
    return _fanned(spark, base).select(*B.MESSAGE_KEY, "tag_index", "tag", "arrival_ts", "bytes")


def bounded_batches(
    spark: SparkSession, base: str, max_count: int = B.DEFAULT_MAX_COUNT, max_bytes: int = B.DEFAULT_MAX_BYTES
) -> DataFrame:
    """Each shard's messages per tag, in stream order, packed under a count and a byte limit."""
    packed = B.bounded_batches(_fanned(spark, base), max_count, max_bytes)
    return packed.select(*PACKED_COLUMNS, "bytes")


def idle_batches(spark: SparkSession, base: str, gap_seconds: float = B.DEFAULT_GAP_SECONDS,
                 chunks: int | None = None) -> DataFrame:
    """Batches closed by a quiet period of at least ``gap_seconds`` between arrivals."""
    return B.idle_batches(_fanned(spark, base), gap_seconds, chunks).select(*PACKED_COLUMNS)


def batch_size_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per tag: batches under the default limits, rows, largest batch and full-by-count batches."""
    packed = B.bounded_batches(_fanned(spark, base))
    per_batch = packed.groupBy("shard_id", "tag", "batch_no").agg(
        F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("b")
    )
    return per_batch.groupBy("tag").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("n").cast("bigint").alias("rows"),
        F.max("n").cast("bigint").alias("max_rows"),
        F.max("b").cast("bigint").alias("max_bytes"),
        F.count(F.when(F.col("n") == B.DEFAULT_MAX_COUNT, 1)).alias("full_by_count"),
        (F.sum("n") / F.count(F.lit(1))).alias("mean_rows"),
    )


def tag_volume(spark: SparkSession, base: str) -> DataFrame:
    """Per tag: deliveries, distinct messages, bytes, feeding shards and the largest row."""
    rows = _fanned(spark, base)
    return rows.groupBy("tag").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(F.struct(*B.MESSAGE_KEY)).alias("messages"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.count_distinct("shard_id").alias("shards"),
        F.max("bytes").cast("int").alias("max_bytes"),
    )


def message_size_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per tag: approximate median and 95th percentile of message size, exact count and maximum."""
    rows = _fanned(spark, base)
    q = F.percentile_approx("bytes", [0.5, 0.95], 10000)
    return rows.groupBy("tag").agg(F.count(F.lit(1)).alias("n"), q.alias("q"), F.max("bytes").alias("max")).select(
        "tag", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p95"),
        F.col("max").cast("int").alias("max"),
    )


def distinct_tags_running(spark: SparkSession, base: str) -> DataFrame:
    """Per shard and minute: tags first seen then, and the running count of distinct tags."""
    rows = _fanned(spark, base).select("shard_id", "tag", F.date_trunc("minute", "arrival_ts").alias("minute"))
    first = rows.groupBy("shard_id", "tag").agg(F.min("minute").alias("minute"))
    new = first.groupBy("shard_id", "minute").agg(F.count(F.lit(1)).alias("new_tags"))
    minutes = rows.select("shard_id", "minute").distinct()
    joined = minutes.join(new, ["shard_id", "minute"], "left").fillna(0, subset=["new_tags"])
    running = Window.partitionBy("shard_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    return joined.withColumn("tags_so_far", F.sum("new_tags").over(running).cast("bigint")).select(
        "shard_id", "minute", F.col("new_tags").cast("bigint").alias("new_tags"), "tags_so_far"
    )


LEDGER_COLUMNS = ["shard_id", "sequence_number", "sub_sequence_number", "msg_index", "tag_index", "tag", "status"]


def ledger(outbound: DataFrame, sender=None, epoch: int = 0, max_count: int = B.DEFAULT_MAX_COUNT,
           max_bytes: int = B.DEFAULT_MAX_BYTES) -> DataFrame:
    """Deliver ``outbound`` messages and return the (lazy) ledger rows.

    Packed rows are sent; over-size rows are dead; error messages are dead and ignored ones
    ignored, one row each with tag NULL.
    """
    routed = B.route_messages(outbound)
    fanned = B.fan_out_tags(routed, keep=[*B.MESSAGE_KEY, "arrival_ts", "message"])
    too_big = B.oversize(fanned, max_bytes)
    sent = D.pack_and_send(fanned.where(~too_big), sender, epoch, max_count, max_bytes).select(*LEDGER_COLUMNS)
    dead_rows = fanned.where(too_big).select(*B.MESSAGE_KEY, "tag_index", "tag", F.lit("dead").alias("status"))
    others = routed.where(F.col("status") != "ok").select(
        *B.MESSAGE_KEY,
        F.lit(None).cast("int").alias("tag_index"),
        F.lit(None).cast("string").alias("tag"),
        F.when(F.col("status") == "ignored", F.lit("ignored")).otherwise(F.lit("dead")).alias("status"),
    )
    return sent.unionByName(dead_rows).unionByName(others)


def deliver_batches(spark: SparkSession, base: str, sender=None) -> DataFrame:
    """Send every batch once through ``sender`` and return the ledger, written once."""
    rows = ledger(_outbound(spark, base), sender)
    return D.write_table(rows, session.work_path(spark, "ledger"))


BY_TAG_SCHEMA = D.table_schema(
    tag=T.StringType(), batch_no=T.LongType(), idx=T.IntegerType(), shard_id=T.StringType(),
    sequence_number=T.StringType(), sub_sequence_number=T.IntegerType(), msg_index=T.IntegerType(), line=T.StringType(),
)


def write_by_tag(spark: SparkSession, base: str, epoch: int = 0) -> DataFrame:
    """Write each tag's batched messages into its own folder; returns the data read back."""
    fanned = _fanned(spark, base, keep=[*B.MESSAGE_KEY, "arrival_ts", "message"])
    packed = B.bounded_batches(fanned).select(*PACKED_COLUMNS, F.col("message").alias("line"))
    path = session.work_path(spark, "by_tag")
    D.write_epoch_by_tag(packed.drop("tag_index"), path, epoch)
    return D.read_epochs(spark, path, BY_TAG_SCHEMA)
