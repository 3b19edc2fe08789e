"""Jobs for those who run the stream: commit delays, moving records to other shards, choosing a watermark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide import session
from logtide.functions import ordered as O
from logtide.functions import positions as P
from logtide.plans.logs import DEFAULT_ENV, DEFAULT_YEAR
from logtide.plans.logtables import decoded_records
from logtide.plans.records import POSITION_ORDER, dedup_records_by_position
from logtide.sinks import delivery as D
from logtide.sources import records as S

DELAYS = (0, 10, 60, 360, 720)


def covering_checkpoints(checkpoints: DataFrame) -> DataFrame:
    """Per shard, ranges of positions (``after``, ``upto``] with the checkpoint that committed them first."""
    pos = P.position_struct(F.col("sequence_number"), F.coalesce("sub_sequence_number", F.lit(0)))
    at = checkpoints.withColumn("upto", pos).where(F.col("upto").isNotNull()).groupBy("shard_id", "upto").agg(
        F.min(F.struct("checkpointed_at", "lease_owner")).alias("own"))
    by_position = Window.partitionBy("shard_id").orderBy("upto")
    onward = by_position.rowsBetween(0, Window.unboundedFollowing)
    return at.select("shard_id", F.lag("upto").over(by_position).alias("after"), "upto", F.min("own").over(onward).alias("first"))


def commit_delay_by_worker(spark: SparkSession, base: str) -> DataFrame:
    """Per shard and worker, how long records waited from their arrival until a checkpoint covered them."""
    session.prepare(spark)
    records = S.read_records(spark, f"{base}/stream_records.parquet").withColumn(
        "pos", P.position_struct(F.col("sequence_number"), F.col("sub_sequence_number")))
    records = records.where(F.col("pos").isNotNull()).groupBy("shard_id", "pos").agg(F.min("arrival_ts").alias("arrival_ts"))
    ranges = covering_checkpoints(session.table(spark, base, "shard_checkpoints")).withColumnRenamed("shard_id", "of_shard")
    within = (F.col("shard_id") == F.col("of_shard")) & (F.col("pos") <= F.col("upto")) & (F.col("after").isNull() | (F.col("pos") > F.col("after")))
    delay = (F.unix_micros("first.checkpointed_at") - F.unix_micros("arrival_ts")) / F.lit(1e6)
    return records.join(ranges, within, "left").groupBy("shard_id", F.col("first.lease_owner").alias("lease_owner")).agg(
        F.count(F.lit(1)).alias("records"), F.min("arrival_ts").alias("oldest_arrival"), F.avg(delay).alias("mean_delay"), F.max(delay).alias("max_delay"))


def hashed_shard(partition_key: Column, shards: int) -> Column:
    """The shard, from 0, whose equal part of the 128-bit hash range holds a key's MD5.

    The hash times ``shards`` is worked out 32 bits at a time, from the lowest; what is carried past the top is the shard.
    """
    digits, carry = F.md5(partition_key.cast("binary")), F.lit(0).cast("bigint")
    for place in (25, 17, 9, 1):
        part = F.conv(F.substring(digits, place, 8), 16, 10).cast("bigint")
        carry = F.shiftright(part * F.lit(shards).cast("bigint") + carry, 32)
    return carry.cast("int")


def reshard_records(spark: SparkSession, base: str, shards: int = 24, path: str | None = None) -> DataFrame:
    """Move the stored records to ``shards`` shards, each in an order that keeps that of every old shard.

    The new stream's records are written to ``path`` as a table that consumers can read. Only keys and
    positions are put in order; payloads are joined to their new places once.
    """
    records = dedup_records_by_position(spark, base).withColumn("pos_len", F.length("pos_seq"))
    places = records.select("shard_id", *POSITION_ORDER, "arrival_ts", hashed_shard(F.col("partition_key"), shards).alias("new_shard"))
    places = O.running(places, ["shard_id"], POSITION_ORDER, [O.Scan("clock", "max", F.col("arrival_ts"))]).drop("arrival_ts")
    places = O.running(places, ["new_shard"], ["clock", "shard_id", *POSITION_ORDER], [O.Scan("place", "rank")])
    places = places.select("shard_id", "pos_seq", "pos_sub", "new_shard", (F.col("place") + 1).cast("bigint").alias("new_position"))
    moved = D.write_table(records.join(places, ["shard_id", "pos_seq", "pos_sub"]).select(
        "new_shard", "new_position", "shard_id", "pos_seq", "pos_sub", "partition_key", "data", "arrival_ts"), session.work_path(spark, "moved"))
    stream = moved.select(
        F.format_string("shardId-%012d", "new_shard").alias("shard_id"), F.col("new_position").cast("string").alias("sequence_number"),
        F.lit(0).alias("sub_sequence_number"), "partition_key", "data", "arrival_ts")
    stream.repartition("shard_id").sortWithinPartitions("shard_id", F.length("sequence_number"), "sequence_number").write.parquet(
        path or session.work_path(spark, "resharded"))
    return moved


def watermark_losses(spark: SparkSession, base: str, delays: tuple[int, ...] = DELAYS) -> DataFrame:
    """For each watermark delay in minutes, how many logs of the stream would come too late."""
    session.prepare(spark)
    records = S.read_records(spark, f"{base}/stream_records.parquet").distinct()
    logs = decoded_records(records, DEFAULT_ENV, DEFAULT_YEAR, keep=["arrival_ts"]).where("error is null")
    logs = D.write_table(logs.groupBy("arrival_ts", "timestamp").agg(F.count(F.lit(1)).alias("n")), session.work_path(spark, "log_times"))
    moments = logs.groupBy("arrival_ts").agg(F.max("timestamp").alias("top")).withColumn("stream", F.lit(0))
    ahead = O.running(moments, ["stream"], ["arrival_ts"], [O.Scan("ahead", "max", F.col("top"), before=True)]).select("arrival_ts", "ahead")
    behind = F.unix_micros("ahead") - F.unix_micros("timestamp")
    late = lambda delay: F.coalesce(F.sum(F.when(behind > delay * 60_000_000, F.col("n"))), F.lit(0))
    total = F.coalesce(F.sum("n"), F.lit(0))
    counted = logs.join(ahead, "arrival_ts").agg(F.array(*[F.struct(
        F.lit(delay).alias("delay_minutes"), total.alias("logs"), late(delay).alias("dropped")) for delay in delays]).alias("rows"))
    return counted.select(F.inline("rows")).withColumn("share", F.when(F.col("logs") > 0, F.col("dropped") / F.col("logs")))
