"""Consuming stored records in bounded rounds, each of which commits where the next one resumes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.functions import ordered as O
from logtide.sinks.delivery import last_epoch, new_run, read_epochs, table_schema, write_epoch

ORDER = ["pos_len", "pos_seq", "pos_sub"]
COMMITTED = table_schema(shard_id=T.StringType(), upto=T.StructType([
    T.StructField("pos_len", T.IntegerType()), T.StructField("pos_seq", T.StringType()), T.StructField("pos_sub", T.IntegerType())]))


def consume_in_rounds(records: DataFrame, starts: DataFrame, root: str, per_round: int, handle=None, rounds: int | None = None) -> DataFrame:
    """Take each shard's next ``per_round`` records, round by round, until none is left or ``rounds`` are done.

    ``records`` has one row per (shard_id, pos_len, pos_seq, pos_sub); ``starts`` (shard_id, start) says where
    shards without a committed position begin. ``handle(rows, number)`` works on a round's records. A
    round counts once its positions are committed, after its rows are written: a stop loses and repeats
    nothing, and the next call with the same ``root`` goes on. Returns all rows taken so far with
    their ``round``. What is left is ranked and laid out by rounds once a call, so a round reads only its own part.
    """
    spark = records.sparkSession
    number = last_epoch(spark, f"{root}/committed") or 0
    taken = T.StructType([*records.schema.fields, T.StructField("round", T.IntegerType())])
    committed = read_epochs(spark, f"{root}/committed", COMMITTED, last_only=True)
    begin = starts.select("shard_id", "start").join(committed, "shard_id", "full").select(
        "shard_id", F.coalesce("upto", F.col("start").cast(COMMITTED["upto"].dataType)).alias("begin"))
    position = F.struct(*ORDER)
    left = records.join(F.broadcast(begin), "shard_id", "left").where(F.col("begin").isNull() | (position > F.col("begin"))).drop("begin")
    ranked = O.running(left, ["shard_id"], ORDER, [O.Scan("rank", "rank")])
    planned = f"{root}/planned/{new_run()}"
    ranked.withColumn("round", (F.floor(F.col("rank") / per_round) + 1 + number).cast("int")).drop("rank").repartitionByRange(
        "round").sortWithinPartitions("round").write.parquet(planned)
    plan = spark.read.schema(taken).parquet(planned)
    last = plan.agg(F.max("round")).first()[0] or number
    for current in range(number + 1, min(last, number + (rounds or last)) + 1):
        rows = plan.where(F.col("round") == current)
        if handle is not None:
            handle(rows, current)
        write_epoch(rows, f"{root}/taken", current)
        reached = read_epochs(spark, f"{root}/taken", taken, current).select("shard_id", position.alias("upto"))
        before = read_epochs(spark, f"{root}/committed", COMMITTED, before=current, last_only=True)
        write_epoch(before.unionByName(reached).groupBy("shard_id").agg(F.max("upto").alias("upto")), f"{root}/committed", current)
    done = last_epoch(spark, f"{root}/committed") or 0
    return read_epochs(spark, f"{root}/taken", taken, before=done + 1)
