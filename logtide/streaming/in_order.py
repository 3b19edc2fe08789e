"""Stream jobs that need their rows in position order, though files may arrive in any order.

Rows are held in a table until no earlier one can still arrive: until the stream has come ``hold_seconds``
past their own arrival, or, by default, until the stream ends. Then they are released in order, and
the job goes on from the state in which the rows before them left it. Held rows lie in the folder of
the trigger that brought them and are never written again, and releasing sorts them with Spark, so
memory does not grow with what waits.

Every trigger writes its own epoch of each table and reads only earlier ones, so a replay repeats it.
:meth:`InOrder.end` adds what a stream that ends here would still write. If the stream goes on after
all, that part is no longer read: stops and restarts leave the result as it is.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.functions import positions as P
from logtide.sinks.delivery import last_epoch, read_epochs, table_schema, write_epoch

POSITION = T.StructType([T.StructField("len", T.IntegerType()), T.StructField("seq", T.StringType()), T.StructField("sub", T.IntegerType())])
FRONTIER = table_schema(shard_id=T.StringType(), done=POSITION, latest=T.TimestampType(), oldest=T.LongType())


def position() -> Column:
    """A row's position; a sequence number that is none comes before all others."""
    first = F.struct(F.lit(-1).alias("len"), F.lit("").alias("seq"), F.lit(-1).alias("sub"))
    return F.coalesce(P.position_struct(F.col("sequence_number"), F.col("sub_sequence_number")), first)


@dataclass
class InOrder:
    """One such job, whose tables lie under ``root``.

    ``rows`` is the schema of held rows: shard_id, sequence_number, sub_sequence_number, arrival_ts and
    more. ``step(rows, state)`` returns the output of released rows, with the columns of ``output``.
    ``state`` has one row for each group of ``keys``, and a struct ``at`` that only grows along the stream;
    ``state_of(output)`` gives the states after some output. Rows that arrive more than ``hold_seconds``
    late, behind released ones, are released at once.
    """

    root: str
    rows: T.StructType
    keys: list[str]
    state: T.StructType
    output: T.StructType
    step: Callable[[DataFrame, DataFrame], DataFrame]
    state_of: Callable[[DataFrame], DataFrame]
    hold_seconds: float | None = None

    def handle(self, batch: DataFrame, epoch: int) -> None:
        """Take in one trigger's rows and release those that are due; for ``foreachBatch``."""
        spark = batch.sparkSession
        write_epoch(batch.select(*self.rows.names), f"{self.root}/held", epoch)
        if self.hold_seconds is None:
            return
        waiting = self._waiting(spark, epoch).persist()
        try:
            write_epoch(self._frontier(waiting, epoch), f"{self.root}/frontier", epoch)
            reached = read_epochs(spark, f"{self.root}/frontier", FRONTIER, epoch).select("shard_id", F.col("done").alias("upto"))
            due = waiting.join(F.broadcast(reached), "shard_id").where(F.col("pos") <= F.col("upto"))
            before = read_epochs(spark, f"{self.root}/state", self.state, before=epoch, last_only=True)
            write_epoch(self.step(due.select(*self.rows.names), before), f"{self.root}/out", epoch)
        finally:
            waiting.unpersist()
        after = before.unionByName(self.state_of(read_epochs(spark, f"{self.root}/out", self.output, epoch)))
        write_epoch(after.groupBy(*self.keys).agg(F.max("at").alias("at")), f"{self.root}/state", epoch)

    def end(self, spark: SparkSession, finish: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> None:
        """Release all rows that still wait. ``finish(output, state)`` may add to what they give."""
        epoch = last_epoch(spark, f"{self.root}/held")
        if epoch is None:
            return
        before = read_epochs(spark, f"{self.root}/state", self.state, last_only=True)
        rest = self.step(self._waiting(spark, epoch + 1).select(*self.rows.names), before)
        write_epoch(finish(rest, before) if finish else rest, f"{self.root}/end", epoch)

    def result(self, spark: SparkSession) -> DataFrame:
        """The output so far, with that of the stream's end if it has ended."""
        written = read_epochs(spark, f"{self.root}/out", self.output)
        epoch = last_epoch(spark, f"{self.root}/held")
        return written if epoch is None else written.unionByName(read_epochs(spark, f"{self.root}/end", self.output, epoch))

    def _waiting(self, spark: SparkSession, epoch: int) -> DataFrame:
        """Rows up to this epoch that no earlier one released, with the epoch that brought them."""
        done = read_epochs(spark, f"{self.root}/frontier", FRONTIER, before=epoch, last_only=True)
        shards, since = done.agg(F.count("shard_id"), F.min("oldest")).first()
        since = epoch if shards and since is None else since
        schema = T.StructType([*self.rows.fields, T.StructField("epoch", T.LongType())])
        held = read_epochs(spark, f"{self.root}/held", schema, since=since, before=epoch + 1).withColumn("pos", position())
        held = held.join(F.broadcast(done.select("shard_id", "done")), "shard_id", "left")
        return held.where((F.col("epoch") == epoch) | F.col("done").isNull() | (F.col("pos") > F.col("done"))).drop("done")

    def _frontier(self, waiting: DataFrame, epoch: int) -> DataFrame:
        """Per shard, the last position before which every row has waited long enough."""
        spark = waiting.sparkSession
        past = read_epochs(spark, f"{self.root}/frontier", FRONTIER, before=epoch, last_only=True)
        clock = waiting.select("shard_id", F.col("arrival_ts").alias("latest")).unionByName(past.select("shard_id", "latest"))
        clock = clock.groupBy("shard_id").agg(F.max("latest").alias("latest"))
        fresh = F.unix_micros("arrival_ts") > F.unix_micros("latest") - int(self.hold_seconds * 1_000_000)
        first = waiting.join(F.broadcast(clock), "shard_id").groupBy("shard_id").agg(F.min(F.when(fresh, F.col("pos"))).alias("stop"))
        free = F.col("stop").isNull() | (F.col("pos") < F.col("stop"))
        reached = waiting.join(F.broadcast(first), "shard_id").groupBy("shard_id").agg(
            F.max(F.when(free, F.col("pos"))).alias("free"), F.min(F.when(~free, F.col("epoch"))).alias("oldest"))
        shards = clock.join(reached, "shard_id", "left").join(past.select("shard_id", "done"), "shard_id", "left")
        return shards.select("shard_id", F.greatest("done", "free").alias("done"), "latest", "oldest")
