"""The checkpoints that a consumer commits when it may write at most one per period.

A shard's clock is the latest arrival among the records taken so far. Its timer starts with the first
record; a record whose clock is a period or more past the timer commits a checkpoint at its own
position and sets the timer again. What a crash repeats is the records after the last checkpoint.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide import session
from logtide.sinks.delivery import table_schema
from logtide.streaming.in_order import POSITION, InOrder, position

PERIOD_SECONDS = 60.0
HELD_RECORD = table_schema(
    shard_id=T.StringType(), sequence_number=T.StringType(), sub_sequence_number=T.IntegerType(), arrival_ts=T.TimestampType())
# Where a shard stands: its last position, checkpoints so far, timer and clock (microseconds), and records since then.
STANDING = T.StructType([*POSITION.fields, *[T.StructField(n, T.LongType()) for n in ("checkpoint_no", "timer", "clock", "records")]])
_STATE = table_schema(shard_id=T.StringType(), at=STANDING)
_TRAIL = table_schema(shard_id=T.StringType(), at=STANDING, kind=T.StringType())


def _commit(batches, period: int):
    """Checkpoints, and where each shard stands at its last row; rows come sorted by shard and position."""
    import numpy as np
    import pyarrow as pa

    shard, now = None, None
    schema = pa.schema([("shard_id", pa.string()), *[(n, t) for n, t in zip(
        STANDING.names, [pa.int32(), pa.string(), pa.int32()] + [pa.int64()] * 4)], ("kind", pa.string())])

    def rows(found):
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in found], schema=schema)

    for batch in batches:
        found = []
        shards = np.array(batch.column(0).to_pylist(), object)
        arrivals, length, seq, sub = (batch.column(k) for k in range(1, 5))
        arrivals = arrivals.to_numpy()
        edges = [0, *(np.flatnonzero(shards[1:] != shards[:-1]) + 1).tolist(), len(shards)] if len(shards) else [0]
        for low, high in zip(edges[:-1], edges[1:]):
            if shards[low] != shard:
                if now:
                    found.append((shard, *now, "open"))
                before = batch.column(5)[low].as_py()
                shard, now = shards[low], tuple(before[n] for n in STANDING.names) if before else None
            number, timer, clock, records = now[3:] if now else (0, None, arrivals[low], 0)
            clocks = np.maximum.accumulate(np.maximum(arrivals[low:high], clock))
            timer = int(clocks[0]) if timer is None else timer
            at = lambda k: (length[low + k].as_py(), seq[low + k].as_py(), sub[low + k].as_py())
            done = 0
            while (k := int(np.searchsorted(clocks, timer + period))) < len(clocks):
                k = max(k, done)
                number, timer = number + 1, int(clocks[k])
                found.append((shard, *at(k), number, timer, timer, records + k + 1 - done, "checkpoint"))
                done, records = k + 1, 0
            now = (*at(high - low - 1), number, timer, int(clocks[-1]), records + high - low - done)
        yield rows(found)
    if now:
        yield rows([(shard, *now, "open")])


def checkpoints_in_order(root: str, period_seconds: float = PERIOD_SECONDS, hold_seconds: float | None = None) -> InOrder:
    """The checkpoint trail of a record stream as a job in position order.

    A position counts once, with its first arrival. Copies that come after it was passed are left out.
    """
    session.ship_by_value(sys.modules[__name__])
    period = int(period_seconds * 1_000_000)

    def step(rows: DataFrame, state: DataFrame) -> DataFrame:
        once = rows.withColumn("pos", position()).where("pos.len >= 0").groupBy("shard_id", "pos").agg(F.min(F.unix_micros("arrival_ts")).alias("arrival"))
        before = F.struct(*[F.col(f"at.{name}") for name in POSITION.names])
        new = once.join(F.broadcast(state), "shard_id", "left").where(F.col("at").isNull() | (F.col("pos") > before))
        new = new.select("shard_id", "arrival", "pos.*", "at").repartition("shard_id").sortWithinPartitions("shard_id", *POSITION.names)
        flat = "shard_id string, len int, seq string, sub int, checkpoint_no bigint, timer bigint, clock bigint, records bigint, kind string"
        return new.mapInArrow(lambda batches: _commit(batches, period), flat).select("shard_id", F.struct(*STANDING.names).alias("at"), "kind")

    return InOrder(root, HELD_RECORD, ["shard_id"], _STATE, _TRAIL, step, lambda out: out.where("kind = 'open'").select("shard_id", "at"), hold_seconds)


def at_shutdown(output: DataFrame, state: DataFrame) -> DataFrame:
    """The output of a stream's last records, with each shard's last position committed unless it is."""
    standing = state.unionByName(output.where("kind = 'open'").select("shard_id", "at")).groupBy("shard_id").agg(F.max("at").alias("at"))
    last = standing.where("at.records > 0").select(
        "shard_id", F.col("at").withField("checkpoint_no", F.col("at.checkpoint_no") + 1).alias("at"), F.lit("shutdown").alias("kind"))
    return output.unionByName(last)


def trail(output: DataFrame) -> DataFrame:
    """One row per checkpoint, from a job's output."""
    return output.where("kind != 'open'").select(
        "shard_id", "at.checkpoint_no", F.timestamp_micros("at.clock").alias("taken_at"), F.col("at.seq").alias("pos_seq"),
        F.col("at.sub").alias("pos_sub"), "at.records", (F.col("kind") == "shutdown").alias("at_shutdown"))
