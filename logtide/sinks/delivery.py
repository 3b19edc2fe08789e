"""Delivering batches to a user sink, and the tables delivery leaves behind.

The sender runs on the executors, once per batch, inside one Arrow-batched pass over rows
sorted by (shard, tag, batch, index). Each call gets an idempotency key
``(epoch, shard_id, tag, batch_no)``: a task retry may call again with the same key, so a sink
that honours the key delivers exactly once. The ledger that results is written once; dead
letters and counters are read from that written table, never by re-running the sends.

A sender is any picklable callable ``sender(tag, messages, key)`` where ``messages`` is a list
of bytes in batch order. It returns ``None`` (all sent) or the indexes of messages that failed
(partial failure: those become dead, the rest sent, no retry). Raising any exception is a
catastrophic failure: the job fails and nothing is committed.
"""

from __future__ import annotations

import sys
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from logtide import session
from logtide.operators import batching as B


class AlwaysSucceeds:
    """A sender that accepts every batch (the default for reports and tests)."""

    def __call__(self, tag, messages, key):
        return None


def _send_rows(batches, sender, epoch: int):
    import pyarrow as pa

    pending_key = None
    pending_msgs: list[bytes] = []
    statuses: list[str] = []
    carried = []

    def flush():
        if pending_key is None:
            return []
        failed = sender(pending_key[1], list(pending_msgs), (epoch, pending_key[0], pending_key[1], pending_key[2]))
        bad = set(failed or [])
        return ["dead" if i in bad else "sent" for i in range(len(pending_msgs))]

    for batch in batches:
        shard = batch.column("shard_id").to_pylist()
        tag = batch.column("tag").to_pylist()
        bno = batch.column("batch_no").to_pylist()
        msg = batch.column("message").to_pylist()
        carried.append(batch)
        for i in range(batch.num_rows):
            key = (shard[i], tag[i], bno[i])
            if key != pending_key:
                statuses.extend(flush())
                pending_key, pending_msgs = key, []
            pending_msgs.append(msg[i].encode("utf-8") if isinstance(msg[i], str) else msg[i])
        # Emit every completed batch's rows; the open batch stays until its end is seen.
        done = len(statuses)
        if done:
            table = pa.Table.from_batches(carried)
            head = table.slice(0, done)
            rest = table.slice(done)
            for b in head.append_column("status", pa.array(statuses, pa.string())).to_batches():
                yield b
            carried = rest.to_batches()
            statuses = []
    statuses.extend(flush())
    if statuses:
        table = pa.Table.from_batches(carried)
        for b in table.append_column("status", pa.array(statuses, pa.string())).to_batches():
            yield b


STATUS = T.StructField("status", T.StringType())


def send_batches(packed: DataFrame, sender=None, epoch: int = 0) -> DataFrame:
    """Call ``sender`` once per batch of ``packed`` rows; add each row's ``status``.

    ``packed`` carries shard_id, tag, batch_no, idx and message. Rows shuffle once on (shard_id, tag,
    batch_no) and sort by index: a batch is at most ``max_count`` rows, so a hot tag's batches spread
    over many tasks.
    """
    sender = sender or AlwaysSucceeds()
    rows = packed.repartition("shard_id", "tag", "batch_no").sortWithinPartitions("shard_id", "tag", "batch_no", "idx")
    session.ship_by_value(sys.modules[__name__])
    return rows.mapInArrow(lambda batches: _send_rows(batches, sender, epoch), T.StructType([*rows.schema.fields, STATUS]))


def pack_and_send(messages: DataFrame, sender=None, epoch: int = 0, max_count: int = B.DEFAULT_MAX_COUNT,
                  max_bytes: int = B.DEFAULT_MAX_BYTES, order: list[str] | None = None,
                  group_rows_per_task: int = B.GROUP_ROWS_PER_TASK) -> DataFrame:
    """Pack fanned-out messages into batches and send each; adds ``batch_no``, ``idx`` and ``status``.

    One pass packs the rows in order and sends them as it goes, so message texts cross one shuffle.
    Only if a (shard, tag) is too large for one task are its batches spread over several first.
    """
    if not B.one_task_each(messages, group_rows_per_task):
        return send_batches(B.pack_batches_parallel(messages, max_count, max_bytes, order=order), sender, epoch)
    sender = sender or AlwaysSucceeds()
    session.ship_by_value(sys.modules[__name__])
    return B.pack_batches(messages, max_count, max_bytes, order=order, then=lambda packed: _send_rows(packed, sender, epoch), adds=(STATUS,))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return it read back.

    By default an existing table at ``path`` is an error, never silently replaced.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def table_schema(**columns: T.DataType) -> T.StructType:
    """A schema from names and types."""
    return T.StructType([T.StructField(name, kind) for name, kind in columns.items()])


def finished_runs(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching the glob ``pattern`` whose write finished, in order of name."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def new_run() -> str:
    """A folder name that sorts after those of all earlier runs."""
    return f"run={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_epoch(df: DataFrame, path: str, epoch: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write the rows of one epoch, which replace all rows that it had before.

    Each write is a run folder under ``path/epoch=<epoch>``. Nothing is deleted: :func:`read_epochs`
    takes each epoch's last finished run, so a replay never doubles rows and a failed write never shows.
    """
    df.write.partitionBy(*partition_by).parquet(f"{path}/epoch={int(epoch)}/{new_run()}")


def read_epochs(spark: SparkSession, path: str, schema: T.StructType, epoch: int | None = None,
                since: int | None = None, before: int | None = None, last_only: bool = False) -> DataFrame:
    """The rows of all epochs, of one, or of a range, in the columns and types of ``schema`` (empty if none).

    ``last_only`` reads only the last epoch of the range. A schema may name the column ``epoch``.
    """
    runs = finished_runs(spark, f"{path}/epoch={'*' if epoch is None else int(epoch)}/run=*")
    last = {int(folder.rsplit("/", 2)[1].removeprefix("epoch=")): folder for folder in runs}
    wanted = sorted(n for n in last if (since is None or n >= since) and (before is None or n < before))
    if not wanted:
        return spark.createDataFrame([], schema)
    folders = [last[n] for n in (wanted[-1:] if last_only else wanted)]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.names)


def last_epoch(spark: SparkSession, path: str) -> int | None:
    """The last epoch that was written under ``path``."""
    runs = finished_runs(spark, f"{path}/epoch=*/run=*")
    return max((int(folder.rsplit("/", 2)[1].removeprefix("epoch=")) for folder in runs), default=None)


def write_epoch_by_tag(df: DataFrame, path: str, epoch: int) -> None:
    """Write an epoch's rows with a folder for each tag; see :func:`write_epoch`."""
    write_epoch(df, path, epoch, ("tag",))
