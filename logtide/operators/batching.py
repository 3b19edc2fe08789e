"""Tagging and batching of outbound messages.

Messages carry the user function's verdict: ok with a list of tags, ignored, or failed. Each
valid (message, tag) pair is delivered in batches per shard and tag, in stream order, under a
message-count and a byte limit (greedy: a row opens a new batch when the open one is full by
count or would exceed the byte limit with it), and optionally an idle gap.

Order within a (shard, tag) is the message position: sequence number as an integer, then sub,
then ``msg_index``, then ``tag_index``.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide import session
from logtide.functions import positions as P

DEFAULT_MAX_COUNT = 500
DEFAULT_MAX_BYTES = 4 * 1024 * 1024
DEFAULT_GAP_SECONDS = 10.0
MESSAGE_KEY = ["shard_id", "sequence_number", "sub_sequence_number", "msg_index"]


def route_status(outcome: Column, tags: Column) -> dict[str, Column]:
    """status ('ok', 'ignored', 'error') and the error counter name as reason."""
    no_tags = tags.isNull() | (F.size(tags) == 0)
    blank = F.coalesce(F.exists(tags, lambda t: t.isNull() | (t == "")), F.lit(False))
    status = (
        F.when(outcome == "ignored", F.lit("ignored"))
        .when(outcome == "failed", F.lit("error"))
        .when(no_tags | blank, F.lit("error"))
        .otherwise(F.lit("ok"))
    )
    reason = (
        F.when(outcome == "ignored", F.lit(None).cast("string"))
        .when(outcome == "failed", F.lit("unknown-error"))
        .when(no_tags, F.lit("no-tags"))
        .when(blank, F.lit("blank-tag"))
    )
    return {"status": status, "reason": reason}


def route_messages(outbound: DataFrame) -> DataFrame:
    """Add status and reason to each outbound message."""
    return outbound.withColumns(route_status(F.col("outcome"), F.col("tags")))


def fan_out_tags(routed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per ok message and tag (``tag_index`` from 0); ``bytes`` is the message's UTF-8 length."""
    keep = keep if keep is not None else [*MESSAGE_KEY, "arrival_ts"]
    ok = routed.where(F.col("status") == "ok")
    return ok.select(
        *keep,
        F.posexplode("tags").alias("tag_index", "tag"),
        F.octet_length("message").cast("int").alias("bytes"),
    ).withColumn("tag_index", F.col("tag_index").cast("int"))


def with_order(df: DataFrame) -> DataFrame:
    """Add the sortable position columns used as the stream order."""
    return df.withColumns(P.position_columns(F.col("sequence_number"), F.col("sub_sequence_number")))


ORDER = ["pos_len", "pos_seq", "pos_sub", "msg_index", "tag_index"]
# A batch that is still open: its number, rows and bytes, and the last arrival in microseconds.
OPEN_BATCH = T.StructType([T.StructField(name, T.LongType()) for name in ("batch_no", "count", "size", "last")])


def _pack_rows(batches, max_count: int, max_bytes: int, gap_micros: int | None):
    """mapInArrow body over rows sorted by (shard_id, tag, order): assign batch_no and idx.

    State (current group, open batch size and bytes, previous arrival) carries across Arrow
    batches, so a group of any length streams through without being held in memory. Rows with an
    ``open`` batch of their group go on with it, and carry the bytes of their batch so far as ``filled``.
    """
    import numpy as np
    import pyarrow as pa

    key = None
    count = size = 0
    batch_no = -1
    last_ts = None
    for batch in batches:
        shard = batch.column("shard_id").to_pylist()
        tag = batch.column("tag").to_pylist()
        nbytes = batch.column("bytes").to_numpy(zero_copy_only=False)
        ts = None
        if gap_micros is not None:
            ts = batch.column("arrival_ts").cast(pa.int64()).to_numpy(zero_copy_only=False)
        carried = batch.column("open").to_pylist() if "open" in batch.schema.names else None
        n = batch.num_rows
        out_batch = np.empty(n, dtype=np.int64)
        out_idx = np.empty(n, dtype=np.int32)
        filled = np.empty(n, dtype=np.int64)
        for i in range(n):
            k = (shard[i], tag[i])
            b = int(nbytes[i])
            left = carried[i] if carried and k != key else None
            if left:
                key, batch_no, count, size, last_ts = k, left["batch_no"], left["count"], left["size"], left["last"]
            if k != key:
                key, count, size, batch_no, last_ts = k, 0, 0, 0, None
            else:
                full = count >= max_count or size + b > max_bytes
                idle = gap_micros is not None and last_ts is not None and ts[i] - last_ts >= gap_micros
                if full or idle:
                    batch_no += 1
                    count = size = 0
            out_batch[i] = batch_no
            out_idx[i] = count
            count += 1
            size += b
            filled[i] = size
            if ts is not None:
                last_ts = int(ts[i])
        packed = batch.append_column("batch_no", pa.array(out_batch)).append_column("idx", pa.array(out_idx))
        yield packed.append_column("filled", pa.array(filled)) if carried is not None else packed


def pack_batches(
    fanned: DataFrame,
    max_count: int = DEFAULT_MAX_COUNT,
    max_bytes: int = DEFAULT_MAX_BYTES,
    gap_seconds: float | None = None,
    partitions: int | None = None,
    order: list[str] | None = None,
    open_batches: DataFrame | None = None,
    then=None,
    adds: tuple[T.StructField, ...] = (),
) -> DataFrame:
    """Assign ``batch_no`` and ``idx`` to fanned-out rows under the count, byte and idle limits.

    Rows above ``max_bytes`` must already be removed. The rows shuffle once on (shard_id, tag),
    are sorted within partitions by the stream order, and one streaming pass packs each group.
    ``open_batches`` (shard_id, tag, open) holds what earlier rows left open; see :data:`OPEN_BATCH`.
    The result is then as :func:`_pack_rows` says. ``then(batches)`` goes on with the packed rows, in order
    and in the same pass, and adds the columns ``adds``.
    """
    rows = with_order(fanned)
    if open_batches is not None:
        rows = rows.join(open_batches, ["shard_id", "tag"], "left")
    rows = (rows.repartition(partitions, "shard_id", "tag") if partitions else rows.repartition("shard_id", "tag"))
    rows = rows.sortWithinPartitions("shard_id", "tag", *(order or ORDER))
    schema = T.StructType(
        list(rows.schema.fields)
        + [T.StructField("batch_no", T.LongType()), T.StructField("idx", T.IntegerType())]
        + [T.StructField("filled", T.LongType())] * (open_batches is not None) + list(adds)
    )
    gap_micros = None if gap_seconds is None else int(round(gap_seconds * 1_000_000))
    session.ship_by_value(sys.modules[__name__])

    def run(batches):
        packed = _pack_rows(batches, max_count, max_bytes, gap_micros)
        return packed if then is None else then(packed)

    return rows.mapInArrow(run, schema).drop("pos_len", "pos_seq", "pos_sub", "open")


def oversize(fanned: DataFrame, max_bytes: int) -> Column:
    return F.col("bytes") > F.lit(max_bytes)


# A (shard, tag) with at most this many rows is packed by one task in a single streaming pass;
# a larger one switches the whole job to the chunked parallel packer.
GROUP_ROWS_PER_TASK = 2_000_000


def one_task_each(fanned: DataFrame, group_rows_per_task: int = GROUP_ROWS_PER_TASK) -> bool:
    """Whether every (shard, tag) is small enough for one task; one small aggregation tells."""
    largest = fanned.groupBy("shard_id", "tag").count().agg(F.max("count")).first()[0]
    return largest is None or largest <= group_rows_per_task


def pack_batches_auto(
    fanned: DataFrame, max_count: int = DEFAULT_MAX_COUNT, max_bytes: int = DEFAULT_MAX_BYTES,
    chunks: int | None = None, order: list[str] | None = None, group_rows_per_task: int = GROUP_ROWS_PER_TASK,
) -> DataFrame:
    """Exact packing, choosing the plan by the largest (shard, tag).

    One small aggregation (combined map-side) measures the largest group. If it fits one task
    the rows take a single shuffle and a streaming pass; otherwise (or when ``chunks`` is given)
    the chunked packer splits every group across tasks.
    """
    if chunks is None and one_task_each(fanned, group_rows_per_task):
        return pack_batches(fanned, max_count, max_bytes, order=order)
    return pack_batches_parallel(fanned, max_count, max_bytes, chunks, order=order)


def bounded_batches(
    fanned: DataFrame, max_count: int = DEFAULT_MAX_COUNT, max_bytes: int = DEFAULT_MAX_BYTES,
    chunks: int | None = None,
) -> DataFrame:
    """Pack each shard's rows per tag into batches under both limits (over-size rows removed)."""
    return pack_batches_auto(fanned.where(~oversize(fanned, max_bytes)), max_count, max_bytes, chunks)


def idle_batches(fanned: DataFrame, gap_seconds: float = DEFAULT_GAP_SECONDS, chunks: int | None = None) -> DataFrame:
    """A new batch starts when a row arrives at least ``gap_seconds`` after the previous one.

    No count or byte limit. The previous arrival, the running count of batch starts and each
    row's distance from its batch's first row are running aggregates in stream order per
    (shard_id, tag), computed with :func:`logtide.functions.ordered.running`, which splits a hot
    group into chunks.
    """
    from logtide.functions import ordered as O

    group = ["shard_id", "tag"]
    rows = with_order(fanned)
    first = O.running(rows, group, ORDER, [O.Scan("__prev", "previous", F.col("arrival_ts")),
                                           O.Scan("__rank", "rank")], chunks)
    gap = F.unix_micros("arrival_ts") - F.unix_micros("__prev")
    first = first.withColumn("__start", F.coalesce(gap >= int(round(gap_seconds * 1_000_000)), F.lit(False)))
    second = O.running(
        first, group, ORDER,
        [O.Scan("batch_no", "sum", F.col("__start").cast("long")),
         O.Scan("__start_rank", "max", F.when(F.col("__start"), F.col("__rank")))],
        chunks,
    )
    return second.withColumns(
        {
            "batch_no": F.col("batch_no").cast("bigint"),
            "idx": (F.col("__rank") - F.coalesce(F.col("__start_rank"), F.lit(0))).cast("int"),
        }
    ).drop("__prev", "__rank", "__start", "__start_rank", "pos_len", "pos_seq", "pos_sub")


# ---------------------------------------------------------------------------------------------
# Parallel packing under count and byte limits
#
# Greedy packing is sequential within a (shard, tag), but its state at any point is only the
# open batch (rows and bytes). Rows are range-partitioned into chunks in stream order, so a
# hot (shard, tag) spans many chunks. Each chunk is summarised by how a batch that is open when
# the chunk starts would end: the first boundary inside the chunk depends on the entry state
# only through which of the chunk's first ``max_count`` rows overflows, and after that boundary
# packing restarts fresh. Composing those small summaries per group gives every chunk its
# entry state; all chunks are then packed in parallel.


def _chunk_summaries(batches, max_count: int, max_bytes: int):
    """Per (chunk, shard, tag) run: row count, total bytes, prefix bytes of the first rows, and
    the outcome of packing afresh from each of the first ``max_count`` rows to the run's end."""
    import numpy as np
    import pyarrow as pa

    runs: dict = {}
    order: list = []
    for batch in batches:
        chunk = batch.column("chunk").to_pylist()
        shard = batch.column("shard_id").to_pylist()
        tag = batch.column("tag").to_pylist()
        nbytes = batch.column("bytes").to_numpy(zero_copy_only=False).astype(np.int64)
        for i in range(batch.num_rows):
            key = (chunk[i], shard[i], tag[i])
            if key not in runs:
                runs[key] = []
                order.append(key)
            runs[key].append(int(nbytes[i]))
    out = {k: [] for k in ("chunk", "shard_id", "tag", "n", "total", "prefix", "f_count", "f_bytes", "f_starts")}
    for key in order:
        sizes = np.asarray(runs.pop(key), dtype=np.int64)
        n = len(sizes)
        prefix = np.zeros(n + 1, dtype=np.int64)
        np.cumsum(sizes, out=prefix[1:])
        overflow = np.searchsorted(prefix, prefix[:-1] + max_bytes, side="right") - 1
        nxt = np.minimum(np.arange(n) + max_count, overflow)
        f_count = np.empty(n, dtype=np.int64)
        f_bytes = np.empty(n, dtype=np.int64)
        f_starts = np.empty(n, dtype=np.int64)
        for j in range(n - 1, -1, -1):
            k = nxt[j]
            if k >= n:
                f_count[j], f_bytes[j], f_starts[j] = n - j, prefix[n] - prefix[j], 1
            else:
                f_count[j], f_bytes[j], f_starts[j] = f_count[k], f_bytes[k], f_starts[k] + 1
        w = min(n, max_count)
        out["chunk"].append(key[0])
        out["shard_id"].append(key[1])
        out["tag"].append(key[2])
        out["n"].append(n)
        out["total"].append(int(prefix[n]))
        out["prefix"].append(prefix[: w + 1].tolist())
        out["f_count"].append(f_count[:w].tolist())
        out["f_bytes"].append(f_bytes[:w].tolist())
        out["f_starts"].append(f_starts[:w].tolist())
    if out["chunk"]:
        yield pa.RecordBatch.from_pydict(out, schema=_arrow_summary_schema())


def _compose(max_count: int, max_bytes: int):
    """applyInPandas body per (shard, tag): each run's entry state from its predecessors."""
    import numpy as np
    import pandas as pd

    def fn(pdf):
        pdf = pdf.sort_values("chunk")
        state = None
        starts = 0
        entry_count, entry_bytes, entry_batch = [], [], []
        for row in pdf.itertuples(index=False):
            n = int(row.n)
            if state is None:
                entry_count.append(0)
                entry_bytes.append(0)
                entry_batch.append(-1)
                j = 0
            else:
                c, s = state
                entry_count.append(c)
                entry_bytes.append(s)
                entry_batch.append(starts - 1)
                prefix = np.asarray(row.prefix, dtype=np.int64)
                t = int(np.searchsorted(prefix, max_bytes - s, side="right"))
                over = t - 1 if t < len(prefix) else n + max_count
                j = min(max_count - c, over)
                if j >= n:
                    state = (c + n, s + int(row.total))
                    continue
            state = (int(row.f_count[j]), int(row.f_bytes[j]))
            starts += int(row.f_starts[j])
        return pd.DataFrame(
            {
                "chunk": pdf["chunk"].to_numpy(),
                "shard_id": pdf["shard_id"].to_numpy(),
                "tag": pdf["tag"].to_numpy(),
                "entry_count": entry_count,
                "entry_bytes": entry_bytes,
                "entry_batch": entry_batch,
            }
        )

    return fn


def _assign(batches, max_count: int, max_bytes: int):
    """Pack each run from its entry state; rows arrive sorted by (chunk, shard, tag, order)."""
    import numpy as np
    import pyarrow as pa

    key = None
    count = size = batch_no = 0
    for batch in batches:
        chunk = batch.column("chunk").to_pylist()
        shard = batch.column("shard_id").to_pylist()
        tag = batch.column("tag").to_pylist()
        nbytes = batch.column("bytes").to_numpy(zero_copy_only=False)
        e_count = batch.column("entry_count").to_pylist()
        e_bytes = batch.column("entry_bytes").to_pylist()
        e_batch = batch.column("entry_batch").to_pylist()
        n = batch.num_rows
        out_batch = np.empty(n, dtype=np.int64)
        out_idx = np.empty(n, dtype=np.int32)
        for i in range(n):
            k = (chunk[i], shard[i], tag[i])
            if k != key:
                key, count, size, batch_no = k, e_count[i], e_bytes[i], e_batch[i]
            b = int(nbytes[i])
            if batch_no < 0:
                batch_no, count, size = 0, 0, 0
            elif count >= max_count or size + b > max_bytes:
                batch_no, count, size = batch_no + 1, 0, 0
            out_batch[i] = batch_no
            out_idx[i] = count
            count += 1
            size += b
        yield batch.append_column("batch_no", pa.array(out_batch)).append_column("idx", pa.array(out_idx))


_SUMMARY_FIELDS = [
    ("chunk", T.IntegerType()), ("shard_id", T.StringType()), ("tag", T.StringType()), ("n", T.LongType()),
    ("total", T.LongType()), ("prefix", T.ArrayType(T.LongType())), ("f_count", T.ArrayType(T.LongType())),
    ("f_bytes", T.ArrayType(T.LongType())), ("f_starts", T.ArrayType(T.LongType())),
]
SUMMARY_SCHEMA = T.StructType([T.StructField(n, t) for n, t in _SUMMARY_FIELDS])


def _arrow_summary_schema():
    import pyarrow as pa

    return pa.schema([
        ("chunk", pa.int32()), ("shard_id", pa.string()), ("tag", pa.string()), ("n", pa.int64()),
        ("total", pa.int64()), ("prefix", pa.list_(pa.int64())), ("f_count", pa.list_(pa.int64())),
        ("f_bytes", pa.list_(pa.int64())), ("f_starts", pa.list_(pa.int64())),
    ])


ENTRY_SCHEMA = "chunk int, shard_id string, tag string, entry_count long, entry_bytes long, entry_batch long"


def pack_batches_parallel(
    fanned: DataFrame,
    max_count: int = DEFAULT_MAX_COUNT,
    max_bytes: int = DEFAULT_MAX_BYTES,
    chunks: int | None = None,
    order: list[str] | None = None,
) -> DataFrame:
    """Exact greedy packing under count and byte limits, parallel within every (shard, tag).

    Rows above ``max_bytes`` must already be removed. One range shuffle places rows into
    ``chunks`` contiguous, sorted chunks (materialised in the checkpoint folder so the chunk ids
    are fixed); chunk summaries and their per-group composition are small, and the final
    packing pass runs on every chunk at once.
    """
    spark = fanned.sparkSession
    order = order or ORDER
    chunks = chunks or max(spark.sparkContext.defaultParallelism,
                           int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = with_order(fanned)
    ranged = rows.repartitionByRange(chunks, "shard_id", "tag", *order).sortWithinPartitions(
        "shard_id", "tag", *order
    )
    ranged = session.cut_lineage(ranged.withColumn("chunk", F.spark_partition_id()))
    session.ship_by_value(sys.modules[__name__])

    def summarise(batches):
        return _chunk_summaries(batches, max_count, max_bytes)

    summaries = ranged.select("chunk", "shard_id", "tag", "bytes").mapInArrow(summarise, SUMMARY_SCHEMA)
    entries = summaries.groupBy("shard_id", "tag").applyInPandas(_compose(max_count, max_bytes), ENTRY_SCHEMA)
    entries = session.cut_lineage(entries)
    keys = ["chunk", "shard_id", "tag"]
    joined = ranged.join(entries, keys).repartition("chunk").sortWithinPartitions("chunk", "shard_id", "tag", *order)
    schema = T.StructType(
        list(joined.schema.fields) + [T.StructField("batch_no", T.LongType()), T.StructField("idx", T.IntegerType())]
    )

    def run(batches):
        return _assign(batches, max_count, max_bytes)

    packed = joined.mapInArrow(run, schema)
    return packed.drop("pos_len", "pos_seq", "pos_sub", "chunk", "entry_count", "entry_bytes", "entry_batch")
