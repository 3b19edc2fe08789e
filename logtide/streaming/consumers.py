"""Structured Streaming jobs over the record stream and stored tables read as streams.

Every stream writes through ``foreachBatch`` into Parquet tables with a folder for each ``epoch`` (the
micro-batch id). A micro-batch that fails is not committed in the stream's checkpoint and replays on
restart; a replay replaces what its epoch wrote before, so no output row doubles. The batch consumer
writes the outcome of its sends once and derives its other outputs from that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.functions import json as J
from logtide.functions import positions as P
from logtide.operators import batching as B
from logtide.operators import decode as dec
from logtide.operators import routes as R
from logtide.operators import unbundle as U
from logtide.sinks import delivery as D
from logtide.sinks.delivery import last_epoch, read_epochs, write_epoch
from logtide.sources import records as S
from logtide.streaming.in_order import POSITION, InOrder

LINEAGE = ["shard_id", "sequence_number", "sub_sequence_number", "arrival_ts"]
MESSAGE_KEY = {
    "shard_id": T.StringType(), "sequence_number": T.StringType(), "sub_sequence_number": T.IntegerType(),
    "arrival_ts": T.TimestampType(), "agg_index": T.IntegerType(), "msg_index": T.IntegerType(),
}
_LOG_TYPES = {"timestamp": T.TimestampType(), "fields": T.MapType(T.StringType(), T.VariantType())}
LOG_SCHEMA = D.table_schema(**MESSAGE_KEY, **{name: _LOG_TYPES.get(name, T.StringType()) for name in dec.LOG_COLUMNS})


def run_stream(stream: DataFrame, handle, checkpoint: str, trigger: dict | None = None, name: str | None = None):
    """Start ``stream`` with ``handle(batch_df, epoch)`` per micro-batch; return the query.

    The default trigger processes everything available and stops (``availableNow``); a
    long-running consumer passes ``{"processingTime": "60 seconds"}`` instead.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def decode_messages(split: DataFrame, env: str, year: int | None, keep: list[str]) -> DataFrame:
    """Decode split messages read as UTF-8; invalid UTF-8 and earlier errors become error rows."""
    valid = F.coalesce(F.is_valid_utf8("message"), F.lit(False))
    staged = split.withColumns(
        {
            "__line": F.when(F.col("error").isNull() & valid, F.col("message").cast("string")),
            "__err": F.when(F.col("error").isNotNull(), F.col("error")).when(
                ~valid, F.lit("decode: message is not valid UTF-8")
            ),
        }
    )
    decoded = dec.decode_logs(staged.select(*keep, "__line", "__err"), env, year, col="__line", keep=[*keep, "__err"])
    prior = F.col("__err").isNotNull()
    cols = []
    for c in dec.LOG_COLUMNS:
        if c == "error":
            cols.append(F.when(prior, F.col("__err")).otherwise(F.col("error")).alias("error"))
        else:
            cols.append(F.when(~prior, F.col(c)).alias(c))
    return decoded.select(*keep, *cols)


# --------------------------------------------------------------------------------------------
# Throughput


THROUGHPUT_SCHEMA = T.StructType(
    [
        T.StructField("shard_id", T.StringType()),
        T.StructField("minute", T.TimestampType()),
        T.StructField("records", T.LongType()),
        T.StructField("messages", T.LongType()),
        T.StructField("bytes", T.LongType()),
    ]
)


def throughput_batch(records: DataFrame) -> DataFrame:
    """Per shard and arrival minute: records, base64 bytes and messages split from them."""
    minute = F.date_trunc("minute", "arrival_ts")
    per_record = records.groupBy("shard_id", minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("records"), F.coalesce(F.sum(F.length("data")), F.lit(0)).cast("bigint").alias("bytes")
    )
    normalized = S.normalize_records(records.withColumn("minute", minute))
    messages = (
        U.split_records(normalized, keep=["shard_id", "minute"])
        .where(F.col("error").isNull())
        .groupBy("shard_id", "minute")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    return per_record.join(messages, ["shard_id", "minute"], "left").select(
        "shard_id", "minute", "records", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"), "bytes"
    )


def shard_minute_throughput(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Stream per-trigger partial counts into ``out``; totals are their sum per shard and minute.

    Late records count in their own minute, whenever they arrive: nothing is dropped.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(throughput_batch(batch), out, epoch)

    return run_stream(stream, handle, checkpoint, trigger)


def throughput_totals(spark: SparkSession, out: str) -> DataFrame:
    parts = read_epochs(spark, out, THROUGHPUT_SCHEMA)
    return parts.groupBy("shard_id", "minute").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.sum("messages").cast("bigint").alias("messages"),
        F.sum("bytes").cast("bigint").alias("bytes"),
    )


# --------------------------------------------------------------------------------------------
# Raw consumer: per-shard high-water positions, and a checkpoint at most once per period


HIGH_WATER_SCHEMA = D.table_schema(shard_id=T.StringType(), top=POSITION, records=T.LongType(), invalid=T.LongType())


def raw_consumer(stream: DataFrame, out: str, checkpoint: str, handler=None, trail: InOrder | None = None,
                 trigger: dict | None = None):
    """Hand each record (data still base64) to ``handler`` and note per-shard high water.

    ``trail``, from :func:`logtide.streaming.checkpoints.checkpoints_in_order`, commits the checkpoints;
    after a clean shutdown, call its ``end`` with ``at_shutdown``, and after a failure don't.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        if handler is not None:
            batch.foreach(handler)
        rows = batch.withColumn("pos", P.position_struct(F.col("sequence_number"), F.col("sub_sequence_number")))
        marks = rows.groupBy("shard_id").agg(
            F.max("pos").alias("top"), F.count("pos").alias("records"),
            F.count(F.when(F.col("pos").isNull(), 1)).alias("invalid"),
        )
        write_epoch(marks, out, epoch)
        if trail is not None:
            trail.handle(batch, epoch)

    return run_stream(stream, handle, checkpoint, trigger)


def high_water_totals(spark: SparkSession, out: str) -> DataFrame:
    marks = read_epochs(spark, out, HIGH_WATER_SCHEMA)
    agg = marks.groupBy("shard_id").agg(
        F.max("top").alias("top"), F.sum("records").cast("bigint").alias("records"),
        F.sum("invalid").cast("bigint").alias("invalid"),
    )
    return agg.where(F.col("top").isNotNull()).select(
        "shard_id", F.col("top.seq").alias("pos_seq"), F.col("top.sub").alias("pos_sub"), "records", "invalid"
    )


# --------------------------------------------------------------------------------------------
# Decode stream


def decode_stream(stream: DataFrame, logs_out: str, dead_out: str, checkpoint: str, env: str, year: int | None,
                  trigger: dict | None = None):
    """Unbundle and decode the record stream into a logs table; error rows also to dead letters."""
    keep = [*LINEAGE, "agg_index", "msg_index"]

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            split = split_with_bytes(batch)
            logs = decode_messages(split, env, year, [*keep, "failed_bytes"]).persist()
            write_epoch(logs.drop("failed_bytes"), logs_out, epoch)
            dead = logs.where(F.col("error").isNotNull()).select(*keep, "error", "failed_bytes")
            write_epoch(dead, dead_out, epoch)
            logs.unpersist()
        finally:
            batch.unpersist()

    return run_stream(stream, handle, checkpoint, trigger)


# --------------------------------------------------------------------------------------------
# Batch consumer


def split_with_bytes(records: DataFrame) -> DataFrame:
    """The messages of ``records``; ``failed_bytes`` holds what could not be read, or the message.

    An invalid record keeps its base64 text as bytes.
    """
    checked = S.normalize_records(records.withColumn("record_text", F.col("data").cast("binary")))
    checked = checked.withColumn("record_text", F.when(F.col("error").isNotNull(), F.col("record_text")))
    split = U.split_records(checked, keep=[*LINEAGE, "record_text"], failed_bytes=True)
    return split.withColumn("failed_bytes", F.coalesce("record_text", "failed_bytes", "message")).drop("record_text")


def example_router(message: F.Column) -> dict[str, F.Column]:
    """The example user function: a message of L bytes is ignored when L mod 5 is 2; otherwise
    its tag is 'tag-<L mod 5>' and the delivered text is '<tag>: <message>'."""
    n = F.octet_length(message) % 5
    tag = F.concat(F.lit("tag-"), n.cast("string"))
    return {
        "outcome": F.when(n == 2, F.lit("ignored")).otherwise(F.lit("ok")),
        "tags": F.when(n == 2, F.lit(None).cast("array<string>")).otherwise(F.array(tag)),
        "delivered": F.when(n != 2, F.concat(tag.cast("binary"), F.lit(b": "), message)),
    }


def python_router(route):
    """A router from a Python function of one message's bytes.

    ``route(message)`` returns (tags, bytes to deliver), or None for a message to ignore. An
    exception fails that message alone; it is dead-lettered with the error's text.
    """
    def verdict(message):
        if message is None:
            return None
        try:
            routed = route(bytes(message))
            if routed is None:
                return "ignored", None, None, None
            tags, delivered = routed
            return "ok", None if tags is None else list(tags), bytes(delivered), None
        except Exception as error:
            return "failed", None, None, f"{type(error).__name__}: {error}"

    run = F.udf(verdict, "outcome string, tags array<string>, delivered binary, failure string", useArrow=True)

    def columns(message: F.Column) -> dict[str, F.Column]:
        result = run(message)
        return {name: result[name] for name in ("outcome", "tags", "delivered", "failure")}

    return columns


class LogRouter:
    """A router from a Python function of one decoded log, which delivers messages unchanged.

    ``route(log)`` gets a dict: ``error`` (None if the message could be decoded), ``hostname``,
    ``programname``, ``container_app``, ``fields`` (the payload's keys, with their text if they are strings
    and None otherwise) and ``routes`` (dicts of ``type``, ``series`` and ``rule``). It returns a list of tags, or
    None to ignore the message; an exception fails that message alone. Spark decodes the messages, and
    only these columns travel to Python.
    """

    def __init__(self, route, env: str, year: int | None = None):
        self.route, self.env, self.year = route, env, year

    def add(self, split: DataFrame) -> DataFrame:
        """``split`` with the columns outcome, tags, delivered and failure."""
        keep = [c for c in split.columns if c != "error"]
        logs = decode_messages(split.withColumn("unread", F.col("error")), self.env, self.year, [*keep, "unread"])
        texts = lambda value, names: [J.string_or_empty(J.member(value, name)).alias(name) for name in names]
        log = F.struct("error", "hostname", "programname", "container_app",
                       F.transform_values("fields", lambda _, value: J.as_string(value)).alias("fields"),
                       F.transform(R.route_meta_columns(F.col("fields"))["routes"], lambda r: F.struct(*texts(r, ("type", "series", "rule")))).alias("routes"))
        route = self.route

        def verdict(log):
            if log is None:
                return None
            try:
                tags = route(log.asDict(recursive=True))
                return ("ignored", None, None) if tags is None else ("ok", list(tags), None)
            except Exception as error:
                return "failed", None, f"{type(error).__name__}: {error}"

        run = F.udf(verdict, "outcome string, tags array<string>, failure string", useArrow=True)
        routed = logs.select(*keep, F.col("unread").alias("error"), run(F.when(F.col("unread").isNull(), log)).alias("routed"))
        return routed.select(*keep, "error", "routed.*", F.col("message").alias("delivered"))


OUTCOME_SCHEMA = D.table_schema(
    **MESSAGE_KEY, tag_index=T.IntegerType(), tag=T.StringType(), batch_no=T.LongType(), idx=T.IntegerType(),
    status=T.StringType(), reason=T.StringType(), detail=T.StringType(), message=T.BinaryType(),
)
LEDGER_SCHEMA = T.StructType([OUTCOME_SCHEMA[name] for name in (
    "shard_id", "sequence_number", "sub_sequence_number", "agg_index", "msg_index", "tag", "status")])
STATS_SCHEMA = D.table_schema(
    ts=T.TimestampType(), shard_id=T.StringType(), name=T.StringType(), category=T.StringType(), value=T.LongType())
TAGS_SCHEMA = D.table_schema(shard_id=T.StringType(), tag=T.StringType())
CONSUMER_ORDER = ["pos_len", "pos_seq", "pos_sub", "agg_index", "msg_index", "tag_index"]


def outcomes(records: DataFrame, epoch: int, router=example_router, sender=None, max_count: int = B.DEFAULT_MAX_COUNT,
             max_bytes: int = B.DEFAULT_MAX_BYTES) -> tuple[DataFrame, DataFrame]:
    """Route, batch and send ``records``: one row for each message and tag, or for a message without.

    ``status`` is sent, ignored or dead; ``reason`` says why a message is dead: invalid (it could not be
    read), unknown-error (the router failed), no-tags, blank-tag, over-size or refused (by the sender).
    Also returns the routed messages, which are persisted for the caller to release.
    """
    split = split_with_bytes(records)
    routed = router.add(split) if isinstance(router, LogRouter) else split.withColumns(router(F.col("message")))
    if "failure" not in routed.columns:
        routed = routed.withColumn("failure", F.lit(None).cast("string"))
    verdict = B.route_status(F.col("outcome"), F.col("tags"))
    invalid = F.col("error").isNotNull()
    routed = routed.select(
        *LINEAGE, "agg_index", "msg_index", "tags", "delivered", "failed_bytes",
        F.when(invalid, F.lit("dead")).when(verdict["status"] == "error", F.lit("dead")).otherwise(verdict["status"]).alias("status"),
        F.when(invalid, F.lit("invalid")).otherwise(verdict["reason"]).alias("reason"),
        F.coalesce("error", "failure").alias("detail"),
    ).persist()
    pairs = routed.where("status = 'ok'").select(
        *LINEAGE, "agg_index", "msg_index", F.posexplode("tags").alias("tag_index", "tag"),
        F.coalesce("delivered", F.lit(b"")).alias("message"),
    ).withColumn("bytes", F.octet_length("message"))
    fits = F.col("bytes") <= max_bytes
    sent = D.pack_and_send(pairs.where(fits), sender, epoch, max_count, max_bytes, CONSUMER_ORDER)
    sent = sent.withColumn("reason", F.when(F.col("status") == "dead", F.lit("refused")))
    over = pairs.where(~fits).withColumns({"status": F.lit("dead"), "reason": F.lit("over-size")})
    rest = routed.where("status != 'ok'").withColumnRenamed("failed_bytes", "message").drop("tags", "delivered")
    rows = sent.unionByName(over, allowMissingColumns=True).unionByName(rest, allowMissingColumns=True)
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in OUTCOME_SCHEMA]), routed


def batch_statistics(shards: DataFrame, done: DataFrame, tags: DataFrame) -> DataFrame:
    """A trigger's counters for each of its shards, and the number of tags that a shard has had so far."""
    pair = F.col("tag_index").isNotNull()
    first = F.coalesce("tag_index", F.lit(0)) == 0
    reason = F.coalesce("reason", F.lit(""))
    counted = {
        "processed-messages": first & (reason != "invalid"),
        **{name: reason == name for name in ("unknown-error", "no-tags", "blank-tag")},
        "msg-batched": pair,
        "batches-sent": F.col("idx") == 0,
        "batch-log-failures": reason == "refused",
    }
    counts = done.groupBy("shard_id").agg(*[F.count(F.when(test, 1)).alias(name) for name, test in counted.items()])
    counts = shards.join(counts, "shard_id", "left").fillna(0).withColumn("checkpoints-sent", F.lit(1).cast("bigint"))
    rows = F.array(*[F.struct(F.lit(c).alias("name"), F.lit("counter").alias("category"), F.col(f"`{c}`").alias("value"))
                     for c in counts.columns[1:]])
    gauge = tags.groupBy("shard_id").agg(F.count("tag").alias("value")).select(
        "shard_id", F.lit("tag-count").alias("name"), F.lit("gauge").alias("category"), "value")
    return counts.select("shard_id", F.inline(rows)).unionByName(gauge).select(
        F.current_timestamp().alias("ts"), "shard_id", "name", "category", "value")


def consume_batch(batch: DataFrame, epoch: int, paths: dict[str, str], router=example_router, sender=None,
                  max_count: int = B.DEFAULT_MAX_COUNT, max_bytes: int = B.DEFAULT_MAX_BYTES) -> None:
    """One micro-batch of the batch consumer: send it, record every outcome, derive the other outputs."""
    spark = batch.sparkSession
    rows, routed = outcomes(batch, epoch, router, sender, max_count, max_bytes)
    try:
        write_epoch(rows, paths["ledger"], epoch)
    finally:
        routed.unpersist()
    done = read_epochs(spark, paths["ledger"], OUTCOME_SCHEMA, epoch)
    delivered = done.where("status = 'sent'").drop("status", "reason", "detail", "tag_index")
    D.write_epoch_by_tag(delivered, paths["by_tag"], epoch)
    write_epoch(_letters(done, epoch), paths["dead"], epoch)
    known = read_epochs(spark, paths["tags"], TAGS_SCHEMA, before=epoch)
    seen = done.where("tag is not null").select("shard_id", "tag").distinct()
    write_epoch(seen.join(known, ["shard_id", "tag"], "left_anti"), paths["tags"], epoch)
    tags = known.unionByName(read_epochs(spark, paths["tags"], TAGS_SCHEMA, epoch))
    write_epoch(batch_statistics(batch.select("shard_id").distinct(), done, tags), paths["stats"], epoch)


LETTER_SCHEMA = T.StructType([T.StructField("letter_id", T.StringType()), *[
    OUTCOME_SCHEMA[name] for name in (*MESSAGE_KEY, "tag_index", "tag", "reason", "detail", "message")]])


def _letters(done: DataFrame, epoch: int) -> DataFrame:
    """An epoch's dead letters. Ids follow from what they hold, so a replay gives them again."""
    content = F.md5(F.to_json(F.struct(*MESSAGE_KEY, "tag_index", "tag", "reason", F.md5("message").alias("message"))).cast("binary"))
    dead = done.where("status = 'dead'").withColumn("content", content)
    copy = F.row_number().over(Window.partitionBy("content").orderBy("content"))
    return dead.withColumn("letter_id", F.concat_ws("-", F.lit(str(epoch)), "content", copy)).select(*LETTER_SCHEMA.names)


def dead_letters(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """All messages that a consumer could not deliver, with the reason and their bytes."""
    return read_epochs(spark, paths["dead"], LETTER_SCHEMA)


def consumer_paths(root: str) -> dict[str, str]:
    """Where a batch consumer keeps its tables."""
    return {name: f"{root}/{name}" for name in ("ledger", "by_tag", "stats", "tags", "dead", "chosen", "redriven")}


CHOSEN_SCHEMA = D.table_schema(letter_id=T.StringType())
REDRIVEN_SCHEMA = T.StructType([*LETTER_SCHEMA.fields, T.StructField("status", T.StringType())])


def redrive(spark: SparkSession, paths: dict[str, str], sender=None, max_count: int = B.DEFAULT_MAX_COUNT,
            max_bytes: int = B.DEFAULT_MAX_BYTES) -> DataFrame:
    """Send a consumer's over-size and refused messages again; one row for each letter that was still open.

    A letter that is sent is settled, and no later redrive takes it. Those that fail again, or that no
    sender can help, stay open. The letters of a run are chosen and written first: if it fails, the next
    call repeats the same batches under the same idempotency keys, whose epochs count down from -1.
    """
    run = last_epoch(spark, paths["redriven"])
    run = 0 if run is None else run + 1
    letters = dead_letters(spark, paths)
    if last_epoch(spark, paths["chosen"]) != run:
        settled = read_epochs(spark, paths["redriven"], REDRIVEN_SCHEMA).where("status = 'sent'")
        write_epoch(letters.join(settled, "letter_id", "left_anti").select("letter_id"), paths["chosen"], run)
    letters = letters.join(read_epochs(spark, paths["chosen"], CHOSEN_SCHEMA, run), "letter_id", "left_semi")
    letters = letters.withColumn("bytes", F.octet_length("message"))
    again = F.col("reason").isin("over-size", "refused") & (F.col("bytes") <= max_bytes)
    sent = D.pack_and_send(letters.where(again), sender, -1 - run, max_count, max_bytes, CONSUMER_ORDER)
    rest = letters.where(~again).withColumn("status", F.lit("dead"))
    write_epoch(sent.select(*REDRIVEN_SCHEMA.names).unionByName(rest.select(*REDRIVEN_SCHEMA.names)), paths["redriven"], run)
    return read_epochs(spark, paths["redriven"], REDRIVEN_SCHEMA, run)


def statistics_totals(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """What a consumer's statistics add up to per shard: counters summed, the tag gauge at its last value."""
    stats = read_epochs(spark, paths["stats"], STATS_SCHEMA)
    total = lambda name: F.coalesce(F.sum(F.when(F.col("name") == name, F.col("value"))), F.lit(0)).alias(name.replace("-", "_"))
    counters = ["processed-messages", "unknown-error", "no-tags", "blank-tag", "msg-batched", "batch-log-failures"]
    tags = F.coalesce(F.max(F.when(F.col("name") == "tag-count", F.col("value"))), F.lit(0)).alias("tag_count")  # it never falls
    return stats.groupBy("shard_id").agg(*map(total, counters), tags, total("batches-sent"), total("checkpoints-sent"))


def batch_consumer(stream: DataFrame, root: str, checkpoint: str, router=example_router, sender=None,
                   trigger: dict | None = None, max_count: int = B.DEFAULT_MAX_COUNT, max_bytes: int = B.DEFAULT_MAX_BYTES):
    """The batch consumer as a stream: every micro-batch closes its batches at the trigger's end.

    Started again with the same ``root`` and ``checkpoint``, it goes on where it stopped.
    """
    paths = consumer_paths(root)

    def handle(batch: DataFrame, epoch: int) -> None:
        consume_batch(batch, epoch, paths, router, sender, max_count, max_bytes)

    return run_stream(stream, handle, checkpoint, trigger), paths


# --------------------------------------------------------------------------------------------
# Stateful batching across triggers


HELD_MESSAGE = D.table_schema(
    shard_id=T.StringType(), tag=T.StringType(), sequence_number=T.StringType(), sub_sequence_number=T.IntegerType(),
    msg_index=T.IntegerType(), tag_index=T.IntegerType(), bytes=T.IntegerType(), arrival_ts=T.TimestampType())
STREAM_BATCH_SCHEMA = D.table_schema(
    shard_id=T.StringType(), tag=T.StringType(), batch_no=T.LongType(), idx=T.IntegerType(), sequence_number=T.StringType(),
    sub_sequence_number=T.IntegerType(), msg_index=T.IntegerType(), tag_index=T.IntegerType())
_PACKED = T.StructType([*STREAM_BATCH_SCHEMA.fields, T.StructField("filled", T.LongType()), T.StructField("arrival_ts", T.TimestampType())])
_OPEN = D.table_schema(shard_id=T.StringType(), tag=T.StringType(), at=B.OPEN_BATCH)


def batches_in_order(root: str, max_count: int = B.DEFAULT_MAX_COUNT, max_bytes: int = B.DEFAULT_MAX_BYTES,
                     gap_seconds: float = B.DEFAULT_GAP_SECONDS, hold_seconds: float | None = None) -> InOrder:
    """The batching of a stream under count, byte and idle limits; open batches pass from trigger to trigger."""
    def step(rows: DataFrame, open_batches: DataFrame) -> DataFrame:
        packed = B.pack_batches(rows, max_count, max_bytes, gap_seconds, open_batches=open_batches.withColumnRenamed("at", "open"))
        return packed.select(*_PACKED.names)

    def state_of(packed: DataFrame) -> DataFrame:
        last = F.struct("batch_no", (F.col("idx") + 1).cast("bigint").alias("count"), F.col("filled").alias("size"),
                        F.unix_micros("arrival_ts").alias("last"))
        return packed.groupBy("shard_id", "tag").agg(F.max(last).alias("at"))

    return InOrder(root, HELD_MESSAGE, ["shard_id", "tag"], _OPEN, _PACKED, step, state_of, hold_seconds)


def stream_batches(fanned_stream: DataFrame, job: InOrder, checkpoint: str, max_bytes: int = B.DEFAULT_MAX_BYTES,
                   trigger: dict | None = None):
    """Batch each (shard, tag) of a stream with :func:`batches_in_order`; over-size rows are left out.

    The result is that of one pass in stream order, whatever the order of the files.
    """
    return run_stream(fanned_stream.where(F.col("bytes") <= max_bytes), job.handle, checkpoint, trigger)


# --------------------------------------------------------------------------------------------
# Event-time counts with a watermark


def late_event_counts(events_stream: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Per-minute event counts by event time; events later than ``delay`` behind the watermark drop."""
    return (
        events_stream.withWatermark("event_ts", delay)
        .groupBy(F.window("event_ts", "1 minute"))
        .agg(F.count(F.lit(1)).alias("events"))
        .select(F.col("window.start").alias("minute_start"), F.col("window.end").alias("minute_end"), "events")
    )
