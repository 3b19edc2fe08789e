"""Unbundling: one stream record becomes the log messages it carries.

Wire formats mix freely: a plain line; zlib or gzip bytes; a producer aggregate of user records
(each of which may be compressed); a gzipped log-service bundle of many events. Classification
of the outer record (magic bytes, MD5 checksum, zlib header) runs natively in Spark. Only the
aggregate body and inflation, which Spark has no function for, run as Arrow-batched Python
(``mapInArrow``) on the executors, fused in one pass. Bundles are parsed, attributed and
rendered natively again. Nothing shuffles.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide import session
from logtide.functions import codecs
from logtide.functions import json as J

LINEAGE = ["shard_id", "sequence_number", "sub_sequence_number", "arrival_ts"]

# Attribution of log-service events to a source kind, host and program name. N is a name
# segment, UUID a lower-case hex UUID, ARN the task ARN prefix written into program names, and
# DUMMY the task id used when an event names none.
N = r"[a-z0-9-]+"
UUID = r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
ARN = "/arn%3Aaws%3Aecs%3Aus-east-1%3A999988887777%3Atask%2F"
DUMMY = "12345678-1234-1234-1234-555566667777"
LAMBDA_GROUP = rf"^/aws/lambda/(({N})--({N}))\z"
FARGATE_GROUP = rf"^/ecs/(({N})--({N}))\z"
FARGATE_STREAM = rf"^fargate/{N}--{N}/([a-z0-9]+)\z"
BATCH_STREAM = rf"(({N})--({N}))/default/({UUID})"
RDS_GROUP = rf"^/aws/rds/cluster/({N})/slowquery\z"
GLUE_GROUP = rf"^/aws-glue/jobs/({N})/({N})/{N}\z"
GLUE_STREAM = rf"^(jr_{N})-.*\z"
RENDER_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


# ---------------------------------------------------------------------------------------------
# Classification (native)


def aggregate_flag(data: Column) -> Column:
    """True for a producer aggregate: magic, at least 20 bytes, and a matching MD5 trailer."""
    n = F.octet_length(data)
    body = F.substring(data, F.lit(5), n - 20)
    trailer = F.substring(data, n - 15, F.lit(16))
    return F.coalesce(
        (n >= 20)
        & (F.substring(data, 1, 4) == F.lit(codecs.AGGREGATE_MAGIC))
        & (F.md5(body) == F.lower(F.hex(trailer))),
        F.lit(False),
    )


def _byte(data: Column, i: int) -> Column:
    return F.conv(F.hex(F.substring(data, i, 1)), 16, 10).cast("int")


def encoding_flag(data: Column) -> Column:
    """'gzip', 'zlib' or 'plain' from the leading bytes, as :func:`codecs.encoding_of`."""
    n = F.octet_length(data)
    b0, b1 = _byte(data, 1), _byte(data, 2)
    zlib_header = (
        (n >= 2)
        & (F.pmod(b0, F.lit(16)) == 8)
        & (F.pmod(b0 * 256 + b1, F.lit(31)) == 0)
        & (F.floor(b1 / 32) % 2 == 0)
    )
    return (
        F.when(data.isNull(), F.lit(None).cast("string"))
        .when((n >= 2) & (F.substring(data, 1, 2) == F.lit(codecs.GZIP_MAGIC)), F.lit("gzip"))
        .when(F.coalesce(zlib_header, F.lit(False)), F.lit("zlib"))
        .otherwise(F.lit("plain"))
    )


# ---------------------------------------------------------------------------------------------
# Aggregates and inflation (Arrow-batched Python)

# Expanded records leave a task whenever they reach this many bytes. They are held as Python
# objects, as columns and as the message to Spark at once, by every task of an executor.
FLUSH_BYTES = 4 << 20

_PIECE_FIELDS = [
    T.StructField("agg_index", T.IntegerType()),
    T.StructField("is_aggregate", T.BooleanType()),
    T.StructField("encoding", T.StringType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("error", T.StringType()),
    # Bytes before inflation, kept for error rows and gzip records (dead letters need them).
    T.StructField("source", T.BinaryType()),
]


def _unbundle_rows(batches, keep: list[str], inflate: bool, nested: bool, flush_bytes: int = FLUSH_BYTES):
    """mapInArrow body: expand aggregates and inflate, one output row per user record.

    Input columns: ``keep`` (passed through), ``data`` (bytes), ``kind`` ('aggregate', 'gzip',
    'zlib', 'plain' or NULL when the record already failed) and ``error``.
    Rows needing no Python work (plain records, failed records) pass through column-wise. Output
    leaves in batches of about ``flush_bytes``, however far the records inflate.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    for batch in batches:
        kind = batch.column("kind")
        simple = pc.fill_null(
            pc.or_(pc.is_null(kind), pc.equal(kind, "plain")) if inflate else pc.invert(pc.equal(kind, "aggregate")),
            True,
        )
        easy = batch.filter(simple)
        hard = batch.filter(pc.invert(simple))
        n_easy = easy.num_rows
        if n_easy:
            failed = pc.is_null(easy.column("kind"))
            cols = [easy.column(c) for c in keep]
            cols += [
                pa.array([None if f else 0 for f in failed.to_pylist()], pa.int32()),
                pa.array([False] * n_easy, pa.bool_()),
                easy.column("kind") if inflate else pa.nulls(n_easy, pa.string()),
                pc.if_else(failed, pa.scalar(None, pa.binary()), easy.column("data").cast(pa.binary())),
                easy.column("error"),
                pa.nulls(n_easy, pa.binary()),
            ]
            if not inflate:
                labels = pc.if_else(failed, pa.scalar(None, pa.string()), pa.scalar("plain"))
                cols[len(keep) + 2] = labels
            names = keep + [f.name for f in _PIECE_FIELDS]
            yield pa.RecordBatch.from_arrays(cols, names=names)
        if not hard.num_rows:
            continue
        # Only the bytes and their kind go through Python; lineage columns are gathered with a
        # vectorised take by source row.
        names = keep + [f.name for f in _PIECE_FIELDS]
        lineage = hard.select(keep)

        def flush(rows):
            origin, *columns = zip(*rows)
            taken = lineage.take(pa.array(origin, pa.int64()))
            types = [pa.int32(), pa.bool_(), pa.string(), pa.binary(), pa.string(), pa.binary()]
            arrays = [taken.column(c) for c in keep] + [pa.array(c, t) for c, t in zip(columns, types)]
            return pa.RecordBatch.from_arrays(arrays, names=names)

        rows, held = [], 0
        for r, (kind, data) in enumerate(zip(hard.column("kind"), hard.column("data"))):
            for piece in _pieces(data.as_py(), kind.as_py(), inflate, nested):
                rows.append((r, *piece))
                held += len(piece[3] or b"") + len(piece[5] or b"")
                if held >= flush_bytes:
                    full = flush(rows)
                    rows, held = [], 0
                    yield full
                    del full
        if rows:
            full = flush(rows)
            del rows
            yield full
            del full


def _pieces(data: bytes, kind: str, inflate: bool, nested: bool):
    """The user records of one record, each as the values of ``_PIECE_FIELDS``."""
    whole = kind != "aggregate"
    try:
        pieces = [data] if whole else codecs.aggregate_records(data[4 : len(data) - codecs.DIGEST_LEN])
    except codecs.CodecError as exc:
        yield None, True, None, None, f"deaggregate: broken aggregate body: {exc}", data
        return
    for i, piece in enumerate(pieces):
        if not inflate:
            yield i, True, None, piece, None, None
            continue
        label = kind if whole else codecs.encoding_of(piece)
        payload, error = piece, None
        if whole or nested or label != "gzip":
            try:
                payload = codecs.inflate(piece, label)
            except codecs.CodecError as exc:
                payload, error = None, f"decompress: {label}: {exc}"
        yield i, not whole, label, payload, error, piece if error or label == "gzip" else None


def _expand(normalized: DataFrame, keep: list[str], inflate: bool, nested: bool) -> DataFrame:
    data = F.col("data")
    staged = normalized.withColumn("__agg", aggregate_flag(data))
    kind = F.when(F.col("error").isNotNull(), F.lit(None).cast("string")).when(
        F.col("__agg"), F.lit("aggregate")
    )
    kind = kind.otherwise(encoding_flag(data)) if inflate else kind.otherwise(F.lit("plain"))
    staged = staged.select(*keep, data.alias("data"), kind.alias("kind"), F.col("error"))
    schema = T.StructType([normalized.schema[c] for c in keep] + _PIECE_FIELDS)
    session.ship_by_value(codecs, sys.modules[__name__])

    def run(batches):
        return _unbundle_rows(batches, keep, inflate, nested)

    return staged.mapInArrow(run, schema)


def deaggregate_records(normalized: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per user record: aggregates expand (``agg_index`` from 0), others pass whole.

    Input is ``normalize_records`` output; rows with an error pass with ``record`` NULL. A body
    that does not parse gives one row with ``record`` NULL and an error.
    """
    keep = keep or LINEAGE
    out = _expand(normalized, keep, inflate=False, nested=True)
    return out.select(*keep, "agg_index", "is_aggregate", F.col("payload").alias("record"), "error")


def decompress_payloads(normalized: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Deaggregate and inflate: one row per user record with its ``encoding`` and ``payload``."""
    keep = keep or LINEAGE
    return _expand(normalized, keep, inflate=True, nested=True)


# ---------------------------------------------------------------------------------------------
# Bundles: explode, attribute and render (native)


def bundle_attribution(group: Column, stream: Column) -> dict[str, Column]:
    """The parts of the six rules that depend only on the bundle's group and stream.

    ``program`` is the full program name except for function groups, whose program also needs
    each event's message (see :func:`event_program`); ``lambda_prefix`` holds that part.
    """
    lam = group.rlike(LAMBDA_GROUP)
    far = group.rlike(FARGATE_GROUP) & stream.rlike(FARGATE_STREAM)
    bat = stream.rlike(BATCH_STREAM)
    rds = group.rlike(RDS_GROUP)
    glu = group.rlike(GLUE_GROUP) & stream.rlike(GLUE_STREAM)
    kind = (
        F.when(lam, "lambda").when(far, "fargate").when(bat, "batch").when(rds, "rds")
        .when(glu, "glue").otherwise("default")
    )
    host = (
        F.when(lam, "aws-lambda").when(far, "aws-fargate").when(bat, "aws-batch").when(rds, "aws-rds")
        .when(glu, "aws-glue").otherwise(stream)
    )
    program = (
        F.when(lam, F.lit(None).cast("string"))
        .when(far, F.concat(F.regexp_extract(group, FARGATE_GROUP, 1), F.lit(ARN), F.regexp_extract(stream, FARGATE_STREAM, 1)))
        .when(bat, F.concat(F.regexp_extract(stream, BATCH_STREAM, 1), F.lit(ARN), F.regexp_extract(stream, BATCH_STREAM, 4)))
        .when(rds, F.regexp_extract(group, RDS_GROUP, 1))
        .when(
            glu,
            F.concat(
                F.regexp_extract(group, GLUE_GROUP, 1), F.lit("--"), F.regexp_extract(group, GLUE_GROUP, 2),
                F.lit(ARN), F.regexp_extract(stream, GLUE_STREAM, 1),
            ),
        )
        .otherwise(F.concat(group, F.lit("--"), stream, F.lit(ARN), F.lit(DUMMY)))
    )
    prefix = F.when(lam, F.concat(F.regexp_extract(group, LAMBDA_GROUP, 1), F.lit(ARN)))
    return {"source_kind": kind, "hostname": host, "program": program, "lambda_prefix": prefix}


def event_program(kind: Column, program: Column, lambda_prefix: Column, message: Column) -> Column:
    """An event's program name: function groups add the message's first UUID (else DUMMY)."""
    uuid = F.regexp_extract(message, UUID, 0)
    return F.when(
        kind == "lambda",
        F.concat(lambda_prefix, F.when(F.coalesce(uuid, F.lit("")) != "", uuid).otherwise(F.lit(DUMMY))),
    ).otherwise(program)


def render_line(event_ts: Column, hostname: Column, programname: Column, message: Column) -> Column:
    """``<time + 1 µs, RFC 3339 with six fraction digits> <host> <program>: <message>``."""
    stamp = F.date_format(event_ts + F.expr("INTERVAL 1 MICROSECOND"), RENDER_FORMAT)
    return F.concat(stamp, F.lit(" "), hostname, F.lit(" "), programname, F.lit(": "), message)


def explode_log_bundles(bundles: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per event of each stored bundle (``logEvents`` as an array of structs).

    A bundle holding an event with a NULL timestamp gives one error row instead; an empty list
    gives no rows.
    """
    keep = keep if keep is not None else ["bundle_id", "messageType", "owner", "logGroup", "logStream"]
    events = F.col("logEvents")
    bad = F.exists(events, lambda e: e["timestamp"].isNull())
    indexed = F.transform(
        events,
        lambda e, i: F.struct(
            i.cast("int").alias("event_index"), e["id"].alias("event_id"),
            F.timestamp_millis(e["timestamp"]).alias("event_ts"), e["message"].alias("message"),
            F.lit(None).cast("string").alias("error"),
        ),
    )
    failed = F.array(
        F.struct(
            F.lit(None).cast("int").alias("event_index"), F.lit(None).cast("string").alias("event_id"),
            F.lit(None).cast("timestamp").alias("event_ts"), F.lit(None).cast("string").alias("message"),
            F.lit("bundle: an event has no timestamp").alias("error"),
        )
    )
    rows = bundles.select(*keep, F.explode(F.when(bad, failed).otherwise(indexed)).alias("e"))
    return rows.select(*keep, "e.*")


def _bundle_events(payload_text: str, df: DataFrame) -> DataFrame:
    """Parse column ``payload_text`` (a gzip payload as text) as a bundle: ``__bundle`` struct."""
    staged = J.add_strict_json(df, payload_text, "__bj")
    v = F.col("__bj")

    def text(key: str) -> Column:
        return J.as_string(J.member(v, key))

    def text_ok(value: Column) -> Column:
        kind = J.json_kind(value)
        return kind.isNull() | kind.isin("string", "null")

    events = J.as_array(J.member(v, "logEvents"))
    events_kind = J.json_kind(J.member(v, "logEvents"))
    # A missing member of a non-object reads as NULL, so the integer test also proves each
    # event is an object.
    event_ok = F.forall(
        events,
        lambda e: J.is_integer(J.member(e, "timestamp"))
        & text_ok(J.member(e, "id"))
        & text_ok(J.member(e, "message")),
    )
    ok = (
        (v.isNotNull() & J.text_is_object(F.col(payload_text)))
        & (events_kind.isNull() | (events_kind == "null") | (events.isNotNull() & F.coalesce(event_ok, F.lit(False))))
        & text_ok(J.member(v, "logGroup"))
        & text_ok(J.member(v, "logStream"))
    )
    parsed = F.struct(
        ok.alias("ok"),
        F.coalesce(text("logGroup"), F.lit("")).alias("group"),
        F.coalesce(text("logStream"), F.lit("")).alias("stream"),
        F.coalesce(events, F.array().cast(J.VARIANT_ARRAY)).alias("events"),
    )
    return staged.withColumn("__bundle", J.fence(parsed)).drop("__bj")


def split_records(normalized: DataFrame, nested_bundles: bool = True, keep: list[str] | None = None,
                  failed_bytes: bool = False) -> DataFrame:
    """Whole unbundling: one row per log message (``message`` as bytes) or one error row.

    gzip payloads must be bundles; each event is attributed and rendered as a syslog line.
    With ``nested_bundles=False`` gzip inside an aggregate stays one compressed message.
    """
    keep = keep or LINEAGE
    pieces = _expand(normalized, keep, inflate=True, nested=nested_bundles)
    is_bundle = (F.col("encoding") == "gzip") & F.col("error").isNull()
    if not nested_bundles:
        is_bundle = is_bundle & ~F.col("is_aggregate")
    staged = pieces.withColumn(
        "__ptext", F.when(is_bundle, F.col("payload").cast("string"))
    )
    staged = _bundle_events("__ptext", staged)
    b = F.col("__bundle")
    staged = staged.withColumn(
        "__who", F.when(is_bundle, F.struct(*[v.alias(k) for k, v in bundle_attribution(b["group"], b["stream"]).items()]))
    )
    who = F.col("__who")

    def event_line(e: Column) -> Column:
        message = F.coalesce(J.as_string(J.member(e, "message")), F.lit(""))
        ts = F.timestamp_millis(F.try_variant_get(e, "$.timestamp", "bigint"))
        program = event_program(who["source_kind"], who["program"], who["lambda_prefix"], message)
        return render_line(ts, who["hostname"], program, message).cast("binary")

    no_bytes = F.lit(None).cast("binary")
    one = F.array(
        F.struct(F.lit(0).alias("msg_index"), F.col("payload").alias("message"), F.col("error").alias("error"),
                 no_bytes.alias("failed"))
    )
    bundle_rows = F.transform(
        b["events"],
        lambda e, i: F.struct(i.cast("int").alias("msg_index"), event_line(e).alias("message"),
                              F.lit(None).cast("string").alias("error"), no_bytes.alias("failed")),
    )
    bundle_error = F.array(
        F.struct(F.lit(None).cast("int").alias("msg_index"), F.lit(None).cast("binary").alias("message"),
                 F.lit("split: gzip payload is not a log bundle").alias("error"), F.col("source").alias("failed"))
    )
    failed = F.array(
        F.struct(F.lit(None).cast("int").alias("msg_index"), F.lit(None).cast("binary").alias("message"),
                 F.col("error").alias("error"), F.col("source").alias("failed"))
    )
    messages = (
        F.when(F.col("error").isNotNull(), failed)
        .when(is_bundle & b["ok"], bundle_rows)
        .when(is_bundle, bundle_error)
        .otherwise(one)
    )
    rows = staged.select(*keep, "agg_index", "encoding", F.explode(messages).alias("m"))
    extra = [F.col("m.failed").alias("failed_bytes")] if failed_bytes else []
    return rows.select(
        *keep, "agg_index", F.col("m.msg_index").alias("msg_index"), "encoding",
        F.col("m.message").alias("message"), F.col("m.error").alias("error"), *extra,
    )
