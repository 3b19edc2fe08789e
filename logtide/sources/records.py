"""Sharded stream records: reading them (as a table or a stream), validating them, and
selecting the records after each shard's committed checkpoint.

A record is ``shard_id, sequence_number, sub_sequence_number, partition_key, data, arrival_ts``
with ``data`` in base64. Its position is ``(sequence_number, sub_sequence_number)`` in numeric
order; see :mod:`logtide.functions.positions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide import session
from logtide.functions import positions as P

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("shard_id", T.StringType()),
        T.StructField("sequence_number", T.StringType()),
        T.StructField("sub_sequence_number", T.IntegerType()),
        T.StructField("partition_key", T.StringType()),
        T.StructField("data", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]
# Standard base64: alphabet characters, then at most two '=' of padding, length a multiple of 4.
BASE64_TEXT = r"^[A-Za-z0-9+/]*={0,2}\z"
TRIM_HORIZON = "TRIM_HORIZON"


def read_records(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Read records with the fixed record schema, as a table or as a stream.

    On a stream, ``max_files_per_trigger`` / ``max_bytes_per_trigger`` bound each trigger's
    intake; they change only the timing, never the union of rows read.
    """
    session.prepare(spark)
    if not streaming:
        return spark.read.schema(RECORD_SCHEMA).format(fmt).load(path).select(*RECORD_COLUMNS)
    reader = spark.readStream.schema(RECORD_SCHEMA).format(fmt)
    path, name = stream_location(spark, path)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    return reader.load(path).select(*RECORD_COLUMNS)


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream source watches a folder: for a single file, its folder and its name."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        return hadoop_path.getParent().toString(), hadoop_path.getName()
    return path, None


def record_error(seq_ok, b64_ok):
    return F.when(~seq_ok, F.lit("normalize: sequence number is not a decimal integer")).when(
        ~b64_ok, F.lit("normalize: data is not standard base64")
    )


def normalize_records(df: DataFrame, strict: bool = False) -> DataFrame:
    """Validate sequence numbers and base64 data; add ``pos_len``, ``pos_seq``, ``pos_sub``.

    ``data`` becomes the decoded bytes (NULL on a bad row). A row with an invalid sequence or
    base64 text gets a non-null ``error``; with ``strict=True`` the first such row fails the job.
    """
    seq_ok = P.valid_sequence(F.col("sequence_number"), F.col("sub_sequence_number"))
    text = F.col("data")
    b64_ok = F.coalesce(
        (F.length(text) % 4 == 0) & text.rlike(BASE64_TEXT), F.lit(False)
    )
    staged = df.withColumns(
        {"__seq_ok": seq_ok, "__b64_ok": b64_ok}
    )
    error = record_error(F.col("__seq_ok"), F.col("__b64_ok"))
    if strict:
        # In a filter, which no later step can prune away, as it could an unused column.
        staged = staged.where(F.when(
            error.isNotNull(),
            F.raise_error(F.concat(F.lit("invalid record at "), F.coalesce("shard_id", F.lit("NULL")), F.lit("/"),
                                   F.coalesce(F.col("sequence_number"), F.lit("NULL")), F.lit(": "), error)).cast("boolean"),
        ).otherwise(True))
    pos = P.position_columns(F.col("sequence_number"), F.col("sub_sequence_number"))
    out = staged.withColumns(
        {
            "data": F.when(F.col("__b64_ok"), F.try_to_binary(text, F.lit("base64"))),
            **pos,
            "error": error,
        }
    ).drop("__seq_ok", "__b64_ok")
    return out


def checkpoint_starts(checkpoints: DataFrame) -> DataFrame:
    """One start per shard: the checkpoint with the latest time (ties: the larger position).

    ``start`` is NULL when that checkpoint is TRIM_HORIZON (start from the oldest record). A
    sequence number without a sub-sequence number stands for its first record, sub 0.
    """
    ranked = checkpoints.select(
        "shard_id",
        "sequence_number",
        "sub_sequence_number",
        "checkpointed_at",
        P.position_struct(F.col("sequence_number"), F.coalesce("sub_sequence_number", F.lit(0))).alias("pos"),
    )
    latest = ranked.groupBy("shard_id").agg(
        F.max_by(
            F.struct("sequence_number", "sub_sequence_number", "pos"),
            F.struct("checkpointed_at", "pos"),
        ).alias("c")
    )
    return latest.select(
        "shard_id",
        F.col("c.sequence_number").alias("checkpoint_seq"),
        F.col("c.sub_sequence_number").alias("checkpoint_sub"),
        F.when(F.col("c.sequence_number") != TRIM_HORIZON, F.col("c.pos")).alias("start"),
    )


def after_checkpoint(records: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Records strictly after their shard's start, plus records whose position does not exist.

    The starts table has one row per shard, so it is broadcast: its size is bounded by the
    stream's shard count, never by the number of records.
    """
    starts = F.broadcast(checkpoint_starts(checkpoints).select("shard_id", "start"))
    pos = P.position_struct(F.col("sequence_number"), F.col("sub_sequence_number"))
    joined = records.join(starts, "shard_id", "left")
    keep = F.col("start").isNull() | pos.isNull() | (pos > F.col("start"))
    return joined.where(keep).select(*records.columns)
