"""Reading stored tables as streams, with the schema fixed up front."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from logtide import session
from logtide.sources.records import stream_location


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """A Parquet table (a folder, or a single file) read as a stream with ``schema``."""
    session.prepare(spark)
    reader = spark.readStream.schema(schema).format(fmt)
    folder, name = stream_location(spark, path)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder)


def schema_of(spark: SparkSession, path: str) -> T.StructType:
    """The stored schema of a table (read from its footers, not inferred from rows)."""
    return spark.read.parquet(path).schema
