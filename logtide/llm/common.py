"""Session settings and small table helpers shared by the text operators."""

from __future__ import annotations

import logtide.llm
from logtide import session
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Whole documents travel to Python in batches of at most so many rows and bytes, so that a task
# holds a few megabytes of text however long single documents are.
_BATCHES = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the package's session settings and bound the batches sent to Python."""
    session.prepare(spark)
    for key, value in _BATCHES.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    session.ship_by_value(logtide.llm)
    return spark


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One stored table of the folder ``base``."""
    return prepare(spark).read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Lost executors then never recompute what led to it, and the planner knows its true size,
    which decides whether a later join broadcasts it.
    """
    path = session.work_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fields(df: DataFrame) -> str:
    """The columns of ``df`` as a schema string."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def with_columns(df: DataFrame, made: str, make) -> DataFrame:
    """Add the columns of the schema string ``made``, computed by ``make`` from each Arrow batch.

    ``make(batch)`` returns one Arrow array per new column. Columns of these names are replaced.
    """
    names = [part.strip().split()[0] for part in made.split(",")]
    kept = df.drop(*[n for n in names if n in df.columns])
    source = df.select(*[F.col(f"`{c}`") for c in df.columns])
    positions = [df.columns.index(c) for c in kept.columns]

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            columns = [batch.column(i) for i in positions] + list(make(batch))
            yield pa.RecordBatch.from_arrays(columns, names=[batch.schema.names[i] for i in positions] + names)

    return source.mapInArrow(run, f"{fields(kept)}, {made}" if kept.columns else made)
