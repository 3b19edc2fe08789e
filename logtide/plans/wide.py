"""Decoded logs as a wide table: one typed column for each common payload key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.plans.logs import _good_logs, once

LOG = ["line_id", "timestamp", "hostname", "programname", "container_env", "container_app", "container_task"]
REST = "other_fields"
# For each column type, the JSON types whose values it holds without loss; text holds all others.
ACCEPTS = {"bigint": "^BIGINT$", "double": "^(BIGINT|DECIMAL.*|DOUBLE)$", "boolean": "^BOOLEAN$", "string": "^(?!VOID$)"}


def payload_columns(logs: DataFrame, known: dict[str, str] | None = None, least_share: float = 0.001) -> dict[str, str]:
    """Type of the column of each payload key that at least ``least_share`` of the lines carry.

    Columns in ``known``, say those of an earlier run, stay as they are and new ones follow. The
    share bounds the number of columns, however many keys there are. A key that differs from
    another column only in case gets none.
    """
    lines = logs.count()
    keys = logs.select(F.explode("fields").alias("key", "value")).groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.schema_of_variant_agg("value").alias("type"))
    columns = dict(known or {})
    taken = {name.lower() for name in [*LOG, REST, "fields", "__placed", *columns]}
    for row in keys.where(F.col("n") >= least_share * lines).orderBy("key").collect():
        if row.key and row.key.lower() not in taken:
            taken.add(row.key.lower())
            number = "bigint" if row.type == "BIGINT" else "double" if row.type.startswith(("DECIMAL", "DOUBLE")) else None
            columns[row.key] = number or ("boolean" if row.type == "BOOLEAN" else "string")
    return columns


def widen(logs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Give each of ``columns`` its values; ``other_fields`` keeps every value that has no place there."""
    def value(key, kind):
        field = F.try_element_at("fields", F.lit(key))
        return F.when(F.schema_of_variant(field).rlike(ACCEPTS[kind]), F.try_variant_get(field, "$", kind))

    values = {key: value(key, kind) for key, kind in columns.items()}
    placed = F.array_compact(F.array(F.lit(None).cast("string"), *[F.when(v.isNotNull(), F.lit(k)) for k, v in values.items()]))
    return logs.select(*LOG, *[v.alias(k) for k, v in values.items()], placed.alias("__placed"), "fields").withColumn(
        REST, F.map_filter("fields", lambda key, _: ~F.array_contains("__placed", key))).drop("__placed", "fields")


def wide_log_table(spark: SparkSession, base: str) -> DataFrame:
    """Every decoded line once, with a typed column for each common payload key."""
    logs = _good_logs(spark, base).select(*LOG, "fields")
    return widen(once(logs), payload_columns(logs))
