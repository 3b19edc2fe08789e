"""Jobs over the routing metadata of decoded log lines, and the series they feed.

Routes are read from each decoded log's payload, exploded one row per route and aggregated per
series, channel or team. Lines shipped twice are dropped before decoding, so each
(line_id, route_index) counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions import json as J
from logtide.operators import routes as R
from logtide.plans.logs import _good_logs, decoded_lines, once

ROUTE_KEY = ("line_id", "route_index")


def _named_routes(spark: SparkSession, base: str, unique: bool = False, keep=("line_id",)) -> DataFrame:
    logs = decoded_lines(spark, base, unique=unique).where(F.col("error").isNull())
    return R.rule_names(logs, "fields", keep=list(keep))


def extract_route_meta(spark: SparkSession, base: str) -> DataFrame:
    """Team, version, language and object routes of each decoded line (copies kept)."""
    logs = decoded_lines(spark, base, unique=False).where(F.col("error").isNull())
    return R.extract_route_meta(logs.select("line_id", "fields")).select(
        "line_id", "team", "kv_version", "kv_language", "routes"
    )


def rule_names(spark: SparkSession, base: str) -> DataFrame:
    """Every object route's rule name and type, in original array order."""
    return _named_routes(spark, base).select("line_id", "route_index", "route_type", "rule")


def metric_routes(spark: SparkSession, base: str) -> DataFrame:
    """Metrics routes: series, dimensions, value field and rule."""
    return R.metric_routes(_named_routes(spark, base)).select(
        "line_id", "route_index", "rule", "series", "dimensions", "value_field"
    )


def analytics_routes(spark: SparkSession, base: str) -> DataFrame:
    """Analytics routes: series and rule."""
    return R.analytics_routes(_named_routes(spark, base)).select("line_id", "route_index", "rule", "series")


def notification_routes(spark: SparkSession, base: str) -> DataFrame:
    """Notification routes: channel, icon, message, user and rule, with defaults."""
    return R.notification_routes(_named_routes(spark, base)).select(
        "line_id", "route_index", "rule", "channel", "icon", "message", "user"
    )


def alert_routes(spark: SparkSession, base: str) -> DataFrame:
    """Alert routes: series, dimensions, stat type, value field and rule, with defaults."""
    return R.alert_routes(_named_routes(spark, base)).select(
        "line_id", "route_index", "rule", "series", "dimensions", "stat_type", "value_field"
    )


def _field_value(name_col: str = "value_field"):
    return J.as_double(F.try_element_at(F.col("fields"), F.col(name_col)))


def metric_values(named: DataFrame) -> DataFrame:
    """Metric routes with the numeric value they name (NULL when not a JSON number)."""
    return R.metric_routes(named).withColumn("value", _field_value())


def series_totals(logs: DataFrame) -> DataFrame:
    """Events, valued routes and value total per metric series of decoded logs."""
    named = R.rule_names(logs, "fields", keep=["line_id", "fields"])
    values = once(metric_values(named).select("line_id", "route_index", "series", "value"), ROUTE_KEY)
    return values.groupBy("series").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("value").alias("valued"),
        F.sum("value").alias("total"),
    )


def metric_series_totals(spark: SparkSession, base: str) -> DataFrame:
    """How many events and what total value each metric series received."""
    return series_totals(_good_logs(spark, base))


def metric_series_minute(spark: SparkSession, base: str) -> DataFrame:
    """Per series, dimension values and minute: routed events, valued events and total."""
    logs = _good_logs(spark, base)
    named = R.rule_names(logs, "fields", keep=["line_id", "fields", "timestamp"])
    values = metric_values(named)
    dim_values = F.transform(
        "dimensions", lambda name: J.compact_text(F.try_element_at(F.col("fields"), name))
    )
    rows = once(values.select("line_id", "route_index", "series", dim_values.alias("dim_values"),
                              F.date_trunc("minute", "timestamp").alias("minute"), "value"), ROUTE_KEY)
    return rows.groupBy("series", "dim_values", "minute").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("value").alias("valued"),
        F.sum("value").alias("total"),
    )


def alert_series_minute(spark: SparkSession, base: str) -> DataFrame:
    """Per alert series, stat type and minute: counter sum, or the last gauge reading."""
    logs = _good_logs(spark, base)
    named = R.rule_names(logs, "fields", keep=["line_id", "fields", "timestamp"])
    alerts = R.alert_routes(named).withColumn("value", _field_value()).where(F.col("value").isNotNull())
    alerts = once(alerts.select("line_id", "route_index", "series", "stat_type", "timestamp", "value"), ROUTE_KEY)
    latest = F.max_by(
        "value", F.struct(F.col("timestamp"), F.col("line_id"), F.col("route_index"))
    )
    return alerts.groupBy(
        "series", "stat_type", F.date_trunc("minute", "timestamp").alias("minute")
    ).agg(
        F.when(F.first("stat_type") == "gauge", latest).otherwise(F.sum("value")).alias("value"),
        F.count(F.lit(1)).alias("samples"),
    )


def analytics_series_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly events per analytics series with the number of distinct apps feeding it."""
    logs = _good_logs(spark, base)
    named = R.rule_names(logs, "fields", keep=["line_id", "timestamp", "container_app"])
    rows = once(R.analytics_routes(named).select("line_id", "route_index", "series", "timestamp", "container_app"),
                ROUTE_KEY)
    return rows.groupBy("series", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("container_app").alias("apps")
    )


def notification_digest(spark: SparkSession, base: str) -> DataFrame:
    """Hourly digest per notification channel: notifications, distinct messages and users."""
    logs = _good_logs(spark, base)
    named = R.rule_names(logs, "fields", keep=["line_id", "timestamp"])
    rows = once(R.notification_routes(named).select("line_id", "route_index", "channel", "timestamp", "message", "user"),
                ROUTE_KEY)
    return rows.groupBy("channel", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("notifications"),
        F.count_distinct("message").alias("messages"),
        F.count_distinct("user").alias("users"),
    )


def route_rules_by_team(spark: SparkSession, base: str) -> DataFrame:
    """Per team and rule: distinct lines naming it, routes, and the route types used."""
    logs = R.extract_route_meta(_good_logs(spark, base))
    named = once(R.rule_names(logs, "fields", keep=["line_id", "team"]).drop("route"), ROUTE_KEY)
    return named.groupBy("team", "rule").agg(
        F.count_distinct("line_id").alias("lines"),
        F.count(F.lit(1)).alias("routes"),
        F.array_sort(F.collect_set("route_type")).alias("types"),
    )


def invalid_routes_report(spark: SparkSession, base: str) -> DataFrame:
    """Routes no typed table accepts, per team and reason."""
    logs = R.extract_route_meta(_good_logs(spark, base))
    every = logs.select(
        "line_id", "team", F.posexplode(R.raw_routes(F.col("fields"))).alias("route_index", "route")
    )
    bad = every.withColumn("reason", R.invalid_reason()).where(F.col("reason").isNotNull())
    bad = once(bad.select("line_id", "route_index", "team", "reason"), ROUTE_KEY)
    return bad.groupBy("team", "reason").agg(
        F.count(F.lit(1)).alias("routes"), F.count_distinct("line_id").alias("lines")
    )


def events_metric_totals(lines: DataFrame, env: str = "production", year: int | None = None) -> DataFrame:
    """Series totals of syslog lines carrying metric routes: events and summed integer value.

    ``lines`` has a ``line`` column (and any others). Values are summed as exact integers.
    """
    from logtide.operators import decode as dec

    logs = dec.decode_logs(lines.select("line"), env, year, col="line").where(F.col("error").isNull())
    named = R.rule_names(logs, "fields", keep=["fields"])
    routed = R.metric_routes(named)
    value = F.try_element_at(F.col("fields"), F.col("value_field"))
    cents = F.when(J.is_integer(value), F.try_variant_get(value, "$", "bigint"))
    return routed.groupBy("series").agg(
        F.count(F.lit(1)).alias("events"), F.sum(cents).cast("bigint").alias("cents")
    )
