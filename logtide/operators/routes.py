"""Route tables: the routing rules a log carries under its ``_kvmeta`` payload key.

Nothing is coerced: a missing or non-string value reads as ''. Routes that are not JSON objects
are dropped but keep their place in the numbering, so ``route_index`` always points into the
original array. Each typed table keeps the routes of its exact type that have their required
keys, and fills defaults for optional ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions import json as J

META_KEY = "_kvmeta"
METRICS, ANALYTICS, NOTIFICATIONS, ALERTS = "metrics", "analytics", "notifications", "alerts"
ROUTE_TYPES = [METRICS, ANALYTICS, NOTIFICATIONS, ALERTS]
DEFAULT_VALUE_FIELD = "value"
DEFAULT_STAT_TYPE = "counter"
DEFAULT_ICON = ":ghost:"
DEFAULT_USER = "logging-pipeline"


def _meta(fields: Column) -> Column:
    return F.try_element_at(fields, F.lit(META_KEY))


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def raw_routes(fields: Column) -> Column:
    """The original ``routes`` array as ``array<variant>``; empty when absent or malformed."""
    meta = _meta(fields)
    routes = F.when(_is_object(meta), J.as_array(J.member(meta, "routes")))
    return F.coalesce(routes, F.array().cast(J.VARIANT_ARRAY))


def route_meta_columns(fields: Column) -> dict[str, Column]:
    meta = _meta(fields)
    obj = _is_object(meta)

    def text(key: str) -> Column:
        return F.when(obj, J.string_or_empty(J.member(meta, key))).otherwise(F.lit(""))

    return {
        "team": text("team"),
        "kv_version": text("kv_version"),
        "kv_language": text("kv_language"),
        "routes": F.filter(raw_routes(fields), _is_object),
    }


def extract_route_meta(df: DataFrame, fields: str = "fields") -> DataFrame:
    """Add team, kv_version, kv_language and routes (object routes only, order kept)."""
    return df.withColumns(route_meta_columns(F.col(fields)))


def rule_names(df: DataFrame, fields: str = "fields", keep: list[str] | None = None) -> DataFrame:
    """One row per object route: route_index in the original array, route_type, rule, route.

    ``route`` carries the route object itself for the typed extractions downstream.
    """
    keep = [c for c in df.columns if c != fields] if keep is None else keep
    exploded = df.select(
        *keep, F.posexplode(raw_routes(F.col(fields))).alias("route_index", "route")
    ).where(_is_object(F.col("route")))
    return exploded.select(
        *keep,
        F.col("route_index").cast("int").alias("route_index"),
        J.string_or_empty(J.member(F.col("route"), "type")).alias("route_type"),
        J.string_or_empty(J.member(F.col("route"), "rule")).alias("rule"),
        F.col("route"),
    )


def _get(key: str) -> Column:
    return J.member(F.col("route"), key)


def _text(key: str) -> Column:
    return J.string_or_empty(_get(key))


def _non_empty(key: str) -> Column:
    return _text(key) != ""


def metric_routes(named: DataFrame) -> DataFrame:
    """Metrics routes with a series: series, dimensions, value_field (default 'value')."""
    return named.where((F.col("route_type") == METRICS) & _non_empty("series")).select(
        *[c for c in named.columns if c not in ("route", "route_type")],
        _text("series").alias("series"),
        J.string_array_or_empty(_get("dimensions")).alias("dimensions"),
        J.non_empty_string_or(_get("value_field"), DEFAULT_VALUE_FIELD).alias("value_field"),
    )


def analytics_routes(named: DataFrame) -> DataFrame:
    """Analytics routes with a series."""
    return named.where((F.col("route_type") == ANALYTICS) & _non_empty("series")).select(
        *[c for c in named.columns if c not in ("route", "route_type")],
        _text("series").alias("series"),
    )


def notification_routes(named: DataFrame) -> DataFrame:
    """Notification routes with channel and message; icon and user get defaults."""
    return named.where(
        (F.col("route_type") == NOTIFICATIONS) & _non_empty("channel") & _non_empty("message")
    ).select(
        *[c for c in named.columns if c not in ("route", "route_type")],
        _text("channel").alias("channel"),
        J.non_empty_string_or(_get("icon"), DEFAULT_ICON).alias("icon"),
        _text("message").alias("message"),
        J.non_empty_string_or(_get("user"), DEFAULT_USER).alias("user"),
    )


def alert_routes(named: DataFrame) -> DataFrame:
    """Alert routes with a series: dimensions, stat_type ('counter'), value_field ('value')."""
    return named.where((F.col("route_type") == ALERTS) & _non_empty("series")).select(
        *[c for c in named.columns if c not in ("route", "route_type")],
        _text("series").alias("series"),
        J.string_array_or_empty(_get("dimensions")).alias("dimensions"),
        J.non_empty_string_or(_get("stat_type"), DEFAULT_STAT_TYPE).alias("stat_type"),
        J.non_empty_string_or(_get("value_field"), DEFAULT_VALUE_FIELD).alias("value_field"),
    )


def typed_route_columns() -> dict[str, Column]:
    """The typed columns of an accepted route of any type; NULL where its type has no such column."""
    kind = F.col("route_type")
    series, note = kind.isin(METRICS, ANALYTICS, ALERTS), kind == NOTIFICATIONS
    measured = kind.isin(METRICS, ALERTS)
    return {
        "series": F.when(series, _text("series")),
        "dimensions": F.when(measured, J.string_array_or_empty(_get("dimensions"))),
        "value_field": F.when(measured, J.non_empty_string_or(_get("value_field"), DEFAULT_VALUE_FIELD)),
        "stat_type": F.when(kind == ALERTS, J.non_empty_string_or(_get("stat_type"), DEFAULT_STAT_TYPE)),
        "channel": F.when(note, _text("channel")),
        "icon": F.when(note, J.non_empty_string_or(_get("icon"), DEFAULT_ICON)),
        "message": F.when(note, _text("message")),
        "user": F.when(note, J.non_empty_string_or(_get("user"), DEFAULT_USER)),
    }


def invalid_reason() -> Column:
    """Why a route (column ``route``, any JSON) is in no typed table; NULL when it is accepted."""
    route = F.col("route")
    kind = J.string_or_empty(J.member(route, "type"))
    series_ok = J.string_or_empty(J.member(route, "series")) != ""
    note_ok = (J.string_or_empty(J.member(route, "channel")) != "") & (
        J.string_or_empty(J.member(route, "message")) != ""
    )
    return (
        F.when(~_is_object(route), F.lit("not_object"))
        .when(~kind.isin(*ROUTE_TYPES), F.lit("unknown_type"))
        .when(kind.isin(METRICS, ANALYTICS, ALERTS) & ~series_ok, F.lit("missing_series"))
        .when((kind == NOTIFICATIONS) & ~note_ok, F.lit("missing_channel_or_message"))
    )
