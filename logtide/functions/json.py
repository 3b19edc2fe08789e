"""Column helpers for reading untyped JSON values without coercion.

Log payloads are arbitrary JSON, so they stay as ``VARIANT`` values. Readers must not coerce:
a number is not a string and a string is not a number. These helpers test the JSON type first
and only then extract, so ``"5"`` and ``5`` stay distinct.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VARIANT_MAP = "map<string,variant>"
VARIANT_ARRAY = "array<variant>"


def strict_json(text: Column) -> Column:
    """Parse ``text`` as exactly one JSON value, or NULL.

    Spark's parser stops after the first complete value, so ``{"a":1} x {"b":2}`` would parse as
    ``{"a":1}``. Wrapping the text as ``[<text>,"<md5 of text>"]`` and requiring exactly two
    elements, the second being that digest, proves the whole text was consumed by one value.
    """
    digest = F.md5(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    items = wrapped.try_cast(VARIANT_ARRAY)
    ok = (F.size(items) == 2) & (F.try_variant_get(items[1], "$", "string") == digest)
    return F.when(ok, items[0])


def add_strict_json(df, text: str, out: str):
    """Add column ``out``: column ``text`` parsed by :func:`strict_json`, computed once per row.

    The digest and the parsed wrapper are staged as their own columns so the optimizer keeps
    one evaluation of each instead of repeating the parse wherever the result is used.
    """
    digest, items = f"__{out}_md5", f"__{out}_items"
    staged = df.withColumn(digest, F.md5(F.col(text)))
    staged = staged.withColumn(
        items,
        F.try_parse_json(
            F.concat(F.lit("["), F.col(text), F.lit(',"'), F.col(digest), F.lit('"]'))
        ).try_cast(VARIANT_ARRAY),
    )
    ok = (F.size(F.col(items)) == 2) & (
        F.try_variant_get(F.col(items)[1], "$", "string") == F.col(digest)
    )
    return staged.withColumn(out, F.when(ok, F.col(items)[0])).drop(digest, items)


def text_is_object(text: Column) -> Column:
    """For text that parsed as one JSON value: whether that value is an object.

    A cheap test on the text (first non-whitespace character) instead of computing the value's
    full schema.
    """
    return F.coalesce(text.rlike("^[ \\t\\n\\r]*\\{"), F.lit(False))


def json_kind(value: Column) -> Column:
    """The JSON type of a variant: string, number, boolean, null, object or array (NULL if absent)."""
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def is_string(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))


def is_number(value: Column) -> Column:
    schema = F.schema_of_variant(value)
    return F.coalesce(
        schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
        | schema.startswith("DECIMAL"),
        F.lit(False),
    )


def is_integer(value: Column) -> Column:
    """A JSON integer that fits 64 bits. Text such as ``1.0`` parses as a decimal and integers
    beyond 64 bits as wide decimals; neither counts."""
    schema = F.schema_of_variant(value)
    return F.coalesce(schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit(False))


def as_string(value: Column) -> Column:
    """The text of a JSON string; NULL for any other type or a missing value."""
    return F.when(is_string(value), F.variant_get(value, "$", "string"))


def string_or_empty(value: Column) -> Column:
    """The text of a JSON string; '' for a missing value or any other type."""
    return F.coalesce(as_string(value), F.lit(""))


def non_empty_string_or(value: Column, default: str) -> Column:
    text = as_string(value)
    return F.when(text.isNotNull() & (text != ""), text).otherwise(F.lit(default))


def as_double(value: Column) -> Column:
    """A JSON number as a double; NULL for strings, nulls, other types and missing values."""
    return F.when(is_number(value), F.try_variant_get(value, "$", "double"))


def member(obj: Column, key: str) -> Column:
    """Value of ``key`` in a JSON object variant, as a variant (NULL when absent)."""
    escaped = key.replace("\\", "\\\\").replace('"', '\\"')
    return F.try_variant_get(obj, f'$["{escaped}"]', "variant")


def as_object(value: Column) -> Column:
    """A JSON object as ``map<string,variant>``; NULL when the value is not an object."""
    return value.try_cast(VARIANT_MAP)


def as_array(value: Column) -> Column:
    """A JSON array as ``array<variant>``; NULL when the value is not an array."""
    return value.try_cast(VARIANT_ARRAY)


def string_array_or_empty(value: Column) -> Column:
    """An array of only strings as ``array<string>``; otherwise (or missing) an empty array."""
    items = as_array(value)
    all_strings = F.forall(items, lambda x: is_string(x))
    return F.when(
        items.isNotNull() & all_strings, F.transform(items, lambda x: F.variant_get(x, "$", "string"))
    ).otherwise(F.array().cast("array<string>"))


def compact_text(value: Column) -> Column:
    """A JSON value as text: a string as itself, anything else as compact JSON, NULL if missing."""
    return F.when(value.isNull(), F.lit(None).cast("string")).when(
        is_string(value), F.variant_get(value, "$", "string")
    ).otherwise(F.to_json(value))


def fence(value: Column) -> Column:
    """``value`` unchanged, behind an optimizer fence.

    Catalyst pushes filters below projections by copying the projected expression into the
    filter. For a column derived from a JSON parse that would repeat the parse per reference,
    so a filter on a decoded column could cost several parses per row. A nondeterministic no-op
    (the partition id is never negative) keeps such filters above the projection that computes
    ``value``, so the parse runs once.
    """
    return F.when(F.spark_partition_id() >= 0, value)


def fence_columns(df, names):
    """Put each named column of ``df`` behind :func:`fence` (see there for why)."""
    return df.withColumns({n: fence(F.col(n)) for n in names})
