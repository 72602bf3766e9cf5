"""Typed access to JSON records held as Spark VARIANT values.

A VARIANT keeps the JSON type of every field, so "absent", "null", "wrong type"
and "present" stay distinguishable without re-parsing text, and every check
runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def node(record: Column, path: str) -> Column:
    """The value at ``path`` as a VARIANT; SQL null when the key is absent."""
    return F.try_variant_get(record, path, "variant")


def json_type(record: Column, path: str) -> Column:
    """Spark's name of the JSON type at ``path`` (STRING, BIGINT, OBJECT<...>, VOID...)."""
    return F.schema_of_variant(node(record, path))


def has_key(record: Column, path: str) -> Column:
    """True when the key exists, even with an explicit JSON null."""
    return node(record, path).isNotNull()


def is_integer(record: Column, path: str) -> Column:
    return F.coalesce(json_type(record, path).isin(_INTEGER_TYPES), F.lit(False))


def is_string(record: Column, path: str) -> Column:
    return F.coalesce(json_type(record, path) == F.lit("STRING"), F.lit(False))


def is_object(record: Column) -> Column:
    return F.coalesce(F.schema_of_variant(record).startswith("OBJECT"), F.lit(False))


def text(record: Column, path: str) -> Column:
    """A string field; null when absent, null or not a JSON string."""
    return F.when(is_string(record, path), F.try_variant_get(record, path, "string"))


def integer(record: Column, path: str) -> Column:
    """An integer field; null when absent, null or not a JSON integer."""
    return F.when(is_integer(record, path), F.try_variant_get(record, path, "bigint"))


def boolean(record: Column, path: str) -> Column:
    return F.when(
        F.coalesce(json_type(record, path) == F.lit("BOOLEAN"), F.lit(False)),
        F.try_variant_get(record, path, "boolean"),
    )


def string_list(record: Column, path: str, field: str) -> Column:
    """``field`` of each element of the array at ``path``, in order.

    A null or non-string ``field`` stays a null element; an absent or null array
    gives an empty list.
    """
    items = F.try_variant_get(record, path, "array<variant>")
    names = F.transform(items, lambda x: text(x, f"$.{field}"))
    return F.coalesce(names, F.array().cast("array<string>"))
