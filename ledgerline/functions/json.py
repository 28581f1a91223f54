"""JSON columns, through Spark's variant type.

A text is parsed once; paths are then read with their JSON type checked, so
a number in a string field or a string in a number field does not pass as a
value of the wrong type.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


# Follows each text that is parsed.
_END = "end of the text"


def parse(value: Column) -> Column:
    """Variant of a text that is one JSON value; null for any other text.

    The parser stops after the first value it meets, so the text is parsed as
    the first item of a list: what follows the value must be the list's next
    item. Of a repeated member name the last value counts, which is a setting
    of the session and is made here.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    items = F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{_END}"]')))
    return F.when(F.try_variant_get(items, "$[1]", "string") == _END, F.try_variant_get(items, "$[0]", "variant"))


def kind(doc: Column, path: str | None = None) -> Column:
    """JSON type name of the document or of a path in it (null if absent)."""
    node = doc if path is None else F.try_variant_get(doc, path, "variant")
    return F.schema_of_variant(node)


def is_object(doc: Column) -> Column:
    return F.coalesce(kind(doc).startswith("OBJECT"), F.lit(False))


def string_at(doc: Column, path: str) -> Column:
    """The string at a path, or null when absent or not a JSON string."""
    return F.when(kind(doc, path) == "STRING",
                  F.try_variant_get(doc, path, "string"))


def integer_at(doc: Column, path: str) -> Column:
    """The JSON integer at a path as a long, or null otherwise; 1.0 and 1e0 are none."""
    return F.when(kind(doc, path).isin(*INTEGER_TYPES), F.try_variant_get(doc, path, "long"))


def number_at(doc: Column, path: str) -> Column:
    """Any JSON number at a path as a double, or null otherwise."""
    k = kind(doc, path)
    is_num = k.isin(*INTEGER_TYPES, "FLOAT", "DOUBLE") | k.startswith("DECIMAL")
    return F.when(is_num, F.try_variant_get(doc, path, "double"))


def boolean_at(doc: Column, path: str) -> Column:
    """The JSON boolean at a path, or null otherwise."""
    return F.when(kind(doc, path) == "BOOLEAN",
                  F.try_variant_get(doc, path, "boolean"))


def loose_long_at(doc: Column, path: str) -> Column:
    """A count that may be written as a number or a numeric string."""
    return F.try_variant_get(doc, path, "long")
