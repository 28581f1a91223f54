"""Validate JSON records against a declared record schema.

Each record is parsed once into a variant; every schema field is checked
for presence and JSON type. Fields with a default may be missing; unknown
fields are ignored. Valid records come back typed, the rest with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import avro_binary as A
from ledgerline.functions import json as J

_READ = {"string": J.string_at, "int": J.integer_at, "long": J.integer_at,
         "boolean": J.boolean_at, "float": J.number_at, "double": J.number_at}
_CAST = {"string": "string", "int": "int", "long": "bigint", "boolean": "boolean",
         "float": "float", "double": "double"}


def validate_json(records: DataFrame, column: str, schema: A.AvroRecord) -> DataFrame:
    """Adds the schema's fields (typed) and ``reject_reason`` (null if valid).

    Reasons: not a JSON object, a missing field without a default, or a
    value of the wrong type (an int field holding text, say).
    """
    doc = F.col("_doc")
    staged = records.withColumn("_doc", J.parse(F.col(column)))
    checks: list[Column] = [F.when(~J.is_object(doc), F.lit("not a JSON object"))]
    typed = []
    for f in schema.fields:
        path = f"$.{f.name}"
        present = J.kind(doc, path).isNotNull()
        is_null = J.kind(doc, path) == "VOID"
        value = _READ[f.base](doc, path)
        if f.default is A.NO_DEFAULT:
            checks.append(F.when(~present, F.lit(f"missing field {f.name}")))
        checks.append(F.when(present & ~is_null & value.isNull(),
                             F.lit(f"wrong type for {f.name}, expected {f.base}")))
        if not f.nullable:
            checks.append(F.when(is_null, F.lit(f"null for non-null field {f.name}")))
        default = None if f.default is A.NO_DEFAULT else f.default
        typed.append(F.when(present, value).otherwise(F.lit(default))
                     .cast(_CAST[f.base]).alias(f.name))
    reason = F.coalesce(*checks)
    return staged.select(*records.columns, *typed, reason.alias("reject_reason"))


def violations(doc: Column, members: dict, prefix: str = "") -> Column:
    """All places where a parsed JSON object departs from its declared members.

    ``members`` maps names to a JSON type (``string``, ``integer``, ``boolean``
    or ``number``), a list with the type of all its items, a tuple of types of
    which one must fit, or a dict for a nested object. All members are
    required; others are free. Gives an array of ``path`` and ``problem``
    (``missing`` or ``type``). A member that should be an object but isn't is
    reported itself, without its own members.
    """
    found = []
    for name, want in members.items():
        path = f"{prefix}{name}"
        node = F.try_variant_get(doc, f"$.{path}", "variant")
        problem = F.when(J.kind(node).isNull(), "missing").when(~_fits(node, want), "type")
        inner = violations(doc, want, path + ".") if isinstance(want, dict) else F.array().cast(_VIOLATIONS)
        found.append(F.when(problem.isNull(), inner).otherwise(
            F.array(F.struct(F.lit(path).alias("path"), problem.alias("problem")))))
    return F.concat(*found)


_VIOLATIONS = "array<struct<path:string,problem:string>>"
_KINDS = {"string": ["STRING"], "boolean": ["BOOLEAN"], "integer": list(J.INTEGER_TYPES)}


def _fits(node: Column, want) -> Column:
    if isinstance(want, dict):
        return J.is_object(node)
    if isinstance(want, tuple):
        fits = [_fits(node, w) for w in want]
        return F.array_contains(F.array(*fits), True)
    if isinstance(want, list):
        items = F.try_variant_get(node, "$", "array<variant>")
        return F.coalesce(F.forall(items, lambda item: _whole_fits(item, want[0])), F.lit(False))
    if want == "number":
        return J.number_at(node, "$").isNotNull()
    return F.coalesce(J.kind(node).isin(*_KINDS[want]), F.lit(False))


def _whole_fits(item: Column, want) -> Column:
    """Whether a list's item fits with all that is inside it."""
    fits = _fits(item, want)
    return fits & (F.size(violations(item, want)) == 0) if isinstance(want, dict) else fits
