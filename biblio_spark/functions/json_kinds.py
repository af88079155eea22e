"""Strict JSON validation and kind checks on Spark's VARIANT type.

A line is parsed once. Spark's JSON-to-variant parser stops after the first
complete value, so text after it would pass unnoticed. Each line is therefore
wrapped as ``[<line>,<h>]`` where ``h`` is the line's 64-bit hash: the wrapper
parses with ``h`` as its second element only when the line is exactly one JSON
value (a line that contained its own hash after a closing bracket is not a
practical concern). Blank lines, byte-order marks, single quotes and
truncated text fail the same parse.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from biblio_spark.schemas import Arr, Obj, Text, Unchecked

_PROBE = "struct<`__kind_probe`: boolean>"


def _path(base: str, key: str) -> str:
    return f"{base}['{key}']"


def is_object_at(v: Column, path: str = "$") -> Column:
    """True when the value at ``path`` is a JSON object (reads only its header)."""
    return F.try_variant_get(v, path, _PROBE).isNotNull()


def is_array_at(v: Column, path: str = "$") -> Column:
    return F.try_variant_get(v, path, "array<boolean>").isNotNull()


def _is_scalar_at(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string").isNotNull()


def present_at(v: Column, path: str = "$") -> Column:
    """True when the key exists and is not JSON null (explicit null counts as absent)."""
    return (
        F.when(is_object_at(v, path), F.lit(True))
        .when(is_array_at(v, path), F.lit(True))
        .otherwise(_is_scalar_at(v, path))
    )


def string_at(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else NULL."""
    scalar = F.try_variant_get(v, path, "variant")
    return F.when(
        ~is_object_at(v, path) & ~is_array_at(v, path) & (F.schema_of_variant(scalar) == F.lit("STRING")),
        F.try_variant_get(v, path, "string"),
    )


def array_size_at(v: Column, path: str) -> Column:
    """Size of the array at ``path``; NULL when absent, null or not an array."""
    return F.array_size(F.try_variant_get(v, path, "array<boolean>")).cast("bigint")


def may_have_null_elements(value: Column) -> Column:
    """False only when no array in the JSON text ``value`` has a null element."""
    return value.contains("null") & value.rlike(r"[\[,]\s*null")


# How the schema of a value starts where a rule is broken. Elements of different kinds have the schema VARIANT.
_BROKEN = {Text: "(?:OBJECT|ARRAY|VARIANT)", Obj: "(?!OBJECT<|VOID)", Arr: "(?!ARRAY<(?:OBJECT<|VOID>)|VOID)"}


def _rules_by_name(spec: Obj) -> set[tuple[str, type]]:
    found = set()
    for name, sub in spec.fields.items():
        found.add((name, type(sub)))
        found |= _rules_by_name(sub.element if isinstance(sub, Arr) else sub) if isinstance(sub, (Arr, Obj)) else set()
    return found


def _well_formed_schema(spec: Arr) -> str:
    """A pattern for schemas of arrays in which every field named like a declared one, at any depth, has its kind.

    Arrays of such a schema follow ``spec`` unless an element is null.
    """
    broken = "|".join(f"{re.escape(name)}`?: {_BROKEN[kind]}" for name, kind in sorted(_rules_by_name(spec.element), key=str) if kind in _BROKEN)
    return f"(?s)^(?!.*[<` ](?:{broken}))(?:VOID|ARRAY<(?:VOID>|OBJECT<))"


def _lists_by_path(spec: Obj, path: str) -> dict[str, str]:
    """The path of each declared array that is not itself inside an array, by its name."""
    found = {}
    for name, sub in spec.fields.items():
        if isinstance(sub, Arr):
            found[name] = _path(path, name)
        elif isinstance(sub, Obj):
            found |= _lists_by_path(sub, _path(path, name))
    return found


def surely_ok(v: Column, path: str, spec: Obj, null_elements: Column) -> Column:
    """True when the schema of the object at ``path`` alone shows that it follows ``spec``; False leaves a doubt.

    A name may be declared as an array in one place and as an object inside other
    arrays. Such a name must be an array in its own place and nowhere else.
    """
    rules = _rules_by_name(spec)
    twofold = sorted(name for name, kind in rules if kind is Arr and (name, Obj) in rules)
    broken = [f"{re.escape(name)}`?: {_BROKEN[kind]}" for name, kind in sorted(rules, key=str) if kind in _BROKEN and name not in twofold]
    broken += [f"{re.escape(name)}`?: (?!OBJECT<|VOID|ARRAY<(?:OBJECT<|VOID>))" for name in twofold]
    again = "".join(rf"(?!.*[<` ]{re.escape(name)}`?: ARRAY<.*[<` ]{re.escape(name)}`?: ARRAY<)" for name in twofold)
    schema = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    sure = ~null_elements & schema.rlike(f"(?s)^OBJECT<(?!.*[<` ](?:{'|'.join(broken)})){again}")
    lists = _lists_by_path(spec, path)
    for name in twofold:
        sure = is_array_at(v, lists[name]) & sure
    return F.coalesce(sure, F.lit(False))


def _object_fields_ok(v: Column, base: str, spec: Obj, null_elements: Column | None = None) -> Column:
    checks = [kind_ok(v, _path(base, key), sub, null_elements) for key, sub in spec.fields.items()]
    out = F.lit(True)
    for c in checks:
        out = out & c
    return out


def kind_ok(v: Column, path: str, spec, null_elements: Column | None = None) -> Column:
    """True when the value at ``path`` follows ``spec`` (absence is always fine).

    With ``null_elements`` (see ``may_have_null_elements``) the schema of an array
    is looked at first, and its elements one by one only if that leaves a doubt.
    """
    if isinstance(spec, Unchecked):
        return F.lit(True)
    if isinstance(spec, Text):
        return ~is_object_at(v, path) & ~is_array_at(v, path)
    if isinstance(spec, Obj):
        return (
            F.when(is_object_at(v, path), _object_fields_ok(v, path, spec, null_elements))
            .when(is_array_at(v, path), F.lit(False))
            .otherwise(~_is_scalar_at(v, path))
        )
    if isinstance(spec, Arr):
        elements = F.try_variant_get(v, path, "array<variant>")
        element_ok = F.forall(elements, lambda e: is_object_at(e) & _object_fields_ok(e, "$", spec.element))
        each_ok = (
            F.when(elements.isNotNull(), element_ok)
            .when(is_object_at(v, path), F.lit(False))
            .otherwise(~_is_scalar_at(v, path))
        )
        if null_elements is None:
            return each_ok
        schema = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
        return F.when(~null_elements & F.coalesce(schema.rlike(_well_formed_schema(spec)), F.lit(True)), F.lit(True)).otherwise(each_ok)
    raise TypeError(f"unknown kind rule {spec!r}")


def wrapped_parse(value: Column) -> Column:
    """Variant of ``[value, xxhash64(value)]``; NULL when that text is not JSON."""
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), F.xxhash64(value).cast("string"), F.lit("]")))


def exactly_one_json_value(wrapped: Column, value: Column) -> Column:
    """True when the line is exactly one JSON value (checked through the wrapper)."""
    return F.coalesce(F.try_variant_get(wrapped, "$[1]", "bigint") == F.xxhash64(value), F.lit(False))
