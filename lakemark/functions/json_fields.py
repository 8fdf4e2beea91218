"""Typed access to JSON records held as text.

A record is parsed once into a VARIANT (``try_parse_json``).  JSON numbers
keep their exact decimal value, so money survives to the cent.  The JSON type
of a field is read with ``schema_of_variant``:

* ``NULL`` (SQL NULL)  - the field is missing;
* ``VOID``             - the field holds JSON ``null``;
* ``BIGINT``           - a JSON integer that fits 64 bits;
* ``DECIMAL(p,s)``, ``DOUBLE`` - other JSON numbers;
* ``STRING``, ``BOOLEAN``, ``OBJECT<...>``, ``ARRAY<...>``.

The helpers below build SQL expression text, so the same checks work on a
top-level record and inside higher-order functions over array elements.
All of it runs inside the JVM; no Python runs per record.
"""

from __future__ import annotations

from dataclasses import dataclass

INTEGER = "integer"
NUMBER = "number"
STRING = "string"
OBJECT = "object"
ARRAY = "array"

_ARTICLE = {INTEGER: "an integer", NUMBER: "a number", STRING: "a string",
            OBJECT: "an object", ARRAY: "an array"}


@dataclass(frozen=True)
class Field:
    """A required JSON field: its name in reasons, its JSON path and kind."""

    name: str
    path: str
    kind: str


def json_type_sql(var_sql: str, path: str) -> str:
    """SQL for the JSON type name of ``path`` inside the variant ``var_sql``."""
    return f"schema_of_variant(variant_get({var_sql}, '{path}', 'variant'))"


def kind_test_sql(type_sql: str, kind: str) -> str:
    """SQL that is true when a type name (from :func:`json_type_sql`) matches ``kind``."""
    if kind == INTEGER:
        return f"({type_sql} = 'BIGINT')"
    if kind == NUMBER:
        return (f"({type_sql} = 'BIGINT' OR {type_sql} = 'DOUBLE' "
                f"OR startswith({type_sql}, 'DECIMAL'))")
    if kind == STRING:
        return f"({type_sql} = 'STRING')"
    if kind == OBJECT:
        return f"startswith({type_sql}, 'OBJECT')"
    if kind == ARRAY:
        return f"startswith({type_sql}, 'ARRAY')"
    raise ValueError(f"unknown JSON kind {kind!r}")


def field_failure_sql(var_sql: str, field: Field, label_sql: str | None = None) -> str:
    """SQL giving NULL when the field is valid, else a reason such as ``title: missing``.

    ``label_sql`` overrides the field label (used for array elements, whose
    label carries the element index).
    """
    t = json_type_sql(var_sql, field.path)
    label = label_sql if label_sql is not None else f"'{field.name}'"
    return (f"CASE WHEN {t} IS NULL THEN concat({label}, ': missing') "
            f"WHEN {t} = 'VOID' THEN concat({label}, ': null') "
            f"WHEN NOT {kind_test_sql(t, field.kind)} THEN concat({label}, ': not {_ARTICLE[field.kind]}') "
            f"END")


def first_failure_sql(var_sql: str, fields: list[Field]) -> str:
    """SQL for the reason of the first failing field, or NULL when all pass."""
    parts = [field_failure_sql(var_sql, f) for f in fields]
    return f"coalesce({', '.join(parts)})"


def record_failure_sql(var_sql: str, fields: list[Field]) -> str:
    """Like :func:`first_failure_sql`, but first requires a JSON object."""
    whole = json_type_sql(var_sql, "$")
    return (f"CASE WHEN {var_sql} IS NULL THEN 'record: not valid JSON' "
            f"WHEN NOT startswith({whole}, 'OBJECT') THEN 'record: not an object' "
            f"ELSE {first_failure_sql(var_sql, fields)} END")


def element_failures_sql(array_sql: str, array_name: str, fields: list[Field]) -> str:
    """SQL for the first failure among the elements of a variant array.

    Each element must be an object whose ``fields`` pass; the reason names the
    element, e.g. ``products[3].price: not a number`` (0-based index).
    """
    checks = []
    label = f"concat('{array_name}[', i, ']')"
    whole = json_type_sql("x", "$")
    checks.append(f"CASE WHEN NOT startswith({whole}, 'OBJECT') "
                  f"THEN concat({label}, ': not an object') END")
    for f in fields:
        checks.append(field_failure_sql("x", f, f"concat({label}, '.{f.name}')"))
    per_element = f"transform({array_sql}, (x, i) -> coalesce({', '.join(checks)}))"
    return f"try_element_at(filter({per_element}, r -> r IS NOT NULL), 1)"
