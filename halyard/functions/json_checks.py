"""JSON shape and type checks as column expressions.

Spark's JSON readers stop after the first value, so ``{"a":1} {"b":2}``
parses as ``{"a":1}``. :func:`is_single_json_object` closes that gap without
leaving the JVM: it embeds the text once as the only element of an array and
once as the only member value of an object. Both wrappers parse only if
nothing but whitespace follows the first value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant types a JSON number can take when parsed, and a JSON string's type.
NUMBER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]
STRING_TYPE = "STRING"


def is_single_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object, whitespace around allowed."""
    as_element = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    as_member = F.json_object_keys(F.concat(F.lit('{"k":'), text, F.lit("}")))
    return F.coalesce(
        F.json_object_keys(text).isNotNull() & (as_element == 1) & (F.size(as_member) == 1),
        F.lit(False),
    )


def member_path(name: str) -> str:
    """Variant path to a top-level member, safe for names with spaces."""
    return '$["' + name.replace("\\", "\\\\").replace('"', '\\"') + '"]'


def member_type(parsed: Column, name: str) -> Column:
    """Variant type name of a member (``VOID`` for JSON null, SQL NULL when
    the member is missing)."""
    return F.schema_of_variant(F.variant_get(parsed, member_path(name), "variant"))


def is_json_type(type_name: Column, json_type: str) -> Column:
    """Whether a variant type name is allowed for a JSON Schema type."""
    if json_type == "string":
        return type_name == STRING_TYPE
    if json_type == "number":
        return type_name.isin(NUMBER_TYPES) | type_name.startswith("DECIMAL")
    raise ValueError(f"unsupported JSON Schema type: {json_type!r}")
