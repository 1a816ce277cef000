"""JSON payload expressions built on Spark's variant type.

Payloads are stored as JSON text. Operators parse them once per row into a
``VARIANT`` and read fields by case-sensitive paths, so keys such as
``Organization`` and ``organization`` stay distinct. The session must allow
duplicate keys (see :mod:`usagelake.session`): a repeated key then keeps its
last value, as JavaScript and Python parsers do.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_LEADING_JSON_SPACE = r"^[ \t\r\n]*"


def parse(text: Column) -> Column:
    """The document as a variant, NULL when it does not parse.

    Spark's parser ignores text after the first complete value; use
    :func:`is_strict_document` where trailing text must be refused.
    """
    return F.try_parse_json(text)


def _framed(text: Column) -> tuple[Column, Column]:
    """The document as a variant, and whether nothing but white space follows its first value.

    ``try_parse_json`` ignores text after the first complete value. The text is
    therefore parsed as the first element of an array whose second one is the
    text's own hash: anything after the value breaks the array or moves the hash.
    """
    mark = F.xxhash64(text).cast("string")
    frame = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    alone = (F.try_variant_get(frame, "$[1]", "string") == mark) & F.try_variant_get(frame, "$[2]", "variant").isNull()
    return F.try_variant_get(frame, "$[0]", "variant"), F.coalesce(alone, F.lit(False))


def is_strict_document(text: Column) -> Column:
    """True when ``text`` is exactly one JSON value, white space around it allowed."""
    return _framed(text)[1]


def starts_object(text: Column) -> Column:
    """True when the first non-blank character is ``{`` (an object, if valid)."""
    return F.coalesce(text.rlike(_LEADING_JSON_SPACE + r"\{"), F.lit(False))


def starts_array(text: Column) -> Column:
    """True when the first non-blank character is ``[`` (an array, if valid)."""
    return F.coalesce(text.rlike(_LEADING_JSON_SPACE + r"\["), F.lit(False))


def strict_parse(text: Column) -> Column:
    """The document as a variant when it is exactly one JSON value, else NULL."""
    document, alone = _framed(text)
    return F.when(alone, document)


def object_payload(text: Column) -> Column:
    """The payload as a variant when it is exactly one JSON object, else NULL.

    A NULL payload behaves like ``{}`` under every accessor below: all paths
    are missing.
    """
    document, alone = _framed(text)
    return F.when(starts_object(text) & alone, document)


def value(v: Column, path: str) -> Column:
    """The variant value at ``path``; NULL when missing, a variant null when JSON null."""
    return F.try_variant_get(v, path, "variant")


def text(v: Column, path: str) -> Column:
    """Field text: strings as they are, numbers and booleans as JSON text,
    objects and arrays as compact JSON; NULL when missing or JSON null."""
    return F.try_variant_get(v, path, "string")


def exact_text(v: Column, document: Column, path: str) -> Column:
    """Like :func:`text`, but numbers keep the spelling that they have in ``document``, the text that ``v`` was parsed from.

    A variant holds a number's value only (``7`` for ``7.0``). Where the field is a
    number, the last one of this value behind the path's last key is taken from the
    text. ``path`` ends in a plain key: ``$.a.b``.
    """
    key = path.rsplit(".", 1)[1]
    numbers = F.regexp_extract_all(document, F.lit(rf'(?<!\\)"{re.escape(key)}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    value = F.try_variant_get(v, path, "double")
    spelled = F.try_element_at(F.filter(numbers, lambda n: n.try_cast("double") == value), F.lit(-1))
    return F.when(is_number(v, path), F.coalesce(spelled, text(v, path))).otherwise(text(v, path))


def string_value(v: Column, path: str) -> Column:
    """The field when it is a JSON string, else NULL."""
    return F.when(type_name(v, path) == "STRING", text(v, path))


def type_name(v: Column, path: str) -> Column:
    """Spark's name for the field's JSON type (``STRING``, ``BIGINT``, ``OBJECT<...>``, ``VOID``)."""
    return F.schema_of_variant(value(v, path))


def is_json_null(v: Column, path: str) -> Column:
    """True when the field is present and JSON null."""
    return F.coalesce(F.is_variant_null(value(v, path)), F.lit(False))


def is_number(v: Column, path: str) -> Column:
    """True when the field is a JSON number (integer, decimal or floating point)."""
    t = type_name(v, path)
    return t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def is_boolean(v: Column, path: str) -> Column:
    """True when the field is a JSON boolean."""
    return type_name(v, path) == "BOOLEAN"


def to_text(v: Column) -> Column:
    """Compact JSON text of a variant."""
    return F.to_json(v)


def json_literal(python_value) -> Column:
    """A variant holding a Python value (str, int, float, bool or None)."""
    import json

    return F.parse_json(F.lit(json.dumps(python_value)))
