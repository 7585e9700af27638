"""Column expressions over JSON text, built on Spark's VARIANT type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marque.functions.text import trim_ws

# A string no request body is expected to end with. Parsing ``[body,END]``
# and finding END as the second of exactly two elements proves the body is
# one complete JSON value with nothing after it: Spark's parser stops at the
# end of the first value and ignores any trailing text.
_END_MARK = '"\\u0000end-of-body\\u0000"'
_END_VALUE = "\u0000end-of-body\u0000"

BODY_CLASSES = ("empty", "malformed", "not_array", "array")


def strict_json(text: Column) -> Column:
    """VARIANT of ``text`` if it is exactly one strict JSON value, else null.

    Trailing commas, comments, single quotes, repeated object keys and text
    after the value all give null.
    """
    value = F.try_parse_json(text)
    wrapped = F.try_variant_get(
        F.try_parse_json(F.concat(F.lit("["), text, F.lit("," + _END_MARK + "]"))),
        "$",
        "array<variant>",
    )
    complete = (F.size(wrapped) == 2) & (
        F.try_variant_get(F.get(wrapped, 1), "$", "string") == F.lit(_END_VALUE)
    )
    return F.when(F.coalesce(complete, F.lit(False)), value)


def body_class(body: Column, value: Column | None = None) -> Column:
    """``empty``, ``malformed``, ``not_array`` or ``array`` for a request body.

    ``value`` may pass ``strict_json(body)`` when the caller has it already,
    so the body is parsed once.
    """
    value = strict_json(body) if value is None else value
    blank = body.isNull() | (trim_ws(body) == "")
    return (
        F.when(blank, F.lit("empty"))
        .when(value.isNull(), F.lit("malformed"))
        .when(F.is_variant_null(value), F.lit("empty"))
        .when(F.try_variant_get(value, "$", "array<variant>").isNotNull(), F.lit("array"))
        .otherwise(F.lit("not_array"))
    )


def array_elements(value: Column) -> Column:
    """The elements of a JSON array as ``array<variant>``, null otherwise."""
    return F.try_variant_get(value, "$", "array<variant>")


def number_text(value: Column, kind: Column) -> Column:
    """A VARIANT number in plain decimal digits, without exponent or needless zeros."""
    digits = F.format_string("%.340f", F.try_variant_get(value, "$", "double"))
    plain = F.rtrim(F.rtrim(digits, F.lit("0")), F.lit("."))
    return F.when(kind.isin("DOUBLE", "FLOAT"), F.when(plain == "-0", "0").otherwise(plain)).otherwise(F.to_json(value))


def scalar_text(value: Column, path: str, allow_bool: bool) -> Column:
    """Text of a string, number (or boolean) property; null for anything else.

    A string gives its value, a number its plain digits, a boolean its JSON text.
    Objects, arrays, JSON null and absent properties give null.
    """
    prop = F.try_variant_get(value, path, "variant")
    kind = F.schema_of_variant(prop)
    text = F.when(kind == "STRING", F.try_variant_get(prop, "$", "string")).when(
        kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL"), number_text(prop, kind)
    )
    return text.when(kind == "BOOLEAN", F.to_json(prop)) if allow_bool else text


def text_value(text: Column) -> Column:
    """A text as a VARIANT string."""
    return F.try_variant_get(F.parse_json(F.to_json(F.array(text))), "$[0]", "variant")


def with_property(value: Column, key: str, new: Column) -> Column:
    """The VARIANT object ``value`` with the property ``key`` set to the VARIANT ``new``."""
    members = F.try_variant_get(value, "$", "map<string,variant>")
    others = F.map_filter(members, lambda name, _: name != F.lit(key))
    return F.parse_json(F.to_json(F.map_concat(others, F.create_map(F.lit(key), new))))


def _plain_numbers(text: Column) -> Column:
    """JSON text with whole numbers written without ``.0``, strings untouched."""
    return F.regexp_replace(text, r'("(?:[^"\\]|\\.)*+")|(?<=[\[:,]|^)(-?\d+)\.0(?![\dE])', "$1$2")


def canonical_without(value: Column, drop_key: str) -> Column:
    """Canonical JSON text of an object without one top-level key.

    Object keys come out sorted and numbers in a normal form, so two texts
    of the same JSON value give the same result. Non-objects give their own
    canonical text.
    """
    as_map = F.try_variant_get(value, "$", "map<string,variant>")
    return _plain_numbers(
        F.coalesce(F.to_json(F.map_filter(as_map, lambda k, v: k != F.lit(drop_key))), F.to_json(value))
    )
