"""Text, bytes and JSON helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(value: Column) -> Column:
    """Bytes decoded as UTF-8 with every invalid sequence replaced by U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(value.cast("string"))


def is_valid_utf8_bytes(value: Column) -> Column:
    """True when the bytes are well-formed UTF-8 (overlong forms and surrogates are not)."""
    return F.is_valid_utf8(value.cast("string"))


def json_value(text: Column) -> Column:
    """The JSON value that the whole text holds, as a variant; NULL for anything else.

    The parser stops after the first value, so the text is parsed once as an array's only item and
    once as an object's only field: whatever follows the value breaks one of the two.
    """
    item = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(item.isNotNull(), F.try_variant_get(field, "$.v", "variant"))


def is_json_object(text: Column) -> Column:
    """True when the whole text is a JSON object; NULL, junk, arrays and scalars give False."""
    return F.coalesce(F.schema_of_variant(json_value(text)).startswith("OBJECT"), F.lit(False))


_NUMBER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def json_kind(variant: Column, path: str) -> Column:
    """The JSON type at ``path`` of a parsed variant (``BIGINT``, ``STRING``, ``OBJECT<...>``...)."""
    return F.schema_of_variant(F.try_variant_get(variant, path, "variant"))


def json_number(variant: Column, path: str) -> Column:
    """The JSON number at ``path`` of a parsed variant as a double; strings and others are NULL."""
    kind = json_kind(variant, path)
    is_number = kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(variant, path, "double"))


def json_text(variant: Column, path: str) -> Column:
    """The JSON string at ``path`` of a parsed variant; numbers and others are NULL."""
    return F.when(json_kind(variant, path) == "STRING", F.try_variant_get(variant, path, "string"))


def json_integer(variant: Column, path: str) -> Column:
    """The JSON integer at ``path`` as a 64-bit integer; strings, fractions and others are NULL."""
    kind = json_kind(variant, path)
    return F.when(kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.try_variant_get(variant, path, "bigint"))


def concat_text(*cols: Column) -> Column:
    """Text of each column joined with no separator; NULL when any part is NULL."""
    return F.concat(*[c.cast("string") for c in cols])
