"""Three text-to-number policies, each stated exactly.

* ``strict_long``: trimmed text that is an optional sign and ASCII digits and fits in 64 bits,
  else NULL.  Spark's own ``try_cast`` would also accept some forms the jobs must reject.
* ``decimal_number``: a decimal with optional sign, fraction and exponent, or +/-Infinity,
  else NULL (NaN, thousands separators and placeholders count as missing).
* ``unicode_integer``: what a general-purpose integer parser accepts -- optional surrounding
  white space, a sign and any Unicode decimal digits -- mapped to a 64-bit integer.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE_EDGES = r"^\s+|\s+$"
_ASCII_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?Infinity$"


def trim_space(text: Column) -> Column:
    """Remove surrounding ASCII white space (space, tab, line breaks, form feed)."""
    return F.regexp_replace(text, _SPACE_EDGES, "")


def strict_long(text: Column) -> Column:
    """64-bit integer from trimmed ``[+-]digits`` text; anything else, or overflow, is NULL."""
    t = trim_space(text)
    return F.when(t.rlike(_ASCII_INTEGER), t.try_cast("bigint"))


def decimal_number(text: Column) -> Column:
    """Double from trimmed decimal/exponent text or +/-Infinity; anything else is NULL."""
    t = trim_space(text)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def is_unicode_integer(text: Column) -> Column:
    """True when text is white space, an optional sign and Unicode decimal digits; NULL is False."""
    return F.coalesce(text.rlike(_UNICODE_INTEGER), F.lit(False))


def _unicode_digit_tables() -> tuple[str, str]:
    """Every Unicode decimal digit and its ASCII value, generated from the Unicode database."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if ch in "0123456789":
            continue
        value = unicodedata.decimal(ch, None)
        if value is not None and unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(value))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _unicode_digit_tables()

# Digits are matched from the generated table rather than the regex engine's own digit class,
# whose Unicode version can be older than the one the table comes from.
_UNICODE_INTEGER = r"(?U)^\s*[+-]?[0-9" + _DIGITS_FROM + r"]+\s*$"


def unicode_integer(text: Column) -> Column:
    """The integer value of ``is_unicode_integer`` text (NULL when not an integer or too big)."""
    ascii_digits = F.translate(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""), _DIGITS_FROM, _DIGITS_TO)
    return F.when(is_unicode_integer(text), ascii_digits.try_cast("bigint"))


def unicode_integer_at_least(text: Column, least: int) -> Column:
    """Whether ``is_unicode_integer`` text is ``least`` or more, however many digits it has."""
    ascii_digits = F.translate(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""), _DIGITS_FROM, _DIGITS_TO)
    beyond = ascii_digits.try_cast("double") >= F.lit(float(least))
    return F.when(is_unicode_integer(text), F.coalesce(ascii_digits.try_cast("bigint") >= F.lit(least), beyond))
