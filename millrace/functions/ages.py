"""Birth dates and the two age formulas used by the people jobs.

* ``age_by_months``: floor of elapsed months over 12, where months follow Spark's
  ``months_between`` (whole months plus the day difference over 31, unless both days are
  equal or both are month ends).  A future birth gives a negative age.
* ``age_by_calendar``: completed calendar years, truncated toward zero, so a birth a few
  weeks in the future gives 0 and 2000-02-29 turns 25 only on 2025-03-01.

The two disagree around leap days and for future births; the jobs keep both on purpose.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The reporting date the people reports are pinned to unless a caller passes one.
DEFAULT_AS_OF = _dt.date(2025, 5, 8)

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def as_of_literal(as_of) -> Column:
    """A date literal for ``as_of`` (a ``date`` or ``yyyy-MM-dd`` text); ``None`` means today."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def parse_iso_date(text: Column) -> Column:
    """Text in exactly ``yyyy-MM-dd`` form read as a calendar date; anything else is NULL.

    Invalid calendar days (``1990-02-30``), other layouts (``12/05/1971``), padding and
    empty text all give NULL instead of failing the job.
    """
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def age_by_months(birth: Column, as_of) -> Column:
    """Age as ``floor(months_between(as_of, birth) / 12)``; NULL birth gives NULL."""
    return F.floor(F.months_between(as_of_literal(as_of), birth) / 12).cast("int")


def age_by_calendar(birth: Column, as_of) -> Column:
    """Signed completed calendar years from ``birth`` to ``as_of``, truncated toward zero."""
    return F.timestamp_diff("YEAR", birth, as_of_literal(as_of)).cast("int")
