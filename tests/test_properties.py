"""Property tests: column functions agree with plain-Python statements of the same rules on
generated inputs (each generated batch is evaluated in one Spark job)."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.functions.ages import age_by_calendar, age_by_months, parse_iso_date
from millrace.functions.casts import decimal_number, strict_long, unicode_integer

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

numberish = st.one_of(
    st.integers(min_value=-(2**70), max_value=2**70).map(str),
    st.from_regex(r"\A[ \t]{0,2}[+-]?[0-9]{0,4}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,3})?[ \t]{0,2}\Z"),
    st.sampled_from(["C", "S", "", "1,200", "0x1F", "NaN", "Infinity", "-Infinity", "n/a", "..", " 7 ", "+7", "-0"]),
    st.text(max_size=6),
)


def strip_ascii_space(s):
    return re.sub(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$", "", s)


def python_strict_long(s):
    t = strip_ascii_space(s)
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


def python_decimal(s):
    t = strip_ascii_space(s)
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t) or re.fullmatch(r"[+-]?Infinity", t):
        return float(t)
    return None


def evaluate(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x string")
    return [r[1] for r in sorted(df.select("i", fn(F.col("x"))).collect())]


@SETTINGS
@given(st.lists(numberish, min_size=20, max_size=60))
def test_strict_long_matches_python(spark, values):
    assert evaluate(spark, values, strict_long) == [python_strict_long(v) for v in values]


@SETTINGS
@given(st.lists(numberish, min_size=20, max_size=60))
def test_decimal_number_matches_python(spark, values):
    assert evaluate(spark, values, decimal_number) == [python_decimal(v) for v in values]


digits = st.characters(whitelist_categories=["Nd"])
unicode_ints = st.builds(
    lambda pad1, sign, ds, pad2: pad1 + sign + ds + pad2,
    st.sampled_from(["", " ", "\t", "　"]),
    st.sampled_from(["", "+", "-"]),
    st.text(alphabet=digits, min_size=1, max_size=6),
    st.sampled_from(["", " ", " "]),
)


@SETTINGS
@given(st.lists(st.one_of(unicode_ints, numberish), min_size=20, max_size=60))
def test_unicode_integer_matches_python_int(spark, values):
    def reference(s):
        t = s.strip()
        body = t[1:] if t[:1] in "+-" else t
        if not body or not all(c.isdecimal() for c in body) or t != re.sub(r"(?u)^\s+|\s+$", "", s):
            return None
        v = int(t)
        return v if -(2**63) <= v < 2**63 else None

    assert evaluate(spark, values, unicode_integer) == [reference(v) for v in values]


dates = st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2030, 12, 31))


def months_reference(birth, as_of):
    def last(d):
        return (d + dt.timedelta(days=1)).month != d.month

    months = (as_of.year - birth.year) * 12 + (as_of.month - birth.month)
    if not (birth.day == as_of.day or (last(birth) and last(as_of))):
        months += (as_of.day - birth.day) / 31
    return int(months // 12)


def calendar_reference(birth, as_of):
    if birth <= as_of:
        return as_of.year - birth.year - ((as_of.month, as_of.day) < (birth.month, birth.day))
    return -(birth.year - as_of.year - ((birth.month, birth.day) < (as_of.month, as_of.day)))


@SETTINGS
@given(st.lists(st.tuples(dates, dates), min_size=20, max_size=60))
def test_age_formulas_match_python(spark, pairs):
    df = spark.createDataFrame([(i, b, a) for i, (b, a) in enumerate(pairs)], "i int, b date, a date")
    rows = sorted(df.select("i", "b", "a").collect())
    for as_of in {a for _, a in pairs[:3]}:
        got = sorted(df.select("i", age_by_months(F.col("b"), as_of).alias("m"), age_by_calendar(F.col("b"), as_of).alias("c")).collect())
        for r, g in zip(rows, got):
            assert (g["m"], g["c"]) == (months_reference(r["b"], as_of), calendar_reference(r["b"], as_of)), (r["b"], as_of)


@SETTINGS
@given(st.lists(st.one_of(dates.map(lambda d: d.isoformat()), st.text(max_size=12), st.from_regex(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\Z")), min_size=20, max_size=60))
def test_iso_dates_match_python(spark, values):
    def reference(s):
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
            return None
        try:
            d = dt.date.fromisoformat(s)
        except ValueError:
            return None
        return d if d.year >= 1 else None

    assert evaluate(spark, values, parse_iso_date) == [reference(v) for v in values]
