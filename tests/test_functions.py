"""Column functions on small rows built here, including odd values."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from millrace.functions.ages import age_by_calendar, age_by_months, parse_iso_date
from millrace.functions.casts import decimal_number, is_unicode_integer, strict_long, unicode_integer
from millrace.functions.randomness import uniform_int, uniform_second
from millrace.functions.text import concat_text, is_json_object, is_valid_utf8_bytes, json_number, utf8_text


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


def test_parse_iso_date_is_strict(spark):
    values = ["2000-02-29", "1990-02-30", "1987-13-01", "unknown", "12/05/1971", "", None, " 2000-01-01", "2000-1-01"]
    got = [r[0] for r in one_column(spark, values).select(parse_iso_date(F.col("x"))).collect()]
    assert got == [dt.date(2000, 2, 29)] + [None] * 8


@pytest.mark.parametrize(
    "birth, as_of, months_age, calendar_age",
    [
        ("2000-02-29", "2025-02-28", 25, 24),
        ("2025-06-01", "2025-05-09", -1, 0),
        ("2000-02-29", "2025-03-01", 25, 25),
        ("1990-05-08", "2025-05-08", 35, 35),
        ("1990-05-09", "2025-05-08", 34, 34),
        ("2025-05-29", "2025-05-08", -1, 0),
    ],
)
def test_two_age_formulas(spark, birth, as_of, months_age, calendar_age):
    df = one_column(spark, [birth]).select(parse_iso_date(F.col("x")).alias("d"))
    row = df.select(age_by_months(F.col("d"), as_of), age_by_calendar(F.col("d"), as_of)).first()
    assert (row[0], row[1]) == (months_age, calendar_age)


def test_null_birth_gives_null_age(spark):
    df = one_column(spark, [None], "date")
    row = df.select(age_by_months(F.col("x"), "2025-05-08"), age_by_calendar(F.col("x"), "2025-05-08")).first()
    assert row[0] is None and row[1] is None


def test_strict_long(spark):
    values = ["12", " 12 ", "+7", "-0", "1.5", "1,200", "1e3", "0x1F", "", None, "C", "99999999999999999999", "\t5\n"]
    got = [r[0] for r in one_column(spark, values).select(strict_long(F.col("x"))).collect()]
    assert got == [12, 12, 7, 0, None, None, None, None, None, None, None, None, 5]


def test_decimal_number(spark):
    values = ["1e3", "NaN", "n/a", "Infinity", "-Infinity", " 12.5 ", "1,234.5", "..", "", None, ".5", "5.", "1d"]
    got = [r[0] for r in one_column(spark, values).select(decimal_number(F.col("x"))).collect()]
    assert got[:3] == [1000.0, None, None]
    assert math.isinf(got[3]) and got[3] > 0 and math.isinf(got[4]) and got[4] < 0
    assert got[5:] == [12.5, None, None, None, None, 0.5, 5.0, None]


def test_unicode_integer(spark):
    values = ["34", "٣٤", " 23", "24 ", "-4", "4.0", "1e2", "abc", "", None, "+7"]
    df = one_column(spark, values).select(is_unicode_integer(F.col("x")), unicode_integer(F.col("x")))
    rows = [tuple(r) for r in df.collect()]
    assert rows == [
        (True, 34), (True, 34), (True, 23), (True, 24), (True, -4),
        (False, None), (False, None), (False, None), (False, None), (False, None), (True, 7),
    ]


def test_concat_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("a", "b"), ("a", None)], "x string, y string")
    assert [r[0] for r in df.select(concat_text(F.col("x"), F.col("y"))).collect()] == ["ab", None]


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_seeded_values_do_not_depend_on_partitioning(spark, parts):
    base = spark.range(1, 2001).repartition(parts)
    drawn = base.select("id", uniform_int(7, F.col("id"), 1, 100).alias("r"))
    reference = {r["id"]: r["r"] for r in spark.range(1, 2001).select("id", uniform_int(7, F.col("id"), 1, 100).alias("r")).collect()}
    got = {r["id"]: r["r"] for r in drawn.collect()}
    assert got == reference
    assert min(got.values()) == 1 and max(got.values()) == 100


def test_uniform_second_range(spark):
    start, end = dt.datetime(2023, 1, 1), dt.datetime(2025, 1, 1)
    rows = spark.range(5000).select(uniform_second(3, F.col("id"), start, end).alias("t")).collect()
    times = [r["t"] for r in rows]
    assert all(start <= t <= end and t.microsecond == 0 for t in times)
    assert len(set(times)) > 4900


# Byte strings made up for the test, valid and malformed UTF-8.
UTF8_CASES = [b"", b"plain", "café".encode(), b"\xc0\xaf", b"\xed\xa0\x80", b"\x80", b"\xf4\x90\x80\x80", b"A\xe2\x82", b"\xff\xfe"]


def test_utf8_validity_matches_a_strict_decoder(spark):
    df = spark.createDataFrame([(b,) for b in UTF8_CASES], "v binary")
    got = [r[0] for r in df.select(is_valid_utf8_bytes(F.col("v"))).collect()]
    expected = []
    for b in UTF8_CASES:
        try:
            b.decode("utf-8")
            expected.append(True)
        except UnicodeDecodeError:
            expected.append(False)
    assert got == expected


def test_utf8_text_replaces_like_a_lenient_decoder(spark):
    df = spark.createDataFrame([(b,) for b in UTF8_CASES] + [(None,)], "v binary")
    got = [r[0] for r in df.select(utf8_text(F.col("v"))).collect()]
    assert got == [b.decode("utf-8", "replace") for b in UTF8_CASES] + [None]


def test_json_object_and_number(spark):
    texts = ['{"cpu_percent": 12.5, "memory_percent": 40}', '{"cpu_percent": "high"}', "Message 7", "42", "null", "{}", '{"a":1', '{"cpu_percent": "NaN"}', None]
    df = one_column(spark, texts)
    rows = df.select(is_json_object(F.col("x")), json_number(F.try_parse_json(F.col("x")), "$.cpu_percent")).collect()
    assert [r[0] for r in rows] == [True, True, False, False, False, True, False, True, False]
    assert [r[1] for r in rows] == [12.5, None, None, None, None, None, None, None, None]


def _spec_long(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    z &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)
