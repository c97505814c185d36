"""Column profiles against one query per column, and on values that are easily confused."""

import duckdb
import pytest

from millrace.operators.profile import profile_columns
from millrace.plans.profiles import LANDED_TABLES, tables_profile
from tests.compare import normalized


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_equals_one_query_per_column(spark, data_root, folder):
    expected = []
    for table in LANDED_TABLES:
        source = f"read_parquet('{data_root}/{folder}/{table}.parquet')"
        for column, kind, *_ in duckdb.sql(f"DESCRIBE FROM {source}").fetchall():
            blank = f"count(*) FILTER (trim(\"{column}\", ' ') = '')" if kind == "VARCHAR" else "0"
            rows, filled, blanks, different = duckdb.sql(f'SELECT count(*), count("{column}"), {blank}, count(DISTINCT "{column}") FROM {source}').fetchall()[0]
            repeats = duckdb.sql(f'SELECT 1 FROM {source} WHERE "{column}" IS NOT NULL GROUP BY "{column}" HAVING count(*) > 1 LIMIT 1').fetchall()
            expected.append((table, column, rows, rows - filled, blanks, different, rows == filled, not repeats))
    assert normalized(tables_profile(spark, f"{data_root}/{folder}").collect()) == normalized(expected)


def test_odd_values_and_tables_without_rows(spark):
    rows = spark.createDataFrame([("a", 0.0), ("A", -0.0), (" ", None), ("", 1.0), (None, 1.5), ("a ", float("nan"))], "`na``me.x` string, number double")
    found = {tuple(row)[:2]: tuple(row)[2:] for row in profile_columns({"odd": rows, "empty": rows.limit(0)}).collect()}
    assert found == {
        ("odd", "na`me.x"): (6, 1, 2, 5, False, True),
        ("odd", "number"): (6, 1, 0, 4, False, False),
        ("empty", "na`me.x"): (0, 0, 0, 0, True, True),
        ("empty", "number"): (0, 0, 0, 0, True, True),
    }
