"""Account models, yearly survey changes, the people topic read back, and residents set aside."""

import datetime

from millrace.plans import account_models, people, residents, survey


def _table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))


def test_model_chain_reports_nulls_and_duplicates(spark, tmp_path):
    _table(spark, tmp_path, "app_users", [(1, "Ann", "a@x"), (2, "Bob", None)], "id long, name string, email string")
    edits = [("update", 1, "Anne", "a@x"), ("insert", None, "Cy", "c@x"), ("delete", 2, None, None)]
    _table(spark, tmp_path, "user_edits", edits, "action string, user_id long, name string, email string")
    found = {(row["model"], row["test"]): tuple(row)[1:2] + tuple(row)[4:] for row in account_models.model_chain(spark, str(tmp_path)).collect()}
    assert found == {
        ("accounts", "not_null"): ("table", 4, 1, False),
        ("accounts", "unique"): ("table", 4, 1, False),
        ("identified_accounts", "not_null"): ("view", 3, 0, True),
        ("identified_accounts", "unique"): ("view", 3, 1, False),
    }


def test_yearly_changes_skip_missing_years(spark, tmp_path):
    cells = [(2018, "10"), (2018, " 30 "), (2018, "C"), (2019, "50"), (2021, "60"), (2022, None), (2023, "0"), (2024, "5")]
    _table(spark, tmp_path, "survey_values", [("A", "H01", *cell) for cell in cells], "Industry_code string, Variable_code string, Year int, Value string")
    found = [tuple(row)[2:] for row in survey.year_on_year(spark, str(tmp_path)).orderBy("Year").collect()]
    assert found == [
        (2018, 40, 1, None, None), (2019, 50, 0, 40, 25.0), (2021, 60, 0, None, None),
        (2022, None, 1, 60, None), (2023, 0, 0, None, None), (2024, 5, 0, 0, None),
    ]


def test_people_messages_match_their_rows(spark, tmp_path):
    columns = ["user_id", "first_name", "last_name", "sex", "email", "phone", "date_of_birth", "job_title"]
    dates = {1: "1990-02-28", 2: None, 3: "", 4: "1990-02-30"}
    rows = [(index, "u", " Ann", "", None, "e", "p", date, 'a "b"\n') for index, date in dates.items()]
    _table(spark, tmp_path, "persons", [*rows, rows[0]], "index long, " + ", ".join(f"{column} string" for column in columns))
    found = {row["index"]: row for row in people.topic_consume_json(spark, str(tmp_path)).collect()}
    assert {index: row["matches"] for index, row in found.items()} == {1: True, 2: True, 3: False, 4: False}
    assert (found[1]["source_rows"], found[1]["message_rows"], found[1]["date_of_birth"]) == (2, 2, datetime.date(1990, 2, 28))


def test_residents_with_a_bad_age_are_set_aside(spark, tmp_path):
    rows = [("Ann", "20", "Oslo"), ("Bob", "34.0", "Rome"), ("Cy", None, "Lima"), ("Di", "9" * 30, None), ("Ed", "19", "Bonn")]
    _table(spark, tmp_path, "residents", rows, "name string, age string, city string")
    aside = str(tmp_path / "aside")
    kept = residents.min_age_export(spark, str(tmp_path), out_path=str(tmp_path / "kept"), quarantine_path=aside)
    assert sorted(row["name"] for row in kept.collect()) == ["Ann", "Di"]
    assert sorted(row["name"] for row in spark.read.option("header", True).csv(aside).collect()) == ["Bob", "Cy"]
