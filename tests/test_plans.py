"""Physical plans: filters and column pruning reach the Parquet scan, aggregates are partial
before the shuffle, and no Python evaluation appears where built-in functions suffice."""

import pytest

from millrace.plans import corpus, messages, people, survey, users


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_pushes_the_sex_filter_and_reads_two_columns(spark, sf01):
    plan = plan_of(people.men_over_30_by_age(spark, sf01))
    assert "PushedFilters: [IsNotNull(sex), EqualTo(sex,Male)]" in plan
    assert "ReadSchema: struct<sex:string,date_of_birth:string>" in plan
    assert "partial_count" in plan


def test_survey_totals_aggregate_partially_and_prune_columns(spark, sf01):
    plan = plan_of(survey.top_totals(spark, sf01))
    assert "partial_sum" in plan and "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<Year:int,Variable_code:string,Variable_name:string,Value:string>" in plan


@pytest.mark.parametrize(
    "job",
    [
        people.men_over_30_by_age,
        people.age_histogram,
        survey.totals_by_value,
        survey.value_quantiles_approx,
        corpus.top_words,
        corpus.word_heavy_hitters,
        messages.utf8_audit,
        messages.per_partition_stats,
        messages.distinct_keys_approx,
        messages.metrics_consume,
        users.update_latest,
        users.delete_ids,
        users.lookup_by_ids,
        users.api_users_to_csv,
    ],
)
def test_no_python_evaluation(spark, sf01, job):
    plan = plan_of(job(spark, sf01))
    assert "EvalPython" not in plan and "MapInPandas" not in plan and "PythonUDF" not in plan


def test_distinct_keys_use_mergeable_sketches(spark, sf01):
    plan = plan_of(messages.distinct_keys_approx(spark, sf01))
    assert "hll_sketch_agg" in plan and "ReadSchema: struct<key:binary,topic:string>" in plan
