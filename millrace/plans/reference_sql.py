"""Reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<name>.sql`` file is a DuckDB query over the input tables, registered as views under
their table names, that computes the same rows as the job with its default parameters.  The
test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources

# Job -> the reference query computing its rows.
REFERENCE_QUERIES = {
    "men_over_30_by_age": "men_over_30_by_age",
    "people_men_over_30": "people_men_over_30",
    "people_age_histogram": "people_age_histogram",
    "people_age_formula_mismatch": "people_age_formula_mismatch",
    "people_batch_etl": "people_with_age",
    "people_typed_csv_read": "people_typed_csv_read",
    "people_text_table_load": "people_text_table",
    "people_calculate_age_model": "people_calculate_age_model",
    "people_first_name_j": "people_first_name_j",
    "people_check_not_null": "people_check_not_null",
    "people_check_unique_user_id": "people_check_unique_user_id",
    "people_check_age_range": "people_check_age_range",
    "people_models_and_tests": "people_models_and_tests",
    "residents_formatted_lines": "residents_formatted_lines",
    "series_clean_load": "series_clean_load",
    "series_magnitude_range_partition": "series_magnitude_range_partition",
    "survey_totals_by_value": "survey_totals_by_value",
    "survey_top_totals": "survey_top_totals",
    "survey_totals_min_value": "survey_totals_min_value",
    "survey_table_replace_self": "survey_table_replace_self",
    "corpus_word_totals": "corpus_word_totals",
    "corpus_top_words": "corpus_top_words",
    "corpus_word_heavy_hitters_approx": "corpus_word_heavy_hitters",
    "topic_replay_dedup": "topic_replay_dedup",
    "messages_per_topic_partition_stats": "messages_per_topic_partition_stats",
    "messages_day_partition": "messages_day_partition",
    "user_insert_new": "user_insert_new",
    "user_update_latest": "user_update_latest",
    "user_delete_ids": "user_delete_ids",
    "user_lookup_by_ids": "user_lookup_by_ids",
    "user_changes_apply": "user_changes_apply",
    "user_list_export": "user_list_export",
    "api_users_to_csv": "api_users_to_csv",
    "messages_time_range_read": "messages_time_range_read",
    "series_csv_append_chunks": "series_csv_append_chunks",
    "people_csv_text_scan": "people_csv_text_scan",
    "people_topic_first_ten": "people_topic_first_ten",
    "people_topic_publish_ordered": "people_topic_publish_ordered",
    "survey_top_totals_rewrite": "survey_top_totals_rewrite",
    "kv_latest_table": "kv_latest_by_key",
    "events_with_accounts": "events_with_accounts",
    "user_api_sync": "user_api_sync",
    "user_history_build": "user_history",
    "orders_csv_autodetect_load": "orders_loaded",
    "corpus_keywords": "corpus_keywords",
    "events_daily_activity": "events_daily_activity",
    "events_point_in_time": "events_point_in_time",
    "series_seasonal_adjust": "series_seasonal_adjust",
}


def reference_sql(name: str) -> str:
    """The text of ``sql/<name>.sql``."""
    return (resources.files("millrace.plans") / "sql" / f"{name}.sql").read_text()


def reference_for(job: str) -> str:
    """The reference SQL of a job, by the job's registered name."""
    return reference_sql(REFERENCE_QUERIES[job])
