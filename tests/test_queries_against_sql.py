"""Compare each built-in query that has a SQL equivalent with its DuckDB result, row for row."""

import pytest
from tests.support import assert_matches_sql, query_name
from tillhouse.operators import duckdb_sql as operators_sql
from tillhouse.operators import queries as operators
from tillhouse.plans import duckdb_sql as plans_sql
from tillhouse.plans import queries as plans
from tillhouse.reports import duckdb_sql as reports_sql
from tillhouse.reports import queries as reports
from tillhouse.streaming import duckdb_sql as streaming_sql
from tillhouse.streaming import queries as streaming
from tillhouse.tables import duckdb_sql as tables_sql
from tillhouse.tables import queries as tables

QUERIES = [
    (plans.sales_job_first_run, plans_sql.ITEMS_AFTER_ONE_RUN),
    (plans.sales_job_next_run, plans_sql.ITEMS_AFTER_TWO_RUNS),
    (plans.sales_job_new_files_only, plans_sql.ITEMS_OF_FILES_READ_ONCE),
    (plans.sales_job_rerun, plans_sql.RERUN_COMMITS),
    (plans.sales_job_restart, plans_sql.TABLES_BEFORE_AND_AFTER_RESTART),
    (plans.sales_job_full_refresh, plans_sql.TABLES_BEFORE_AND_AFTER_REFRESH),
    (plans.sales_job_plain_exports, plans_sql.PLAIN_EXPORT_ROWS),
    (plans.erase_lapsed_customers, plans_sql.CUSTOMERS_AFTER_ERASURE),
    (plans.publish_catalog_tables, plans_sql.CLEANED_ITEMS),
    (plans.preview_transactions, plans_sql.NEWEST_ITEMS),
    (plans.adhoc_sql, plans_sql.REVENUE_BY_SCORE_AND_CATEGORY),
    (operators.clean_transactions, operators_sql.CLEANED_ITEMS),
    (operators.clean_customers, operators_sql.CLEANED_CUSTOMERS),
    (operators.clean_products, operators_sql.CLEANED_PRODUCTS),
    (operators.cleaning_losses, operators_sql.CLEANING_LOSSES),
    (operators.quarantine_items, operators_sql.FAULTY_ITEMS),
    (operators.dedupe_receipts, operators_sql.DISTINCT_RECEIPTS),
    (operators.delivery_lag, operators_sql.DELIVERY_LAGS),
    (operators.delivery_volume_check, operators_sql.DELIVERY_VOLUME_CHECKS),
    (operators.repairable_ids, operators_sql.MALFORMED_IDS),
    (operators.price_outliers, operators_sql.OVERPRICED_ITEMS),
    (operators.profile_columns, operators_sql.COLUMN_PROFILES),
    (operators.merge_key_profile, operators_sql.KEY_PROFILES),
    (operators.merge_skipped_items, operators_sql.SKIPPED_ITEMS),
    (operators.merge_ignored_changes, operators_sql.STALE_SCORES),
    (operators.loyalty_score_history, operators_sql.SCORE_HISTORY),
    (tables.merge_insert_only, tables_sql.ITEMS_MERGED_ON_TILL_TIME),
    (tables.merge_composite_key, tables_sql.ITEMS_MERGED_ON_CUSTOMER_AND_TIME),
    (tables.merge_rejected_items, tables_sql.ITEMS_WITH_A_NULL_KEY),
    (tables.merge_daily_backfill, tables_sql.ITEMS_MERGED_DAILY),
    (tables.merge_update_customers, tables_sql.CURRENT_SCORES),
    (tables.table_as_of, tables_sql.DAILY_REVENUE_BY_VERSION),
    (tables.table_changes, tables_sql.ITEMS_ADDED_AFTER_FIRST_VERSION),
    (tables.table_restore, tables_sql.TOTALS_BEFORE_AND_AFTER_RESTORE),
    (tables.table_difference, tables_sql.ITEMS_CHANGED_BY_A_REBUILD),
    (tables.table_vacuum, tables_sql.VERSIONS_AFTER_VACUUM),
    (tables.incremental_product_totals, tables_sql.STORED_PRODUCT_TOTALS),
    (tables.export_overwrite, tables_sql.PRODUCTS_IN_THREE_FORMATS),
    (tables.export_by_purchase_date, tables_sql.EXPORTED_DATES),
    (reports.enriched_items, reports_sql.ENRICHED_ITEMS),
    (reports.customer_product_counts, reports_sql.PURCHASE_COUNTS),
    (reports.category_revenue_rollup, reports_sql.REVENUE_ROLLUP),
    (reports.top_products_by_category, reports_sql.BEST_SELLERS),
    (reports.customer_summary, reports_sql.CUSTOMER_SUMMARIES),
    (reports.revenue_by_loyalty_at_purchase, reports_sql.REVENUE_BY_SCORE_AT_PURCHASE),
    (reports.weekly_cohort_retention, reports_sql.COHORT_RETENTION),
    (reports.product_pairs, reports_sql.PAIR_AFFINITIES),
    (reports.frequent_product_sets, reports_sql.FREQUENT_ITEMSETS),
    (reports.product_families, reports_sql.PRODUCT_FAMILIES),
    (streaming.stream_ingest_files, streaming_sql.ITEMS_OF_ALL_FILES),
    (streaming.stream_merge_receipts, streaming_sql.DEDUPLICATED_ITEMS),
    (streaming.stream_category_revenue, streaming_sql.REVENUE_BY_DATE_AND_CATEGORY),
]


@pytest.mark.parametrize(("query", "statement"), QUERIES, ids=query_name)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


def test_history_has_expected_counts_and_descending_commit_times(spark, data_dir):
    history = tables.table_history(spark, data_dir)
    assert_matches_sql(
        history.drop("committed_at"), tables_sql.COMMITS_WITHOUT_TIMES, data_dir
    )
    commit_times = [row.committed_at for row in history.collect()]
    assert commit_times == sorted(commit_times, reverse=True)


def test_weekly_runs_vacuum_superseded_versions_after_retention_period(spark, data_dir):
    table_states = plans.sales_job_weekly_upkeep(spark, data_dir)
    assert_matches_sql(
        table_states.drop("deleted_files"),
        plans_sql.WEEKLY_TABLES_WITHOUT_FILE_COUNTS,
        data_dir,
    )
    assert all(
        (row.deleted_files > 0) == (row.version == 4) for row in table_states.collect()
    )


def test_compaction_preserves_totals_and_writes_one_file(spark, data_dir):
    stats = tables.table_compaction(spark, data_dir)
    assert_matches_sql(
        stats.drop("file_count"),
        tables_sql.TOTALS_BEFORE_AND_AFTER_COMPACTION,
        data_dir,
    )
    file_counts = {row.version: row.file_count for row in stats.collect()}
    assert file_counts[2] >= file_counts[3] == 1


def test_only_valid_write_is_accepted_and_rejections_have_error_messages(
    spark, data_dir
):
    outcomes = tables.write_guards(spark, data_dir)
    assert_matches_sql(
        outcomes.drop("message"), tables_sql.WRITE_OUTCOMES_WITHOUT_MESSAGES, data_dir
    )
    assert all(row.accepted == (row.message is None) for row in outcomes.collect())
