"""Compare every query that has an exact result with its reference SQL."""

import pytest

from ordermill.queries import (
    bronze,
    bronze_sql,
    csv_files,
    csv_files_sql,
    declarative,
    declarative_sql,
    gold,
    gold_sql,
    jobs,
    jobs_sql,
    ml,
    ml_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    serving,
    serving_sql,
    silver,
    silver_sql,
    streams,
    streams_sql,
)
from tests.compare import assert_matches_sql

EXPECTED_SQL = {
    jobs.orders_job_run: jobs_sql.TASK_STATUSES,
    jobs.orders_job_resume: jobs_sql.METRICS_AFTER_INGEST,
    jobs.ingest_orders: jobs_sql.INGESTED_ORDERS,
    jobs.catalog_publish: jobs_sql.PUBLISHED_TABLES,
    csv_files.bronze_cast: csv_files_sql.PARSED_ORDERS,
    csv_files.csv_rejected_lines: csv_files_sql.MALFORMED_LINES,
    csv_files.csv_schema_inference: csv_files_sql.INFERRED_COLUMN_TYPES,
    bronze.bronze_merge_upsert: bronze_sql.MERGED_ORDERS,
    bronze.bronze_merge_conflicts: bronze_sql.REPEATED_IDS,
    bronze.bronze_ignored_changes: bronze_sql.IGNORED_CHANGES,
    bronze.bronze_replay_deliveries: bronze_sql.DELIVERY_COUNTS,
    bronze.bronze_version_diff: bronze_sql.CHANGES_SINCE_FIRST_DELIVERY,
    silver.silver_dedup: silver_sql.PURCHASES,
    silver.silver_merge_insert_only: silver_sql.PURCHASES_AFTER_NEXT_RUN,
    silver.silver_duplicate_report: silver_sql.DUPLICATE_PURCHASES,
    silver.silver_stale_orders: silver_sql.STALE_PURCHASES,
    gold.gold_customer_metrics: gold_sql.CUSTOMER_METRICS,
    gold.gold_merge_upsert: gold_sql.METRICS_AFTER_NEXT_RUN,
    gold.transform_null_safe: gold_sql.METRICS_AFTER_NULL_SAFE_RUN,
    gold.gold_incremental_refresh: gold_sql.CHANGED_CUSTOMERS,
    gold.gold_month_end_backfill: gold_sql.MONTH_END_METRICS,
    quality.validate_gold: quality_sql.GATE_STAGES,
    quality.quality_report: quality_sql.CHECK_RESULTS,
    quality.quality_violating_rows: quality_sql.VIOLATING_ROWS,
    quality.quality_segment_distribution: quality_sql.BAND_DISTRIBUTION,
    declarative.declarative_customer_metrics: declarative_sql.COMPLETE_ORDER_METRICS,
    declarative.expect_warn_metrics: declarative_sql.EXPECTATION_COUNTS,
    declarative.expect_warn_rows: declarative_sql.FLAGGED_ORDERS,
    declarative.batch_vs_declarative: declarative_sql.JOB_MISMATCHES,
    serving.serve_top_customers: serving_sql.REQUESTED_PAGES,
    serving.serve_refused_requests: serving_sql.REJECTED_REQUESTS,
    serving.serve_segment_counts: serving_sql.REQUESTED_SEGMENT_SIZES,
    serving.serve_customer_profile: serving_sql.REQUESTED_PROFILES,
    serving.serve_revenue_by_city: serving_sql.CITY_REVENUE,
    serving.serve_ranking_export: serving_sql.SPEND_RANKING,
    serving.dashboard_top_customers: serving_sql.LEADERBOARD,
    serving.dashboard_recency_distribution: serving_sql.RECENCY_DISTRIBUTION,
    serving.dashboard_report: serving_sql.REPORT_TILES,
    reports.city_leaderboards: reports_sql.CITY_LEADERS,
    reports.city_scorecard: reports_sql.CITY_SCORECARD,
    reports.city_spelling_variants: reports_sql.SPELLING_VARIANTS,
    reports.customer_cohort_retention: reports_sql.COHORT_RETENTION,
    reports.monthly_city_revenue: reports_sql.MONTHLY_CITY_REVENUE,
    reports.customer_rollup: reports_sql.CUSTOMERS_ACROSS_CITIES,
    reports.band_migration: reports_sql.BAND_TRANSITIONS,
    reports.layer_reconciliation: reports_sql.LAYERS_BY_CITY,
    ml.ml_standardize: ml_sql.STANDARD_SCORES,
    ml.ml_score_customers: ml_sql.NEAREST_CENTROIDS,
    ml.ml_label_map: ml_sql.CLUSTER_PROFILES,
    ml.ml_segment_join: ml_sql.CUSTOMER_SEGMENTS,
    ml.ml_silhouette_squared: ml_sql.SQUARED_SILHOUETTES,
    ml.ml_band_vs_cluster: ml_sql.BAND_AGREEMENT,
    ml.ml_model_comparison: ml_sql.VERSION_COMPARISON,
    ml.ml_feature_drift: ml_sql.FEATURE_DRIFT,
    streams.stream_medallion: streams_sql.METRICS_AFTER_DELIVERIES,
    streams.stream_csv_ingest: streams_sql.FILE_LEDGER,
    streams.stream_bronze_upsert: streams_sql.CURRENT_ORDERS,
    streams.stream_silver_dedup: streams_sql.STREAMED_PURCHASES,
    streams.stream_declarative_metrics: streams_sql.COMPLETE_ORDER_METRICS,
    streams.stream_expectation_monitor: streams_sql.HOURLY_QUALITY,
    streams.stream_city_daily_revenue: streams_sql.CITY_DAILY_REVENUE,
    streams.stream_segment_scoring: streams_sql.RESCORED_CUSTOMERS,
    streams.stream_band_crossings: streams_sql.BAND_CROSSINGS,
    streams.stream_recency_changes: streams_sql.RECENCY_CHANGES,
}

# Together, these queries cover every join that uses a different strategy for large inputs.
JOIN_QUERIES = (
    jobs.orders_job_resume,
    bronze.bronze_merge_conflicts,
    bronze.bronze_version_diff,
    silver.silver_duplicate_report,
    silver.silver_stale_orders,
    gold.gold_incremental_refresh,
    serving.serve_top_customers,
    serving.serve_customer_profile,
    reports.city_leaderboards,
    streams.stream_band_crossings,
)

# Together, these queries cover every step that collects a metric from the data before continuing.
METRIC_QUERIES = (
    jobs.orders_job_run,
    bronze.bronze_replay_deliveries,
    bronze.bronze_version_diff,
    silver.silver_merge_insert_only,
    gold.gold_incremental_refresh,
    gold.gold_month_end_backfill,
    quality.quality_report,
    declarative.declarative_customer_metrics,
    declarative.expect_warn_metrics,
    serving.serve_top_customers,
    serving.dashboard_top_customers,
    serving.dashboard_recency_distribution,
    ml.ml_standardize,
    ml.ml_silhouette_squared,
    ml.ml_feature_drift,
    streams.stream_medallion,
    streams.stream_csv_ingest,
    streams.stream_expectation_monitor,
    streams.stream_segment_scoring,
)


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@parametrize_queries(EXPECTED_SQL)
def test_matches_sql_on_sample_data(spark, small_dir, query):
    assert_matches_sql(query(spark, small_dir), EXPECTED_SQL[query], small_dir)


@parametrize_queries(EXPECTED_SQL)
def test_matches_sql_on_edge_cases(spark, awkward_dir, query):
    assert_matches_sql(query(spark, awkward_dir), EXPECTED_SQL[query], awkward_dir)


@parametrize_queries(JOIN_QUERIES)
def test_matches_sql_without_broadcast_joins(
    spark, awkward_dir, without_broadcasts, query
):
    assert_matches_sql(query(spark, awkward_dir), EXPECTED_SQL[query], awkward_dir)


@parametrize_queries(METRIC_QUERIES)
def test_matches_sql_with_no_orders(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), EXPECTED_SQL[query], empty_dir)
