"""Serving-layer queries for applications and the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.ml.features import select_feature_rows
from ordermill.plans.publish import (
    export_ranking,
    publish_report,
    report_rejected_requests,
)
from ordermill.plans.segment import publish_segments
from ordermill.queries.inputs import FIRST_RUN, Inputs
from ordermill.serving import dashboard, lookups, questions, requests
from ordermill.sources.scratch import stage_dataframe


def serve_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a spend ranking page per valid request and record rejected requests separately."""
    inputs = Inputs(spark, data_dir)
    report_rejected_requests(inputs.empty_warehouse(), inputs.requests(), FIRST_RUN)
    return requests.answer_top_customers(inputs.requests(), inputs.customers())


def serve_refused_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-customers requests that are refused for their limit or offset."""
    inputs = Inputs(spark, data_dir)
    return report_rejected_requests(
        inputs.empty_warehouse(), inputs.requests(), FIRST_RUN
    )


def serve_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster sizes for every customer-segments request."""
    inputs = Inputs(spark, data_dir)
    segments = inputs.model().label(inputs.features())
    return requests.answer_segment_counts(inputs.requests(), segments)


def serve_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a full profile or a not-found result for each customer request."""
    inputs = Inputs(spark, data_dir)
    segments = inputs.model().label(
        select_feature_rows(inputs.warehouse_with_gold().gold.read())
    )
    return requests.answer_profiles(inputs.requests(), segments)


def serve_revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per city for servable customers."""
    return lookups.revenue_by_city(Inputs(spark, data_dir).customers())


def serve_ranking_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full spend ranking with stable pagination, overall and per city."""
    inputs = Inputs(spark, data_dir)
    return export_ranking(inputs.empty_warehouse(), inputs.customers(), FIRST_RUN)


def dashboard_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spend."""
    return dashboard.build_leaderboard(Inputs(spark, data_dir).customers())


def dashboard_recency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by recency class: active, warm, inactive or unknown."""
    return dashboard.compute_recency_distribution(Inputs(spark, data_dir).customers())


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a run's dashboard report, building all four tiles from a consistent snapshot."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.with_models(inputs.warehouse_with_gold())
    publish_segments(warehouse, FIRST_RUN)
    return publish_report(warehouse, FIRST_RUN)


def answer_free_text_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer stakeholders' free-text questions using gold and the customer segments."""
    inputs = Inputs(spark, data_dir)
    gold = stage_dataframe(inputs.customers())
    segments = inputs.model().label(select_feature_rows(gold))
    return questions.answer_questions(inputs.questions(), gold, segments)
