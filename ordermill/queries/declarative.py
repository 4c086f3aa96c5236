"""Queries for the declarative job and its expectations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.quality import EXPECTATIONS, build_expectation_report
from ordermill.plans.declarative import (
    refresh_datasets,
    build_silver_dataset,
    write_validated_dataset,
)
from ordermill.queries.csv_files import bronze_cast
from ordermill.queries.inputs import FIRST_RUN, Inputs
from ordermill.reports.reconciliation import find_job_mismatches
from ordermill.sources.schemas import ORDER_COLUMNS
from ordermill.sources.scratch import stage_dataframe


def declarative_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last of the four datasets: metrics per customer and city for complete orders."""
    inputs = Inputs(spark, data_dir)
    return refresh_datasets(inputs.empty_warehouse(), inputs.landing(), FIRST_RUN)


def expect_warn_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pass and fail counts per expectation, before and after dropping incomplete rows."""
    return build_expectation_report(bronze_cast(spark, data_dir))


def expect_warn_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validated dataset. Orders without a positive amount are flagged, not dropped."""
    warehouse = Inputs(spark, data_dir).empty_warehouse()
    validated_df = write_validated_dataset(
        warehouse, build_silver_dataset(bronze_cast(spark, data_dir)), FIRST_RUN
    )
    return validated_df.withColumn("valid_amount", F.expr(EXPECTATIONS["valid_amount"]))


def batch_vs_declarative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose totals differ between the scheduled and declarative jobs."""
    return find_job_mismatches(
        stage_dataframe(bronze_cast(spark, data_dir).select(*ORDER_COLUMNS))
    )
