"""Data quality queries for the gold table."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.quality import band_distribution
from ordermill.plans.validate import (
    QualityGateError,
    report_quality,
    write_violations,
    validate,
)
from ordermill.queries.inputs import FIRST_RUN, Inputs


def validate_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four-stage quality gate on gold and return each stage's status and failure reason."""
    try:
        gate_result = validate(Inputs(spark, data_dir).warehouse_with_gold(), FIRST_RUN)
    except QualityGateError as error:
        gate_result = error.verdict
    return gate_result.stages(spark)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violation counts for all twenty checks, without stopping at the first failure."""
    return report_quality(Inputs(spark, data_dir).warehouse_with_gold(), FIRST_RUN)


def quality_violating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold rows that fail the quality gate, each with the check it violates."""
    return write_violations(Inputs(spark, data_dir).warehouse_with_gold(), FIRST_RUN)


def quality_segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of gold rows in each value band."""
    return band_distribution(Inputs(spark, data_dir).customers())
