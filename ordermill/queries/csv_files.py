"""Queries that parse lines from CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import csv_orders
from ordermill.queries.inputs import FIRST_RUN, Inputs


def bronze_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid line into a typed order, mapping columns by its file's header."""
    return csv_orders.select_parsed_orders(
        csv_orders.parse_lines(Inputs(spark, data_dir).lines())
    )


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that fail casting; return them with their location and invalid columns."""
    inputs = Inputs(spark, data_dir)
    quarantine = inputs.empty_warehouse().quarantine
    validated_df = csv_orders.validate_lines(csv_orders.parse_lines(inputs.lines()))
    quarantine.append(csv_orders.select_rejected_lines(validated_df), FIRST_RUN)
    return quarantine.read().drop("reason")


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's column types, inferred from all values, and the expected bronze types."""
    return csv_orders.infer_column_types(Inputs(spark, data_dir).lines())
