"""Streaming jobs that process all available input and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.queries.inputs import AS_OF, Inputs
from ordermill.streaming import (
    csv_files,
    customers,
    figures,
    medallion,
    orders,
    recency,
)


def stream_medallion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream incoming orders through bronze and silver, and return the resulting gold table."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse_with_bronze()
    medallion.stream_layers(inputs.incoming_stream(), warehouse, AS_OF)
    return warehouse.gold.read()


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all CSV files from the landing directory and return the per-file ingestion log."""
    inputs = Inputs(spark, data_dir)
    return csv_files.stream_files(inputs.empty_warehouse(), inputs.landing())


def stream_bronze_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed orders and return each order's current version and update count."""
    inputs = Inputs(spark, data_dir)
    return orders.stream_current_orders(
        inputs.incoming_stream(), inputs.empty_warehouse()
    )


def stream_silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed orders to one row per purchase."""
    inputs = Inputs(spark, data_dir)
    return orders.stream_purchases(inputs.incoming_stream(), inputs.empty_warehouse())


def stream_declarative_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per customer and city from streamed orders, excluding incomplete rows."""
    inputs = Inputs(spark, data_dir)
    return figures.stream_customer_metrics(
        inputs.incoming_stream(), inputs.empty_warehouse()
    )


def stream_expectation_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, dropped rows and failed expectations per arrival hour."""
    inputs = Inputs(spark, data_dir)
    return figures.stream_hourly_quality(
        inputs.incoming_stream(), inputs.empty_warehouse()
    )


def stream_city_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deduplicated revenue per order date and city, with late-arrival subtotals."""
    inputs = Inputs(spark, data_dir)
    return figures.stream_daily_revenue(
        inputs.incoming_stream(), inputs.empty_warehouse()
    )


def stream_segment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features and cluster assignments for customers with a new streamed purchase."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse_with_bronze()
    return customers.stream_scores(
        inputs.incoming_stream(), warehouse, inputs.model(), AS_OF
    )


def stream_band_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed purchases and refunds that changed a customer's value band."""
    inputs = Inputs(spark, data_dir)
    return customers.stream_crossings(
        inputs.incoming_stream(), inputs.warehouse_with_bronze()
    )


def stream_recency_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily recency class transitions caused by a streamed purchase or elapsed time."""
    inputs = Inputs(spark, data_dir)
    return recency.stream_recency_changes(
        inputs.incoming_stream(), inputs.warehouse_with_bronze()
    )
