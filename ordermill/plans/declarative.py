"""The declarative job: four datasets, each fully refreshed from the previous one.

Unlike the scheduled job, it performs no merges, drops incomplete orders and keeps duplicates.
"""

from pyspark.sql import DataFrame

from ordermill.operators.csv_orders import select_parsed_orders, parse_lines
from ordermill.operators.gold import aggregate_customer_totals, compute_spend_metrics
from ordermill.operators.quality import filter_complete_orders, expectation_counts
from ordermill.sources.landing import read_lines
from ordermill.sources.schemas import ORDER_COLUMNS
from ordermill.sources.scratch import scratch_scope
from ordermill.sources.tables import MetricExpressions
from ordermill.sources.warehouse import Warehouse

BRONZE = "declarative_bronze"
SILVER = "declarative_silver"
VALIDATED = "declarative_validated"
METRICS = "declarative_metrics"


def refresh_datasets(warehouse: Warehouse, landing_path: str, run_id: str) -> DataFrame:
    """Overwrite all four datasets from the landing files and return the metrics dataset."""
    with scratch_scope(warehouse.spark):
        orders = select_parsed_orders(
            parse_lines(read_lines(warehouse.spark, landing_path))
        )
        bronze = _write_dataset(warehouse, BRONZE, orders, run_id)
    silver = _write_dataset(warehouse, SILVER, build_silver_dataset(bronze), run_id)
    validated = write_validated_dataset(warehouse, silver, run_id)
    return _write_dataset(warehouse, METRICS, build_metrics_dataset(validated), run_id)


def build_silver_dataset(bronze: DataFrame) -> DataFrame:
    """Return the orders that have all five fields."""
    return filter_complete_orders(bronze.select(*ORDER_COLUMNS))


def write_validated_dataset(
    warehouse: Warehouse, silver: DataFrame, run_id: str
) -> DataFrame:
    """Write the silver rows unchanged, recording pass and fail counts for each expectation."""
    return _write_dataset(warehouse, VALIDATED, silver, run_id, expectation_counts())


def build_metrics_dataset(validated: DataFrame) -> DataFrame:
    """Compute order count, total and average spend, and last order date per customer and city."""
    return compute_spend_metrics(aggregate_customer_totals(validated))


def _write_dataset(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    run_id: str,
    metric_exprs: MetricExpressions | None = None,
) -> DataFrame:
    table = warehouse.table(name)
    version = table.overwrite(df, run_id, metric_exprs)
    warehouse.metrics.record(run_id, name, **version.counts)
    return table.read(version)
