"""Queries that merge incoming orders into bronze."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans.bronze import merge_orders
from ordermill.plans.deliveries import read_delivery_log, merge_deliveries
from ordermill.plans.versions import diff_versions
from ordermill.queries.inputs import FIRST_RUN, Inputs
from ordermill.reports.merge_audits import ignored_changes, merge_conflicts


def bronze_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all incoming orders in one merge and return bronze with each row's merge action."""
    inputs = Inputs(spark, data_dir)
    bronze = inputs.warehouse_with_bronze().bronze
    version = merge_orders(bronze, inputs.merge_source(), ["row_id"], FIRST_RUN)
    return bronze.read_with_actions(version)


def bronze_merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ids in the incoming orders and whether each causes a merge conflict."""
    inputs = Inputs(spark, data_dir)
    return merge_conflicts(inputs.bronze(), inputs.merge_source())


def bronze_ignored_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return updates the merge ignores: city or customer changes, and changes to or from null."""
    inputs = Inputs(spark, data_dir)
    return ignored_changes(inputs.bronze(), inputs.merge_source())


def bronze_replay_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries one at a time and return the counts for each table version."""
    inputs = Inputs(spark, data_dir)
    bronze = inputs.warehouse_with_bronze().bronze
    merge_deliveries(bronze, inputs.incoming())
    return read_delivery_log(bronze)


def bronze_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes in bronze between the first and last deliveries."""
    inputs = Inputs(spark, data_dir)
    bronze = inputs.warehouse_with_bronze().bronze
    versions = merge_deliveries(bronze, inputs.incoming()) or bronze.history()
    return diff_versions(bronze, versions[0], versions[-1])
