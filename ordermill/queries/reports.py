"""Exact and approximate reports on cities, customers and medallion layers."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.queries.inputs import AS_OF, Inputs
from ordermill.reports import cities, customers, reconciliation, sketches
from ordermill.sources.schemas import CUSTOMER_KEY
from ordermill.sources.scratch import stage_dataframe


def city_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spend in each city, including ties."""
    gold = Inputs(spark, data_dir).customers()
    return cities.build_leaderboards(
        stage_dataframe(gold.select(*CUSTOMER_KEY, "total_spent", "customer_segment"))
    )


def city_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's customer count per value band, order count, revenue and revenue rank."""
    return cities.build_scorecard(Inputs(spark, data_dir).customers())


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of city names, with the customer count and revenue of each."""
    gold = Inputs(spark, data_dir).customers()
    return cities.find_spelling_variants(
        stage_dataframe(gold.select(*CUSTOMER_KEY, "total_spent"))
    )


def monthly_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers and revenue by month and city, ranking cities in each month."""
    return cities.compute_monthly_revenue(Inputs(spark, data_dir).silver())


def customer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gold across cities into one profile per customer."""
    return customers.rollup(Inputs(spark, data_dir).customers())


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and spend for cohorts defined by first-order month."""
    return customers.compute_cohort_retention(Inputs(spark, data_dir).silver(), AS_OF)


def band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between value bands after the incoming orders are merged."""
    inputs = Inputs(spark, data_dir)
    return customers.compute_band_transitions(
        inputs.customers(), inputs.later_customers()
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile counts and amounts per city across the bronze, silver, gold and serving layers."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.reconcile_layers_by_city(inputs.bronze(), inputs.customers())


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate customer spend percentiles, overall and per city, to assess the band thresholds."""
    return sketches.estimate_spend_quantiles(Inputs(spark, data_dir).customers())


def approx_overall_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's overall spend rank."""
    gold = Inputs(spark, data_dir).customers()
    return sketches.estimate_ranks(
        stage_dataframe(gold.select(*CUSTOMER_KEY, "total_spent"))
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customer counts for the last 90, 180 and 365 days, overall and per city."""
    return sketches.estimate_active_customers(Inputs(spark, data_dir).bronze(), AS_OF)
