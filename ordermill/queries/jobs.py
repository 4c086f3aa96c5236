"""Queries for the scheduled job: end-to-end runs, ingestion and catalog publishing."""

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ordermill.functions import money
from ordermill.plans import ingest, transform
from ordermill.plans.bronze import merge_orders
from ordermill.plans.orders_job import (
    Run,
    run_orders_job,
    run_per_delivery,
    run_summary,
)
from ordermill.plans.segment import publish_segments
from ordermill.queries.inputs import AS_OF, FIRST_RUN, NEXT_RUN, Inputs
from ordermill.sources.frames import create_small_dataframe
from ordermill.sources.schemas import GOLD
from ordermill.sources.scratch import scratch_path
from ordermill.sources.warehouse import PUBLISHED, Warehouse


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after the ingest task upserts the landed CSV files."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse_with_bronze()
    return warehouse.bronze.read(ingest.ingest(warehouse, inputs.landing(), FIRST_RUN))


def orders_job_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job on the CSV files and existing bronze; return each task's status and metrics."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse_with_bronze()
    run_orders_job(warehouse, inputs.landing(), AS_OF, FIRST_RUN)
    return run_summary(warehouse, FIRST_RUN)


def orders_job_clean_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer_segments after an initial load that quarantines invalid rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.empty_warehouse()
    if not run_orders_job(warehouse, inputs.landing(), AS_OF, FIRST_RUN, strict=True):
        raise _build_task_error(warehouse)
    return warehouse.segments.read()


def orders_job_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after restarting a run that was interrupted between silver and gold.

    On restart, the ingest task is already marked complete and silver is committed under the
    same run id, so the job resumes at gold.
    """
    inputs = Inputs(spark, data_dir)
    landing_dir = inputs.landing()
    warehouse = inputs.warehouse_with_bronze()
    if not run_orders_job(
        warehouse, landing_dir, AS_OF, FIRST_RUN, last_task=ingest.TASK
    ):
        raise _build_task_error(warehouse)
    transform.update_silver(warehouse, FIRST_RUN)

    reopened_warehouse = Warehouse(spark, warehouse.location)
    if not run_orders_job(
        reopened_warehouse, landing_dir, AS_OF, FIRST_RUN, last_task=transform.TASK
    ):
        raise _build_task_error(reopened_warehouse)
    return reopened_warehouse.gold.read()


def orders_job_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job once per delivery and return customer_segments from every successful run.

    Orders that would fail the quality gate are quarantined, including in the initial bronze load.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.empty_warehouse()
    initial_orders_df = inputs.bronze().withColumn("row_id", F.expr("bigint(NULL)"))
    ingest.ingest_typed(warehouse, initial_orders_df, FIRST_RUN, strict=True)
    runs = run_per_delivery(warehouse, inputs.incoming(), strict=True, null_safe=True)

    def read_segments(run: Run) -> DataFrame:
        version = warehouse.segments.find(run.run_id)
        metadata_columns = map(
            F.lit, (run.delivery_no, run.as_of, version.counts["model_version"])
        )
        return warehouse.segments.read(version).select(
            *metadata_columns, *GOLD.names, "customer_cluster"
        )

    columns_ddl = f"delivery_no int, as_of date, model_version bigint, {GOLD.toDDL()}"
    empty_df = create_small_dataframe(
        spark, [], f"{columns_ddl}, customer_cluster string"
    )
    return reduce(
        DataFrame.union, (read_segments(run) for run in runs if run.succeeded), empty_df
    )


def catalog_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the four published tables, read by catalog name, after each of two runs."""
    inputs = Inputs(spark, data_dir)
    root = scratch_path(spark, "catalog")
    warehouse = Warehouse.in_catalog(
        spark, "spark_catalog", f"shop_{uuid4().hex}", root
    )
    inputs.with_models(inputs.with_bronze(warehouse))
    summaries = []
    for run_no, run_id in enumerate((FIRST_RUN, NEXT_RUN), start=1):
        if run_id == NEXT_RUN:
            merge_orders(warehouse.bronze, inputs.merge_source(), ["row_id"], run_id)
        transform.transform(warehouse, AS_OF, run_id, null_safe=True)
        publish_segments(warehouse, run_id)
        for name in PUBLISHED:
            summaries.append(
                (
                    run_no,
                    name,
                    *_summarize_table(spark.table(f"{warehouse.schema_name}.{name}")),
                )
            )
    summary_ddl = "column_names string, row_count bigint, customer_count bigint, total_amount double"
    return create_small_dataframe(
        spark, summaries, f"run_no int, table_name string, {summary_ddl}"
    )


def _summarize_table(df: DataFrame) -> Row:
    column_names = F.lit(",".join(sorted(df.columns)))
    total_amount = money.total_or_zero(
        "amount" if "amount" in df.columns else "total_spent"
    )
    return df.agg(
        column_names, F.count("*"), F.count_distinct("customer_id"), total_amount
    ).first()


def _build_task_error(warehouse: Warehouse) -> RuntimeError:
    failure = run_summary(warehouse, FIRST_RUN).where("status = 'failed'").first()
    return RuntimeError(f"Task {failure.task} failed: {failure.fail_reason}")
