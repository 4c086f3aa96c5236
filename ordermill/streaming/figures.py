"""Streaming aggregations: customer metrics, hourly data quality and daily revenue by city."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import money
from ordermill.operators.gold import aggregate_customer_totals, compute_spend_metrics
from ordermill.operators.quality import filter_complete_orders, expectation_counts
from ordermill.sources.schemas import CUSTOMER_KEY, ORDER_COLUMNS, PURCHASE_KEY
from ordermill.sources.scratch import SizedDataFrame, stage_with_stats
from ordermill.sources.tables import Fold
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.inbox import Inbox
from ordermill.streaming.runner import run_stream
from ordermill.streaming.state import (
    merge_aggregates,
    insert_new_purchases,
    upsert_rows,
)

METRICS_TABLE = "streamed_customer_metrics"
HOURLY_QUALITY_TABLE = "hourly_quality"
DAILY_REVENUE_TABLE = "city_daily_revenue"

# A purchase is late if it arrives more than this many days after its order date.
LATE_AFTER_DAYS = 3

_CUSTOMER_METRICS_AGG = Fold(
    CUSTOMER_KEY,
    [
        "sum(total_orders) AS total_orders",
        f"{money.total_sql('total_spent')} AS total_spent",
        f"{money.total_sql('total_spent')} / sum(total_orders) AS avg_order_value",
        "max(last_order_date) AS last_order_date",
    ],
)
_DAILY_REVENUE_AGG = Fold(
    ["order_date", "city"],
    [
        "sum(total_orders) AS total_orders",
        f"{money.total_sql('revenue')} AS revenue",
        "sum(late_orders) AS late_orders",
        f"{money.total_sql('late_revenue')} AS late_revenue",
    ],
)


def stream_customer_metrics(
    incoming: DataFrame, warehouse: Warehouse, every: str | None = None
) -> DataFrame:
    """Add complete orders to per-customer totals, as an incremental form of the declarative job.

    Each micro-batch records how many of its orders passed and failed each expectation.
    """
    table = warehouse.table(METRICS_TABLE)
    orders = filter_complete_orders(incoming.select(*ORDER_COLUMNS))

    def process_batch(batch: DataFrame, commit_id: str) -> None:
        counts = batch.agg(
            *(c.alias(name) for name, c in expectation_counts().items())
        ).first()
        if any(counts):
            warehouse.metrics.record(commit_id, METRICS_TABLE, **counts.asDict())
            merge_aggregates(
                table,
                _compute_customer_metrics(batch),
                _CUSTOMER_METRICS_AGG,
                commit_id,
            )

    run_stream(orders, warehouse, METRICS_TABLE, process_batch, every)
    return table.read_or_empty(_compute_customer_metrics(orders).schema.toDDL())


def compute_hourly_quality(incoming: DataFrame) -> DataFrame:
    """Count nulls per column, incomplete rows and non-positive amounts for each arrival hour."""
    is_incomplete = " OR ".join(f"{name} IS NULL" for name in ORDER_COLUMNS)
    hourly_counts = (
        incoming.withColumn("amount", money.finite_or_null("amount"))
        .groupBy(F.window("arrived_at", "1 hour"))
        .agg(
            F.count("*").alias("arrived_rows"),
            *(
                F.count_if(F.isnull(name)).alias(f"null_{name}")
                for name in ORDER_COLUMNS
            ),
            F.expr(f"count_if({is_incomplete}) AS dropped_rows"),
            F.expr(f"count_if(NOT ({is_incomplete}) AND amount <= 0) AS failed_amount"),
        )
    )
    return hourly_counts.select(
        F.col("window.start").alias("hour_start"), *hourly_counts.columns[1:]
    )


def stream_hourly_quality(
    incoming: DataFrame, warehouse: Warehouse, every: str | None = None
) -> DataFrame:
    """Maintain a table of `compute_hourly_quality` results, upserting hours that get new rows.

    With one entry per hour the state stays small, so Spark's own state store holds it.
    """
    table = warehouse.table(HOURLY_QUALITY_TABLE)
    quality_metrics = compute_hourly_quality(incoming)

    def process_batch(updated_hours: DataFrame, commit_id: str) -> None:
        staged = stage_with_stats(updated_hours)
        if staged.rows:
            upsert_rows(table, staged.frame, ["hour_start"], commit_id)

    run_stream(
        quality_metrics,
        warehouse,
        HOURLY_QUALITY_TABLE,
        process_batch,
        every,
        output_mode="update",
    )
    return table.read_or_empty(quality_metrics.schema.toDDL())


def stream_daily_revenue(
    incoming: DataFrame, warehouse: Warehouse, every: str | None = None
) -> DataFrame:
    """Maintain revenue by order date and city, counting only the first arrival of each purchase.

    Late purchases update the totals for their order date and are also reported separately.
    """
    table = warehouse.table(DAILY_REVENUE_TABLE)
    purchases_table_name = f"{DAILY_REVENUE_TABLE}_purchases"
    is_late = (
        F.datediff(F.col("arrived_at").cast("date"), "order_date") > LATE_AFTER_DAYS
    )
    orders = (
        incoming.withColumn("amount", money.finite_or_null("amount"))
        .dropna(subset=PURCHASE_KEY)
        .select(*PURCHASE_KEY, "city", "row_id", is_late.alias("late"))
    )

    def process_batch(batch: SizedDataFrame, commit_id: str) -> None:
        new_purchases = insert_new_purchases(
            warehouse.table(purchases_table_name), batch, commit_id
        )
        merge_aggregates(
            table,
            _compute_daily_revenue(new_purchases.frame),
            _DAILY_REVENUE_AGG,
            commit_id,
        )

    Inbox(
        warehouse, DAILY_REVENUE_TABLE, [DAILY_REVENUE_TABLE, purchases_table_name]
    ).run(orders, process_batch, every)
    return table.read_or_empty(_compute_daily_revenue(orders).schema.toDDL())


def _compute_customer_metrics(orders: DataFrame) -> DataFrame:
    return compute_spend_metrics(aggregate_customer_totals(orders))


def _compute_daily_revenue(purchases: DataFrame) -> DataFrame:
    purchase_metrics = purchases.selectExpr(
        *_DAILY_REVENUE_AGG.keys,
        "1 AS total_orders",
        "amount AS revenue",
        "if(late, 1, 0) AS late_orders",
        "if(late, amount, 0) AS late_revenue",
    )
    return _DAILY_REVENUE_AGG.apply(purchase_metrics)
