"""Streaming job that records daily changes in each customer's recency class."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.bands import ACTIVE_DAYS, WARM_DAYS, recency_class
from ordermill.operators.joins import lookup_join
from ordermill.sources.schemas import CUSTOMER_KEY, PURCHASE_KEY
from ordermill.sources.scratch import SizedDataFrame
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.customers import BOOTSTRAP_COMMIT_ID, init_purchases_table
from ordermill.streaming.inbox import Inbox
from ordermill.streaming.state import MAX_FOLDERS, insert_new_purchases

CHANGES_TABLE = "recency_changes"
_PURCHASES = f"{CHANGES_TABLE}_purchases"
_LATEST = f"{CHANGES_TABLE}_latest_orders"

_CHANGES_SCHEMA = """as_of date, customer_id bigint, city string,
    old_class string, new_class string, last_order_date date"""

# Days since the last order at which a customer leaves the active and warm classes, respectively.
_TRANSITION_DAYS = (ACTIVE_DAYS + 1, WARM_DAYS + 1)


def stream_recency_changes(
    incoming: DataFrame, warehouse: Warehouse, every: str | None = None
) -> DataFrame:
    """Record an event for each day on which a purchase or inactivity changes a customer's class.

    Dates come from the stream and cover every day from its first arrival to its last. Each purchase
    is counted once, effective from the day it first arrived.
    """
    events = warehouse.table(CHANGES_TABLE)
    latest_orders = warehouse.table(_LATEST)
    orders = incoming.selectExpr(
        *PURCHASE_KEY, "city", "row_id", "date(arrived_at) AS day"
    )
    purchases = init_purchases_table(warehouse, _PURCHASES, orders)
    if latest_orders.latest() is None:
        latest_orders.append(
            _get_latest_order_dates(purchases.read()), BOOTSTRAP_COMMIT_ID
        )

    def process_batch(batch: SizedDataFrame, commit_id: str) -> None:
        new_purchases = insert_new_purchases(purchases, batch, commit_id)
        latest_orders.append(_get_latest_order_dates(new_purchases.frame), commit_id)
        latest_orders.compact(f"{commit_id}-compaction", MAX_FOLDERS)

        start, end = batch.frame.agg(F.min("day"), F.max("day")).first()
        if (
            previous_version := events.latest()
        ) and "last_day" in previous_version.counts:
            last_processed = date.fromisoformat(previous_version.counts["last_day"])
            start, end = min(start, last_processed + timedelta(1)), max(
                end, last_processed
            )
        days = [start + timedelta(offset) for offset in range((end - start).days + 1)]
        changes = compute_recency_changes(latest_orders.read(), start, end).hint(
            "rebalance", "as_of"
        )
        events.append(
            changes, commit_id, {"last_day": F.lit(str(end))}, F.col("as_of"), days
        )

    Inbox(warehouse, CHANGES_TABLE, [CHANGES_TABLE, _PURCHASES, _LATEST]).run(
        orders, process_batch, every
    )
    return events.read_or_empty(_CHANGES_SCHEMA)


def compute_recency_changes(
    latest_orders: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the recency class changes between `start` and `end`, inclusive.

    `latest_orders` has each customer's latest order date per arrival `day`, with a null day for
    bootstrap data. A class can change only on an arrival day or when an order ages past a recency
    threshold, so only those dates are evaluated, and only for customers with one in the period.
    """

    def in_period(day: Column) -> Column:
        return day.between(start, end)

    def classify_as_of(day: Column, order_date: Column) -> Column:
        return F.when(order_date.isNull(), "Absent").otherwise(
            recency_class(F.datediff(day, order_date))
        )

    candidate_dates = F.array(
        "day", *(F.date_add("last_order_date", days) for days in _TRANSITION_DAYS)
    )
    affected = latest_orders.where(F.exists(candidate_dates, in_period))
    history = lookup_join(
        latest_orders,
        affected.select(*CUSTOMER_KEY).distinct(),
        CUSTOMER_KEY,
        "left_semi",
        True,
    )
    customer_window = Window.partitionBy(*CUSTOMER_KEY).orderBy("day")
    preceding_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    states = (
        history.groupBy(
            *CUSTOMER_KEY, F.greatest("day", F.lit(start - timedelta(1))).alias("day")
        )
        .agg(F.max("last_order_date").alias("ordered"))
        .select(
            *CUSTOMER_KEY,
            "day",
            F.lead("day").over(customer_window).alias("next_day"),
            F.max("ordered").over(customer_window).alias("last_order_date"),
            F.max("ordered").over(preceding_window).alias("former"),
        )
    )
    as_of = F.col("as_of")
    last_order_date = F.col("last_order_date")
    prev_last_order_date = F.when(as_of == F.col("day"), F.col("former")).otherwise(
        last_order_date
    )
    return (
        states.withColumn("as_of", F.explode(F.array_distinct(candidate_dates)))
        .where(
            in_period(as_of)
            & F.expr("as_of >= day AND (as_of >= next_day) IS NOT TRUE")
        )
        .select(
            as_of,
            *CUSTOMER_KEY,
            classify_as_of(F.date_sub(as_of, 1), prev_last_order_date).alias(
                "old_class"
            ),
            classify_as_of(as_of, last_order_date).alias("new_class"),
            last_order_date,
        )
        .where("old_class <> new_class")
    )


def _get_latest_order_dates(purchases: DataFrame) -> DataFrame:
    valid_df = purchases.dropna(subset=["customer_id", "order_date"])
    return valid_df.groupBy(*CUSTOMER_KEY, "day").agg(
        F.max("order_date").alias("last_order_date")
    )
