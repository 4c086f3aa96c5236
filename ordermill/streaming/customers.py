"""Streaming jobs that track customer cluster assignments and value band transitions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import money
from ordermill.functions.bands import (
    DEFAULT_SPEND_THRESHOLDS,
    SpendThresholds,
    value_band,
)
from ordermill.ml.features import FEATURES, select_feature_rows
from ordermill.ml.model import SegmentModel
from ordermill.ml.registry import load_latest_model
from ordermill.operators.dedup import to_silver
from ordermill.operators.gold import (
    aggregate_customer_totals,
    compute_spend_metrics,
    with_recency_and_band,
)
from ordermill.operators.joins import lookup_join, estimate_subset_size
from ordermill.operators.ordering import with_running_total
from ordermill.sources.schemas import CUSTOMER_KEY, ORDERS, PURCHASE_KEY
from ordermill.sources.scratch import SizedDataFrame
from ordermill.sources.tables import Table
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming import runner, state
from ordermill.streaming.inbox import Inbox

SCORES_TABLE = "customer_scores"
BAND_TRANSITIONS_TABLE = "band_crossings"

# Commit id used to bootstrap a job's table from bronze before the stream starts.
BOOTSTRAP_COMMIT_ID = "opening"

_PURCHASE_COLUMNS = (*PURCHASE_KEY, "city", "row_id")


def stream_scores(
    incoming: DataFrame,
    warehouse: Warehouse,
    model: SegmentModel | None = None,
    as_of: date | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the features and cluster assignment of each customer with a new purchase.

    `model` and `as_of` default to the latest registered model and today's date, resolved per batch.
    """
    scores_table = warehouse.table(SCORES_TABLE)
    orders = incoming.select(*_PURCHASE_COLUMNS)
    purchase_state = _PurchaseState(warehouse, SCORES_TABLE, orders)

    def score_customers(totals: DataFrame) -> DataFrame:
        features = select_feature_rows(
            with_recency_and_band(
                compute_spend_metrics(totals), as_of or runner.today()
            )
        )
        scored = (model or load_latest_model(warehouse.models.read())).score(features)
        return scored.select(*CUSTOMER_KEY, *FEATURES, "cluster_no")

    def process_batch(batch: SizedDataFrame, commit_id: str) -> None:
        _, _, totals = purchase_state.add(batch, commit_id)
        state.upsert_rows(
            scores_table, score_customers(totals), CUSTOMER_KEY, commit_id
        )

    Inbox(warehouse, SCORES_TABLE, [SCORES_TABLE, *purchase_state.names]).run(
        orders, process_batch, every
    )
    return scores_table.read_or_empty(
        score_customers(aggregate_customer_totals(incoming)).schema.toDDL()
    )


def stream_crossings(
    incoming: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    bands: SpendThresholds = DEFAULT_SPEND_THRESHOLDS,
) -> DataFrame:
    """Append an event for each new purchase or refund that moves a customer to another band."""
    events_table = warehouse.table(BAND_TRANSITIONS_TABLE)
    orders = (
        incoming.withColumn("amount", money.finite_or_null("amount"))
        .select(*_PURCHASE_COLUMNS)
        .dropna()
    )
    purchase_state = _PurchaseState(warehouse, BAND_TRANSITIONS_TABLE, orders)

    def process_batch(batch: SizedDataFrame, commit_id: str) -> None:
        new_purchases, previous_totals, _ = purchase_state.add(batch, commit_id)
        events_table.append(
            band_crossings(new_purchases, previous_totals, bands), commit_id
        )

    Inbox(
        warehouse,
        BAND_TRANSITIONS_TABLE,
        [BAND_TRANSITIONS_TABLE, *purchase_state.names],
    ).run(orders, process_batch, every)
    return events_table.read_or_empty(
        "row_id bigint, customer_id bigint, city string,"
        " old_segment string, new_segment string, total_spent double"
    )


def band_crossings(
    purchases: SizedDataFrame, previous_totals: DataFrame, bands: SpendThresholds
) -> DataFrame:
    """Return the purchases that change a customer's value band when applied in row_id order.

    `previous_totals` must contain prior totals only for the customers in `purchases`.
    """
    amount_cents = money.cents("amount")
    running_totals = with_running_total(
        purchases, CUSTOMER_KEY, "row_id", amount_cents, "gained_cents"
    )
    previous_spend = estimate_subset_size(
        purchases, previous_totals.select(*CUSTOMER_KEY, "spent_cents", "spent_excess")
    )
    total_cents = F.expr("coalesce(spent_cents, 0) + gained_cents")
    spend_before, spend_after = (
        n / 100 + F.expr("coalesce(spent_excess, 0)")
        for n in (total_cents - amount_cents, total_cents)
    )
    transitions = lookup_join(running_totals, previous_spend, CUSTOMER_KEY).select(
        "row_id",
        *CUSTOMER_KEY,
        value_band(spend_before, bands).alias("old_segment"),
        value_band(spend_after, bands).alias("new_segment"),
        spend_after.alias("total_spent"),
    )
    return transitions.where("old_segment <> new_segment")


def init_purchases_table(
    warehouse: Warehouse, table_name: str, stream: DataFrame
) -> Table:
    """Return a job's purchases table, bootstrapping it from bronze in the stream's schema if new."""
    purchases_table = warehouse.table(table_name)
    if purchases_table.latest() is None:
        silver = to_silver(warehouse.bronze.read_or_empty(ORDERS.toDDL()))
        state.append_purchases(
            purchases_table, silver.to(stream.schema), BOOTSTRAP_COMMIT_ID
        )
    return purchases_table


class _PurchaseState:
    """State tables for a job's processed purchases and their totals per customer and city."""

    def __init__(self, warehouse: Warehouse, job: str, stream: DataFrame):
        self.names = f"{job}_purchases", f"{job}_totals"
        self._purchases = init_purchases_table(warehouse, self.names[0], stream)
        self._totals = warehouse.table(self.names[1])
        self._count(self._purchases.read(), BOOTSTRAP_COMMIT_ID)

    def add(
        self, batch: SizedDataFrame, commit_id: str
    ) -> tuple[SizedDataFrame, DataFrame, DataFrame]:
        """Insert new purchases and return them with their customers' previous and updated totals."""
        new_purchases = state.insert_new_purchases(self._purchases, batch, commit_id)
        version_number = self._count(new_purchases.frame, commit_id)
        versions = map(self._totals.version, (version_number - 1, version_number))
        return new_purchases, *(
            state.read_matching_rows(self._totals, v, new_purchases, CUSTOMER_KEY)
            for v in versions
        )

    def _count(self, purchases: DataFrame, commit_id: str) -> int:
        batch_totals = aggregate_customer_totals(purchases)
        return state.merge_aggregates(
            self._totals, batch_totals, state.CUSTOMER_TOTALS_AGG, commit_id
        ).number
