"""Streaming jobs that maintain current order versions and deduplicated purchases."""

from pyspark.sql import DataFrame

from ordermill.operators.corrections import replay_corrections
from ordermill.operators.dedup import with_calendar_columns
from ordermill.sources.schemas import ORDERS
from ordermill.sources.scratch import SizedDataFrame
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.inbox import Inbox
from ordermill.streaming.state import (
    append_purchases,
    find_new_purchases,
    upsert_rows,
    read_matching_rows,
)

CURRENT_ORDERS_TABLE = "current_orders"
ORDERS_WITHOUT_ID_TABLE = "orders_without_id"
PURCHASES_TABLE = "streamed_silver"


def stream_current_orders(
    incoming: DataFrame, warehouse: Warehouse, every: str | None = None
) -> DataFrame:
    """Maintain the current version of every order, applying changes sequentially by row_id.

    Rows with a null id can't be matched to an order and are written to a separate table.
    """
    table = warehouse.table(CURRENT_ORDERS_TABLE)

    def process_batch(batch: SizedDataFrame, commit_id: str) -> None:
        warehouse.table(ORDERS_WITHOUT_ID_TABLE).append(
            batch.frame.where("id IS NULL"), commit_id
        )
        existing_df = (base := table.latest()) and read_matching_rows(
            table, base, batch, ["id"]
        )
        upsert_rows(table, replay_corrections(batch, existing_df), ["id"], commit_id)

    inbox = Inbox(
        warehouse, CURRENT_ORDERS_TABLE, [CURRENT_ORDERS_TABLE, ORDERS_WITHOUT_ID_TABLE]
    )
    inbox.run(incoming, process_batch, every)
    return table.read_or_empty(f"{ORDERS.toDDL()}, row_id bigint, updates bigint")


def stream_purchases(
    incoming: DataFrame, warehouse: Warehouse, every: str | None = None
) -> DataFrame:
    """Append each purchase to a silver table exactly once, no matter how late duplicates arrive."""
    silver = warehouse.table(PURCHASES_TABLE)

    def process_batch(batch: SizedDataFrame, commit_id: str) -> None:
        append_purchases(
            silver, with_calendar_columns(find_new_purchases(batch, silver)), commit_id
        )

    Inbox(warehouse, PURCHASES_TABLE, [PURCHASES_TABLE]).run(
        incoming, process_batch, every
    )
    return silver.read_or_empty(with_calendar_columns(incoming).schema.toDDL())
