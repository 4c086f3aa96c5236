"""Spend ranking with a total ordering, so pagination never repeats or skips rows."""

from pyspark.sql import DataFrame

from ordermill.functions.sorting import asc_nulls_last_keys
from ordermill.operators.gold import is_servable
from ordermill.operators.ordering import with_ranks

PAGE_SIZE = 100
RANKING_COLUMNS = ("customer_id", "city", "total_spent")

# In servable rows, total_spent and customer_id are never null, but city can be.
RANKING_ORDER = ("-total_spent", "customer_id", *asc_nulls_last_keys("city"))


def page_number_sql(position: str) -> str:
    """Return a SQL expression for the 1-based page number of a position."""
    return f"({position} - 1) DIV {PAGE_SIZE} + 1"


def build_spend_ranking(customers: DataFrame) -> DataFrame:
    """Rank servable rows by spend, with positions and page numbers overall and per city."""
    servable = customers.where(is_servable()).select(*RANKING_COLUMNS)
    rank_partitions = {"position": [], "city_position": ["city"]}
    return with_ranks(servable, RANKING_ORDER, rank_partitions, "bigint").selectExpr(
        "position",
        f"{page_number_sql('position')} AS page_no",
        "city_position",
        f"{page_number_sql('city_position')} AS city_page_no",
        *RANKING_COLUMNS,
    )
