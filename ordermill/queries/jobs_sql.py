"""DuckDB reference SQL for the scheduled job queries."""

from ordermill.queries.csv_files_sql import PARSED_ORDERS
from ordermill.queries.inputs_sql import (
    GOLD,
    MERGED_BRONZE,
    NULL_SAFE_SILVER,
    ORDER_COLUMNS_SQL,
    IS_SERVABLE,
    SILVER,
    gold,
    upsert_sql,
    silver,
    total,
)
from ordermill.queries.quality_sql import GATE

_TABLE_CTES = f"""
    landed AS MATERIALIZED ({PARSED_ORDERS}),
    bronze AS MATERIALIZED {upsert_sql("bronze_orders", "landed", "file_name DESC, line_no DESC")},
    gold AS MATERIALIZED {gold(silver("bronze"))}"""

INGESTED_ORDERS = f"WITH {_TABLE_CTES} SELECT {ORDER_COLUMNS_SQL} FROM bronze"

METRICS_AFTER_INGEST = f"WITH {_TABLE_CTES} SELECT * FROM gold"

TASK_STATUSES = f"""
    WITH {_TABLE_CTES},
    outcome AS (
        SELECT count(*) AS row_count, coalesce({total("total_spent")}, 0) AS amount,
               count(last_order_date) AS dated_count,
               {total("if(last_order_date IS NULL, 0, total_spent)")} AS dated_amount,
               (SELECT max(fail_reason) FROM {GATE}) AS reason
        FROM gold)
    SELECT 1 AS task_no, 'ingest' AS task, 'success' AS status, count(*) AS row_count,
           coalesce({total("amount")}, 0) AS total_amount, NULL::VARCHAR AS fail_reason
    FROM bronze
    UNION ALL SELECT 2, 'transform', 'success', row_count, amount, NULL FROM outcome
    UNION ALL SELECT 3, 'validate', if(reason IS NULL, 'success', 'failed'),
                     row_count, amount, reason FROM outcome
    UNION ALL SELECT 4, 'ml_segmentation', if(reason IS NULL, 'success', 'skipped'),
                     if(reason IS NULL, dated_count, NULL),
                     if(reason IS NULL, dated_amount, NULL), NULL FROM outcome"""


def _table_summaries_sql(
    run_no: int, orders: str, purchases: str, customers: str
) -> str:
    tables = {
        "bronze_orders": (f"SELECT {ORDER_COLUMNS_SQL} FROM {orders}", "amount"),
        "silver_orders": (f"FROM {purchases}", "amount"),
        "gold_orders": (f"FROM {customers}", "total_spent"),
        "customer_segments": (
            f"SELECT *, '' AS customer_cluster FROM {customers} WHERE {IS_SERVABLE}",
            "total_spent",
        ),
    }
    return " UNION ALL ".join(f"""SELECT {run_no} AS run_no, '{name}' AS table_name,
                   (SELECT string_agg(column_name, ',' ORDER BY column_name)
                    FROM (DESCRIBE {query})) AS column_names,
                   count(*) AS row_count, count(DISTINCT customer_id) AS customer_count,
                   coalesce({total(amount_column)}, 0) AS total_amount
            FROM ({query})""" for name, (query, amount_column) in tables.items())


PUBLISHED_TABLES = f"""
    {_table_summaries_sql(1, "bronze_orders", SILVER, GOLD)}
    UNION ALL {_table_summaries_sql(2, MERGED_BRONZE, NULL_SAFE_SILVER, gold(NULL_SAFE_SILVER))}"""
