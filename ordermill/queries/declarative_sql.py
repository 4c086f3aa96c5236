"""DuckDB reference SQL for the declarative job queries."""

from ordermill.queries.csv_files_sql import PARSED_ORDERS
from ordermill.queries.inputs_sql import (
    IS_COMPLETE,
    ORDER_COLUMNS_SQL,
    metrics,
    null_safe_equals_sql,
    silver,
)

_DATASET_CTES = f"""
    bronze AS MATERIALIZED ({PARSED_ORDERS}),
    validated AS (SELECT {ORDER_COLUMNS_SQL} FROM bronze WHERE {IS_COMPLETE})"""

COMPLETE_ORDER_METRICS = f"WITH {_DATASET_CTES} SELECT * FROM {metrics('validated')}"

EXPECTATION_COUNTS = f"WITH {_DATASET_CTES} " + " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, '{name}' AS expectation,
               count(*) FILTER ({predicate}) AS passed_rows, count(*) - passed_rows AS failed_rows
        FROM {dataset}"""
    for dataset in ("bronze", "validated")
    for name, predicate in (
        ("valid_amount", "amount > 0"),
        ("valid_customer", "customer_id NOT NULL"),
    )
)

FLAGGED_ORDERS = (
    f"WITH {_DATASET_CTES} SELECT *, amount > 0 AS valid_amount FROM validated"
)

JOB_MISMATCHES = f"""
    WITH {_DATASET_CTES}
    SELECT coalesce(b.customer_id, d.customer_id) AS customer_id, coalesce(b.city, d.city) AS city,
           b.total_orders AS batch_orders, b.total_spent AS batch_spent,
           d.total_orders AS declarative_orders, d.total_spent AS declarative_spent,
           CASE WHEN d.total_orders IS NULL THEN 'batch_only'
                WHEN b.total_orders IS NULL THEN 'declarative_only' ELSE 'different' END AS verdict
    FROM {metrics(silver("bronze"))} b
    FULL JOIN {metrics("validated")} d ON {null_safe_equals_sql("b", "d", "customer_id, city")}
    WHERE NOT ({null_safe_equals_sql("b", "d", "total_orders, total_spent")})"""
