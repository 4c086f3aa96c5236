"""DuckDB reference SQL for the gold queries."""

from ordermill.queries.inputs_sql import (
    GOLD,
    GOLD_AFTER_MERGE,
    NULL_SAFE_SILVER,
    SILVER,
    AS_OF_SQL,
    gold,
    null_safe_equals_sql,
)
from ordermill.queries.silver_sql import PURCHASES_AFTER_NEXT_RUN

CUSTOMER_METRICS = f"SELECT * FROM {GOLD}"

METRICS_AFTER_NEXT_RUN = f"""
    WITH earlier AS {GOLD}, fresh AS {gold(f"({PURCHASES_AFTER_NEXT_RUN})")}
    SELECT *, 'updated' AS action FROM fresh SEMI JOIN earlier USING (customer_id, city)
    UNION ALL SELECT *, 'inserted' FROM fresh ANTI JOIN earlier USING (customer_id, city)
    UNION ALL SELECT *, 'kept' FROM earlier ANTI JOIN fresh USING (customer_id, city)"""

METRICS_AFTER_NULL_SAFE_RUN = f"""
    SELECT n.*, if(o.total_orders IS NULL, 'inserted', 'updated') AS action
    FROM {gold(NULL_SAFE_SILVER)} n LEFT JOIN {GOLD} o ON {null_safe_equals_sql("o", "n", "customer_id, city")}"""

CHANGED_CUSTOMERS = f"""
    SELECT coalesce(n.customer_id, o.customer_id) AS customer_id, coalesce(n.city, o.city) AS city,
           CASE WHEN o.total_orders IS NULL THEN 'insert'
                WHEN n.total_orders IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
           n.total_orders, n.total_spent, n.last_order_date, n.customer_segment, n.overall_rank,
           o.total_spent AS old_total_spent, o.overall_rank AS old_overall_rank
    FROM {GOLD} o FULL JOIN {GOLD_AFTER_MERGE} n ON {null_safe_equals_sql("o", "n", "customer_id, city")}
    WHERE NOT ({null_safe_equals_sql("o", "n", "total_orders, total_spent, last_order_date")})"""

_MONTH_ENDS = [
    f"last_day({AS_OF_SQL} - INTERVAL {months_ago} MONTH)"
    for months_ago in range(1, 13)
]

MONTH_END_METRICS = f"WITH purchases AS MATERIALIZED {SILVER} " + " UNION ALL ".join(
    f"SELECT {as_of} AS as_of, * FROM "
    + gold(f"(FROM purchases WHERE order_date <= {as_of})", as_of)
    for as_of in _MONTH_ENDS
)
