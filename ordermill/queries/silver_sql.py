"""Expected results for the silver queries, in DuckDB SQL."""

from ordermill.queries.inputs_sql import (
    MERGED_BRONZE,
    ORDER_COLUMNS_SQL,
    PURCHASE_KEY_SQL,
    SILVER,
    null_safe_equals_sql,
    silver,
)

PURCHASES = f"SELECT * FROM {SILVER}"

PURCHASES_AFTER_NEXT_RUN = f"""
    SELECT *, 'kept' AS action FROM {SILVER}
    UNION ALL
    SELECT *, 'inserted' FROM {silver(MERGED_BRONZE)} ANTI JOIN {SILVER} USING ({PURCHASE_KEY_SQL})"""

DUPLICATE_PURCHASES = f"""
    SELECT {PURCHASE_KEY_SQL}, count(*) AS copies, count(DISTINCT id) AS distinct_ids,
           count(DISTINCT city) AS distinct_cities, min(id) AS kept_id,
           amount * (copies - 1) AS removed_amount
    FROM bronze_orders GROUP BY {PURCHASE_KEY_SQL} HAVING copies > 1"""

STALE_PURCHASES = f"""
    SELECT * FROM (
        SELECT {ORDER_COLUMNS_SQL},
               CASE WHEN NOT EXISTS (FROM {MERGED_BRONZE} b WHERE {null_safe_equals_sql("b", "p", PURCHASE_KEY_SQL)})
                    THEN 'superseded'
                    WHEN customer_id IS NULL OR order_date IS NULL OR amount IS NULL
                    THEN 'doubled' END AS reason
        FROM {SILVER} p)
    WHERE reason IS NOT NULL"""
