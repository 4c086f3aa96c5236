"""DuckDB reference SQL for the bronze merge queries."""

from ordermill.queries.inputs_sql import (
    BRONZE_VERSIONS,
    DELIVERIES,
    MERGED_BRONZE,
    ORDER_COLUMNS_SQL,
    total,
)

MERGED_ORDERS = f"SELECT * FROM {MERGED_BRONZE}"

REPEATED_IDS = """
    WITH sent AS (
        SELECT id, count(*) AS source_rows,
               count(DISTINCT (customer_id, order_date, amount, city)) AS source_versions
        FROM incoming_orders WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1),
    kept AS (
        SELECT id, count(*) AS stored_rows, max((
            SELECT count(*) FROM incoming_orders n
            WHERE n.id = s.id AND (n.amount <> s.amount OR n.order_date <> s.order_date)
        )) AS correcting
        FROM bronze_orders s GROUP BY id)
    SELECT id, source_rows, source_versions, coalesce(kept.stored_rows, 0) AS stored_rows,
           CASE WHEN kept.stored_rows IS NULL THEN 'double_insert'
                WHEN correcting >= 2 THEN 'ambiguous_update' ELSE 'repeat' END AS verdict
    FROM sent LEFT JOIN kept USING (id)"""

IGNORED_CHANGES = """
    SELECT id, n.row_id, s.customer_id AS stored_customer_id, s.order_date AS stored_order_date,
           s.amount AS stored_amount, s.city AS stored_city,
           concat_ws(',', if(s.customer_id IS DISTINCT FROM n.customer_id, 'customer_id', NULL),
                          if(s.order_date IS DISTINCT FROM n.order_date, 'order_date', NULL),
                          if(s.amount IS DISTINCT FROM n.amount, 'amount', NULL),
                          if(s.city IS DISTINCT FROM n.city, 'city', NULL)) AS changed_columns
    FROM bronze_orders s
    JOIN (FROM incoming_orders QUALIFY row_id = max(row_id) OVER (PARTITION BY id)) n USING (id)
    WHERE (n.amount <> s.amount OR n.order_date <> s.order_date) IS NOT TRUE
      AND changed_columns <> ''"""

DELIVERY_COUNTS = f"WITH {BRONZE_VERSIONS} " + " UNION ALL ".join(
    f"""
    SELECT {delivery_no} AS delivery_no,
           (SELECT count(*) FROM incoming_orders WHERE delivery_no = {delivery_no}) AS source_rows,
           count(*) FILTER (action = 'inserted') AS inserted_rows,
           count(*) FILTER (action = 'updated') AS updated_rows,
           count(*) AS table_rows, coalesce({total("amount")}, 0) AS table_amount
    FROM bronze_{delivery_no} HAVING {delivery_no} IN (SELECT delivery_no FROM incoming_orders)"""
    for delivery_no in DELIVERIES
)

_AFTER_FIRST_DELIVERY = " UNION ALL ".join(
    f"FROM bronze_{delivery_no} WHERE {delivery_no} = (SELECT min(delivery_no) FROM incoming_orders)"
    for delivery_no in DELIVERIES
)

CHANGES_SINCE_FIRST_DELIVERY = f"""
    WITH {BRONZE_VERSIONS}
    SELECT {ORDER_COLUMNS_SQL}, count(*) FILTER (early) AS copies_before,
           count(*) FILTER (NOT early) AS copies_after
    FROM (SELECT *, true AS early FROM ({_AFTER_FIRST_DELIVERY})
          UNION ALL SELECT *, false FROM bronze_{DELIVERIES[-1]})
    GROUP BY {ORDER_COLUMNS_SQL} HAVING copies_before <> copies_after"""
