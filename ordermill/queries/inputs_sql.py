"""Shared DuckDB SQL fragments for the reference queries. Table builders take SQL relations."""

from ordermill.queries.inputs import AS_OF

AS_OF_SQL = f"DATE '{AS_OF}'"
ORDER_COLUMNS_SQL = "id, customer_id, order_date, amount, city"
PURCHASE_KEY_SQL = "customer_id, order_date, amount"
IS_SERVABLE = "customer_id IS NOT NULL AND total_spent IS NOT NULL AND last_order_date IS NOT NULL"
IS_COMPLETE = "COLUMNS(['id', 'customer_id', 'order_date', 'city']) IS NOT NULL AND isfinite(amount)"


def cents(amount: str) -> str:
    return f"CASE WHEN isfinite({amount}) THEN ({amount})::VARCHAR::DECIMAL(38, 2) END"


def total(amount: str) -> str:
    return f"sum({cents(amount)})::DOUBLE"


def value_band_sql(spend: str) -> str:
    return f"""CASE WHEN {spend} > 1200 THEN 'High Value'
                    WHEN {spend} > 600 THEN 'Medium Value' ELSE 'Low Value' END"""


def null_safe_equals_sql(left: str, right: str, columns: str) -> str:
    names = columns.split(", ")
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in names
    )


def upsert_sql(target: str, source: str, order_by: str = "row_id DESC") -> str:
    select_list = ", ".join(
        f"if(replaced, n.{name}, s.{name}) AS {name}"
        for name in ORDER_COLUMNS_SQL.split(", ")
    )
    return f"""(
        SELECT * EXCLUDE (replaced) FROM (
            SELECT n.amount <> s.amount OR n.order_date <> s.order_date AS replaced,
                   {select_list}, if(replaced, 'updated', 'kept') AS action
            FROM {target} s
            LEFT JOIN (
                FROM {source} QUALIFY row_number() OVER (PARTITION BY id ORDER BY {order_by}) = 1
            ) n ON n.id = s.id
        )
        UNION ALL
        SELECT {ORDER_COLUMNS_SQL}, 'inserted' FROM {source} ANTI JOIN {target} USING (id))"""


def silver(bronze: str) -> str:
    return f"""(
        SELECT {ORDER_COLUMNS_SQL}, month(order_date)::INT AS order_month, year(order_date)::INT AS order_year
        FROM {bronze}
        QUALIFY row_number() OVER (PARTITION BY {PURCHASE_KEY_SQL} ORDER BY id, city) = 1)"""


def metrics(orders: str) -> str:
    return f"""(
        SELECT customer_id, city, count(*) AS total_orders, {total("amount")} AS total_spent,
               total_spent / count({cents("amount")}) AS avg_order_value,
               max(order_date) AS last_order_date
        FROM {orders} GROUP BY customer_id, city)"""


def gold(purchases: str, as_of: str = AS_OF_SQL) -> str:
    return f"""(
        SELECT *, ({as_of} - last_order_date)::INT AS days_since_last_order,
               {value_band_sql("total_spent")} AS customer_segment,
               rank() OVER (PARTITION BY city ORDER BY total_spent DESC)::INT AS city_rank,
               rank() OVER (ORDER BY total_spent DESC)::INT AS overall_rank
        FROM {metrics(purchases)})"""


SILVER = silver("bronze_orders")
GOLD = gold(SILVER)
MERGED_BRONZE = upsert_sql("bronze_orders", "incoming_orders")
GOLD_AFTER_MERGE = gold(silver(MERGED_BRONZE))
NULL_SAFE_SILVER = f"""(
    FROM {SILVER}
    UNION ALL FROM {silver(MERGED_BRONZE)} n ANTI JOIN {SILVER} o ON {null_safe_equals_sql("n", "o", PURCHASE_KEY_SQL)})"""

# CTEs bronze_1 to bronze_6 hold the bronze snapshot after each delivery.
DELIVERIES = range(1, 7)
BRONZE_VERSIONS = "bronze_0 AS (FROM bronze_orders), " + ", ".join(
    f"bronze_{delivery_no} AS MATERIALIZED "
    + upsert_sql(
        f"bronze_{delivery_no - 1}",
        f"(FROM incoming_orders WHERE delivery_no = {delivery_no})",
    )
    for delivery_no in DELIVERIES
)
