"""Expected final output of each streaming job, as a batch query in DuckDB SQL."""

from ordermill.queries.csv_files_sql import PARSED_ORDERS, MALFORMED_LINES
from ordermill.queries.inputs_sql import (
    BRONZE_VERSIONS,
    IS_COMPLETE,
    DELIVERIES,
    GOLD,
    ORDER_COLUMNS_SQL,
    PURCHASE_KEY_SQL,
    IS_SERVABLE,
    SILVER,
    value_band_sql,
    cents,
    gold,
    metrics,
    null_safe_equals_sql,
    total,
)
from ordermill.queries.ml_sql import nearest_centroid_sql

_BRONZE_HISTORY = " UNION ALL ".join(
    f"SELECT {ORDER_COLUMNS_SQL}, {version} AS version FROM bronze_{version}"
    for version in (0, *DELIVERIES)
)
_FIRST_ARRIVALS = f"""(
    FROM incoming_orders QUALIFY row_id = min(row_id) OVER (PARTITION BY {PURCHASE_KEY_SQL}))"""
_IS_PURCHASE = "customer_id IS NOT NULL AND order_date IS NOT NULL AND isfinite(amount)"

METRICS_AFTER_DELIVERIES = f"""
    WITH {BRONZE_VERSIONS},
    purchases AS (
        FROM ({_BRONZE_HISTORY})
        QUALIFY row_number() OVER (PARTITION BY {PURCHASE_KEY_SQL} ORDER BY version, id, city) = 1)
    SELECT * FROM {gold("purchases")}"""

FILE_LEDGER = f"""
    SELECT file_name, count(good.line_no) AS accepted_lines, count(bad.line_no) AS rejected_lines,
           coalesce({total("amount")}, 0) AS accepted_amount, max(order_date) AS last_order_date
    FROM order_file_lines
    LEFT JOIN ({PARSED_ORDERS}) good USING (file_name, line_no)
    LEFT JOIN ({MALFORMED_LINES}) bad USING (file_name, line_no)
    GROUP BY file_name"""

CURRENT_ORDERS = """
    SELECT id, unnest(list_reduce(
        list(struct_pack(customer_id, order_date, amount, city, row_id, updates := 0::BIGINT)
             ORDER BY row_id),
        lambda kept, sent: if(sent.amount <> kept.amount OR sent.order_date <> kept.order_date,
                              struct_update(sent, updates := kept.updates + 1), kept)))
    FROM incoming_orders WHERE id IS NOT NULL GROUP BY id"""

STREAMED_PURCHASES = f"""
    SELECT {ORDER_COLUMNS_SQL}, month(order_date)::INT AS order_month, year(order_date)::INT AS order_year
    FROM {_FIRST_ARRIVALS}"""

COMPLETE_ORDER_METRICS = "SELECT * FROM " + metrics(
    f"(FROM incoming_orders WHERE {IS_COMPLETE})"
)

HOURLY_QUALITY = """
    SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) AS arrived_rows,
           count(*) - count(id) AS null_id, count(*) - count(customer_id) AS null_customer_id,
           count(*) - count(order_date) AS null_order_date,
           count(*) FILTER (isfinite(amount) IS NOT TRUE) AS null_amount,
           count(*) - count(city) AS null_city,
           count(*) FILTER (NOT complete) AS dropped_rows,
           count(*) FILTER (complete AND amount <= 0) AS failed_amount
    FROM (
        SELECT *, id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
                  AND isfinite(amount) IS TRUE AND city IS NOT NULL AS complete
        FROM incoming_orders)
    GROUP BY hour_start"""

CITY_DAILY_REVENUE = f"""
    SELECT order_date, city, count(*) AS total_orders, {total("amount")} AS revenue,
           count(*) FILTER (late) AS late_orders, {total("if(late, amount, 0)")} AS late_revenue
    FROM (SELECT *, arrived_at::DATE - order_date > 3 AS late FROM {_FIRST_ARRIVALS})
    WHERE {_IS_PURCHASE} GROUP BY order_date, city"""

RESCORED_CUSTOMERS = f"""
    WITH gained AS (
        SELECT {ORDER_COLUMNS_SQL} FROM {_FIRST_ARRIVALS} n
        ANTI JOIN bronze_orders b ON {null_safe_equals_sql("n", "b", PURCHASE_KEY_SQL)}),
    purchases AS (SELECT {ORDER_COLUMNS_SQL} FROM {SILVER} UNION ALL FROM gained),
    buyers AS (
        FROM {gold("purchases")} g SEMI JOIN gained ON {null_safe_equals_sql("g", "gained", "customer_id, city")}
        WHERE {IS_SERVABLE})
    SELECT customer_id, city, total_orders, total_spent, avg_order_value, days_since_last_order,
           cluster_no
    FROM {nearest_centroid_sql("buyers")}"""

BAND_CROSSINGS = f"""
    WITH counted AS (
        FROM incoming_orders ANTI JOIN bronze_orders USING ({PURCHASE_KEY_SQL})
        WHERE {_IS_PURCHASE} AND city IS NOT NULL
        QUALIFY row_id = min(row_id) OVER (PARTITION BY {PURCHASE_KEY_SQL})),
    running AS (
        SELECT row_id, customer_id, city, {cents("amount")} AS step,
               coalesce({cents("total_spent")}, 0)
               + sum(step) OVER (PARTITION BY customer_id, city ORDER BY row_id) AS spent
        FROM counted LEFT JOIN {GOLD} USING (customer_id, city))
    SELECT row_id, customer_id, city, {value_band_sql("spent - step")} AS old_segment,
           {value_band_sql("spent")} AS new_segment, spent::DOUBLE AS total_spent
    FROM running WHERE old_segment <> new_segment"""

RECENCY_CHANGES = f"""
    WITH purchases AS (
        SELECT customer_id, city, order_date, DATE '-infinity' AS known_since FROM {SILVER}
        UNION ALL
        SELECT customer_id, city, order_date, arrived_at::DATE FROM {_FIRST_ARRIVALS} n
        ANTI JOIN bronze_orders b ON {null_safe_equals_sql("n", "b", PURCHASE_KEY_SQL)}),
    days AS (
        SELECT unnest(generate_series(
            min(arrived_at)::DATE - 1, max(arrived_at)::DATE, INTERVAL 1 DAY))::DATE AS as_of
        FROM incoming_orders),
    daily AS (
        SELECT as_of, customer_id, city, max(order_date) FILTER (known_since <= as_of) AS latest,
               CASE WHEN latest IS NULL THEN 'Absent' WHEN as_of - latest <= 90 THEN 'Active'
                    WHEN as_of - latest <= 365 THEN 'Warm' ELSE 'Inactive' END AS class
        FROM purchases, days WHERE customer_id IS NOT NULL GROUP BY as_of, customer_id, city)
    SELECT as_of, customer_id, city,
           lag(class) OVER (PARTITION BY customer_id, city ORDER BY as_of) AS old_class,
           class AS new_class, latest AS last_order_date
    FROM daily QUALIFY old_class <> new_class"""
