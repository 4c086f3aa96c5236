"""Expected results for the exact reports, in DuckDB SQL."""

from ordermill.queries.inputs_sql import (
    GOLD,
    GOLD_AFTER_MERGE,
    IS_SERVABLE,
    SILVER,
    AS_OF_SQL,
    value_band_sql,
    cents,
    null_safe_equals_sql,
    total,
)

CITY_LEADERS = f"""
    SELECT city, customer_id, city_rank, total_spent, customer_segment
    FROM {GOLD} WHERE city IS NOT NULL AND total_spent IS NOT NULL AND city_rank <= 10"""

CITY_SCORECARD = f"""
    SELECT city, count(*) FILTER (customer_segment = 'High Value') AS high_value,
           count(*) FILTER (customer_segment = 'Medium Value') AS medium_value,
           count(*) FILTER (customer_segment = 'Low Value') AS low_value,
           sum(total_orders)::BIGINT AS total_orders,
           coalesce({total("total_spent")}, 0) AS revenue,
           rank() OVER (ORDER BY revenue DESC)::INT AS revenue_rank
    FROM {GOLD} GROUP BY city"""

MONTHLY_CITY_REVENUE = f"""
    SELECT order_year, order_month, city, count(*) AS total_orders,
           count(DISTINCT customer_id) AS customer_count, coalesce({total("amount")}, 0) AS revenue,
           rank() OVER (PARTITION BY order_year, order_month ORDER BY revenue DESC)::INT
               AS revenue_rank
    FROM {SILVER} WHERE order_date IS NOT NULL GROUP BY order_year, order_month, city"""

CUSTOMERS_ACROSS_CITIES = f"""
    SELECT *, {value_band_sql("total_spent")} AS customer_segment,
           rank() OVER (ORDER BY total_spent DESC)::INT AS overall_rank
    FROM (
        SELECT customer_id, count(*) AS city_count,
               first(city ORDER BY total_spent DESC, city) AS main_city,
               sum(total_orders)::BIGINT AS total_orders, {total("total_spent")} AS total_spent,
               max(last_order_date) AS last_order_date
        FROM {GOLD} WHERE customer_id IS NOT NULL GROUP BY customer_id)"""

BAND_TRANSITIONS = f"""
    SELECT coalesce(o.customer_segment, 'Absent') AS old_segment,
           coalesce(n.customer_segment, 'Absent') AS new_segment, count(*) AS customer_count,
           sum(coalesce({cents("n.total_spent")}, 0)
               - coalesce({cents("o.total_spent")}, 0))::DOUBLE AS spend_change
    FROM {GOLD} o FULL JOIN {GOLD_AFTER_MERGE} n ON {null_safe_equals_sql("o", "n", "customer_id, city")}
    GROUP BY old_segment, new_segment"""

LAYERS_BY_CITY = f"""
    SELECT city,
           count(*) FILTER (layer = 'bronze') AS bronze_rows,
           coalesce({total("if(layer = 'bronze', amount, 0)")}, 0) AS bronze_amount,
           count(*) FILTER (layer = 'silver') AS silver_rows,
           coalesce({total("if(layer = 'silver', amount, 0)")}, 0) AS silver_amount,
           count(*) FILTER (layer = 'gold') AS gold_rows,
           sum(orders)::BIGINT AS served_orders,
           coalesce({total("if(layer = 'served', amount, 0)")}, 0) AS served_amount
    FROM (
        SELECT city, 'bronze' AS layer, amount, 0 AS orders FROM bronze_orders
        UNION ALL SELECT city, 'silver', amount, 0 FROM {SILVER}
        UNION ALL SELECT city, 'gold', 0, 0 FROM {GOLD}
        UNION ALL SELECT city, 'served', total_spent, total_orders FROM {GOLD} WHERE {IS_SERVABLE})
    GROUP BY city"""

SPELLING_VARIANTS = f"""
    WITH keyed AS (
        SELECT *, nfc_normalize(lower(trim(city, ' '))) AS city_key,
               count(customer_id) OVER (PARTITION BY city_key, customer_id) > 1 AS split
        FROM {GOLD} WHERE city IS NOT NULL),
    spellings AS (
        SELECT city_key, city, count(customer_id) AS customer_count,
               count(*) FILTER (split) AS split_customers,
               coalesce({total("total_spent")}, 0) AS revenue
        FROM keyed GROUP BY city_key, city),
    keys AS (
        SELECT city_key, count(DISTINCT customer_id) AS key_customers,
               coalesce({total("total_spent")}, 0) AS key_revenue
        FROM keyed GROUP BY city_key HAVING count(DISTINCT city) > 1)
    SELECT city_key, city,
           first(city) OVER (PARTITION BY city_key ORDER BY customer_count DESC, city) AS main_city,
           customer_count, split_customers, revenue, key_customers, key_revenue
    FROM spellings JOIN keys USING (city_key)"""

COHORT_RETENTION = f"""
    WITH orders AS (
        SELECT *, date_trunc('month', order_date)::DATE AS month,
               min(month) OVER (PARTITION BY customer_id) AS cohort_month
        FROM {SILVER} WHERE customer_id IS NOT NULL AND order_date <= {AS_OF_SQL}),
    sizes AS (
        SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM orders GROUP BY 1)
    SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_size,
           count(DISTINCT customer_id) AS active_customers,
           active_customers / cohort_size AS retention, coalesce({total("amount")}, 0) AS revenue,
           sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month) / cohort_size
               AS spend_per_customer
    FROM orders JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_size"""
