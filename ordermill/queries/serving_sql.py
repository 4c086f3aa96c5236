"""Expected API responses and dashboard tiles, in DuckDB SQL."""

from ordermill.queries.inputs_sql import GOLD, IS_SERVABLE, total
from ordermill.queries.ml_sql import CUSTOMER_SEGMENTS

_RANKED = f"""(
    SELECT *, row_number() OVER (ORDER BY total_spent DESC, customer_id, city) AS position,
           row_number() OVER (PARTITION BY city ORDER BY total_spent DESC, customer_id)
               AS city_position
    FROM {GOLD} WHERE {IS_SERVABLE})"""

REQUESTED_PAGES = f"""
    WITH ranked AS MATERIALIZED {_RANKED},
    asked AS (
        SELECT request_id, nullif(city, '') AS wanted_city,
               coalesce(page_offset, 0) + unnest(generate_series(1, coalesce(page_limit, 10)))
                   AS wanted
        FROM api_requests
        WHERE endpoint = 'top-customers'
          AND coalesce(page_limit, 10) BETWEEN 1 AND 100 AND coalesce(page_offset, 0) >= 0)
    SELECT request_id, position, customer_id, city, total_spent
    FROM asked JOIN ranked ON wanted = position WHERE wanted_city IS NULL
    UNION ALL
    SELECT request_id, city_position, customer_id, city, total_spent
    FROM asked JOIN ranked ON wanted = city_position AND wanted_city = city"""

REJECTED_REQUESTS = """
    SELECT request_id, page_limit, page_offset,
           if(page_limit NOT BETWEEN 1 AND 100, 'limit_out_of_range', 'negative_offset') AS reason
    FROM api_requests
    WHERE endpoint = 'top-customers' AND (page_limit NOT BETWEEN 1 AND 100 OR page_offset < 0)"""

_SEGMENT_SIZES = f"""(
    SELECT customer_cluster, count(*) AS customer_count FROM ({CUSTOMER_SEGMENTS}) GROUP BY ALL)"""

REQUESTED_SEGMENT_SIZES = f"""
    SELECT request_id, customer_cluster, customer_count
    FROM api_requests JOIN {_SEGMENT_SIZES} ON coalesce(cluster_label, '') IN ('', customer_cluster)
    WHERE endpoint = 'customer-segments'"""

REQUESTED_PROFILES = f"""
    SELECT request_id, p.customer_id IS NOT NULL AS found, r.customer_id, p.* EXCLUDE (customer_id)
    FROM api_requests r
    LEFT JOIN (
        FROM ({CUSTOMER_SEGMENTS})
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY city) = 1
    ) p ON p.customer_id = r.customer_id
    WHERE endpoint = 'customer'"""

CITY_REVENUE = f"""
    SELECT city, {total("total_spent")} AS revenue FROM {GOLD} WHERE {IS_SERVABLE} GROUP BY city"""

SPEND_RANKING = f"""
    SELECT position, (position + 99) // 100 AS page_no,
           city_position, (city_position + 99) // 100 AS city_page_no,
           customer_id, city, total_spent
    FROM {_RANKED}"""

LEADERBOARD = f"""
    SELECT position::INT AS position, customer_id, city, total_orders, total_spent, last_order_date
    FROM {_RANKED} WHERE position <= 10"""

RECENCY_DISTRIBUTION = f"""
    SELECT CASE WHEN days_since_last_order <= 90 THEN 'Active'
                WHEN days_since_last_order <= 365 THEN 'Warm'
                WHEN days_since_last_order > 365 THEN 'Inactive'
                ELSE 'Unknown' END AS recency_class,
           count(*) AS customer_count, count(*) / sum(count(*)) OVER () AS share
    FROM {GOLD} GROUP BY recency_class"""

REPORT_TILES = f"""
    SELECT tile,
           row_number() OVER (PARTITION BY tile ORDER BY value DESC, customer_id, label)::INT
               AS position,
           label, customer_id, value
    FROM (
        SELECT 'top_customers' AS tile, city AS label, customer_id, total_spent AS value
        FROM ({LEADERBOARD})
        UNION ALL SELECT 'revenue_by_city', city, NULL, revenue FROM ({CITY_REVENUE})
        UNION ALL
        SELECT 'recency', recency_class, NULL, customer_count FROM ({RECENCY_DISTRIBUTION})
        UNION ALL
        SELECT 'segments', customer_cluster, NULL, customer_count FROM {_SEGMENT_SIZES})"""
