"""Expected results for the gold data quality checks, in DuckDB SQL."""

from ordermill.queries.inputs_sql import GOLD

# Row-level checks as (kind, subject, predicate that matches violating rows).
_ROW_CHECKS = (
    ("nulls", "customer_id", "customer_id IS NULL"),
    ("nulls", "city", "city IS NULL"),
    ("nulls", "total_spent", "total_spent IS NULL"),
    ("nulls", "total_orders", "total_orders IS NULL"),
    ("ranges", "total_spent must be > 0", "total_spent <= 0"),
    ("ranges", "total_orders must be > 0", "total_orders <= 0"),
    ("ranges", "avg_order_value must be > 0", "avg_order_value <= 0"),
    ("ranges", "city_rank must be >= 1", "city_rank < 1"),
    ("ranges", "overall_rank must be >= 1", "overall_rank < 1"),
    (
        "ranges",
        "customer_segment must be valid",
        "customer_segment NOT IN ('High Value', 'Medium Value', 'Low Value')",
    ),
)

_ROW_CHECK_RESULTS = " UNION ALL ".join(
    f"""SELECT {index} AS check_no, '{kind}' AS check_kind, '{subject}' AS subject,
               count(*) FILTER ({predicate}) AS violations, violations / nullif(count(*), 0) AS rate
        FROM gold""" for index, (kind, subject, predicate) in enumerate(_ROW_CHECKS)
)

_CHECKS = f"""(
    {_ROW_CHECK_RESULTS}
    UNION ALL SELECT 0, 'row_count', 'gold_orders', (count(*) = 0)::BIGINT, NULL FROM gold
    UNION ALL SELECT 0, 'schema', unnest([
        'customer_id', 'city', 'total_orders', 'total_spent', 'avg_order_value',
        'days_since_last_order', 'customer_segment', 'city_rank', 'overall_rank']), 0, NULL)"""

# Quality gate subquery. Requires a relation named gold to be in scope.
GATE = f"""(
    SELECT stage_no, stage,
           CASE WHEN stage_no > min(if(reasons IS NULL, NULL, stage_no)) OVER () THEN 'skipped'
                WHEN reasons IS NULL THEN 'passed' ELSE 'failed' END AS status,
           if(status = 'failed', reasons, NULL) AS fail_reason,
           (SELECT count(*) FROM gold) AS gold_row_count
    FROM (
        SELECT list_position(['row_count', 'schema', 'nulls', 'ranges'], check_kind) AS stage_no,
               check_kind AS stage,
               string_agg(CASE check_kind
                   WHEN 'row_count' THEN 'gold_orders is empty'
                   WHEN 'nulls' THEN printf('%s has %d nulls (%.2f%%)',
                                            subject, violations, rate * 100)
                   ELSE subject || ' — ' || violations || ' violations' END,
                   '; ' ORDER BY check_no) FILTER (violations > 0) AS reasons
        FROM {_CHECKS} GROUP BY check_kind))"""

GATE_STAGES = f"WITH gold AS MATERIALIZED {GOLD} SELECT * FROM {GATE}"

CHECK_RESULTS = f"""
    WITH gold AS MATERIALIZED {GOLD}
    SELECT * EXCLUDE (check_no), violations = 0 AS passed FROM {_CHECKS}"""

VIOLATING_ROWS = f"WITH gold AS MATERIALIZED {GOLD} " + " UNION ALL ".join(
    f"""SELECT customer_id, city, '{subject}{" is null" * (kind == "nulls")}' AS broken_check,
               total_orders, total_spent
        FROM gold WHERE {predicate}"""
    for kind, subject, predicate in _ROW_CHECKS
)

BAND_DISTRIBUTION = f"""
    SELECT customer_segment, count(*) AS customer_count, count(*) / sum(count(*)) OVER () AS share
    FROM {GOLD} GROUP BY customer_segment"""
