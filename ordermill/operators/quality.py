"""Data quality checks for the gold table and row-level expectations for orders."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.functions import money
from ordermill.functions.bands import VALUE_LABELS
from ordermill.sources.schemas import CUSTOMER_KEY, GOLD, ORDER_COLUMNS


class RowCheck(NamedTuple):
    """A check on one gold column. `broken` is the SQL predicate that matches invalid values."""

    kind: str
    subject: str
    column: str
    broken: str

    def is_broken(self) -> Column:
        return F.expr(f"{self.column} {self.broken}")

    @property
    def wording(self) -> str:
        return f"{self.column} is null" if self.kind == "nulls" else self.subject


def _build_range_check(column: str, requirement: str, violation_sql: str) -> RowCheck:
    return RowCheck("ranges", f"{column} must be {requirement}", column, violation_sql)


# The gold columns whose presence and type are checked.
CHECKED_COLUMNS = tuple(name for name in GOLD.names if name != "last_order_date")

# Not-null constraints and business rules for gold. Nulls do not violate the business rules.
ROW_CHECKS = (
    *(
        RowCheck("nulls", column, column, "IS NULL")
        for column in ("customer_id", "city", "total_spent", "total_orders")
    ),
    _build_range_check("total_spent", "> 0", "<= 0"),
    _build_range_check("total_orders", "> 0", "<= 0"),
    _build_range_check("avg_order_value", "> 0", "<= 0"),
    _build_range_check("city_rank", ">= 1", "< 1"),
    _build_range_check("overall_rank", ">= 1", "< 1"),
    _build_range_check("customer_segment", "valid", f"NOT IN {VALUE_LABELS}"),
)

# Row-level expectations for orders. Failing rows are counted but never dropped.
EXPECTATIONS = {
    "valid_amount": "amount > 0",
    "valid_customer": "customer_id IS NOT NULL",
}


def find_schema_errors(schema: StructType) -> dict[str, str]:
    """Return an error for each checked column that is missing or mistyped. Ignore extra columns."""
    actual = {field.name: field.dataType.simpleString() for field in schema}
    errors = {}
    for name in CHECKED_COLUMNS:
        expected = GOLD[name].dataType.simpleString()
        if name not in actual:
            errors[name] = f"{name} is missing"
        elif actual[name] != expected:
            errors[name] = f"{name} is {actual[name]}, not {expected}"
    return errors


def build_check_report(gold: DataFrame) -> DataFrame:
    """Report each check's violations out of `checked_rows`, in a single pass over gold.

    Row checks on a missing or mistyped column cannot be evaluated, so their results are null.
    """
    schema_errors = find_schema_errors(gold.schema)
    counts = gold.selectExpr(
        "count(*) AS checked_rows",
        *(
            (
                f"bigint(NULL) AS check_{i}"
                if check.column in schema_errors
                else f"count_if({check.column} {check.broken}) AS check_{i}"
            )
            for i, check in enumerate(ROW_CHECKS)
        ),
    )

    checks = [
        ("row_count", "gold_orders", "checked_rows = 0"),
        *(("schema", name, name in schema_errors) for name in CHECKED_COLUMNS),
        *(
            (check.kind, check.subject, f"check_{i}")
            for i, check in enumerate(ROW_CHECKS)
        ),
    ]
    stack_args = ", ".join(
        f"'{kind}', '{subject}', bigint({sql})" for kind, subject, sql in checks
    )
    stack_sql = (
        f"stack({len(checks)}, {stack_args}) AS (check_kind, subject, violations)"
    )
    rate_sql = "if(check_kind IN ('nulls', 'ranges'), try_divide(violations, checked_rows), NULL)"
    return counts.selectExpr("checked_rows", stack_sql).selectExpr(
        "*", f"{rate_sql} AS rate", "violations = 0 AS passed"
    )


def find_violating_rows(gold: DataFrame) -> DataFrame:
    """Return one row per gold row and failed check."""
    failed_checks = F.array(
        *(F.when(check.is_broken(), check.wording) for check in ROW_CHECKS)
    )
    has_violation = " OR ".join(
        f"{check.column} {check.broken}" for check in ROW_CHECKS
    )
    return gold.where(has_violation).select(
        *CUSTOMER_KEY,
        F.explode(F.array_compact(failed_checks)).alias("broken_check"),
        "total_orders",
        "total_spent",
    )


def compute_distribution(df: DataFrame, label: Column, output_col: str) -> DataFrame:
    """Compute the count and share of rows for each value of a low-cardinality label."""
    counts = df.groupBy(label.alias(output_col)).agg(
        F.count("*").alias("customer_count")
    )
    counts_with_total = counts.agg(
        F.collect_list(F.struct(output_col, "customer_count")).alias("labels"),
        F.sum("customer_count").alias("total"),
    )
    return counts_with_total.select(F.inline("labels"), "total").selectExpr(
        output_col, "customer_count", "customer_count / total AS share"
    )


def band_distribution(gold: DataFrame) -> DataFrame:
    """Compute the distribution of gold rows across the value bands."""
    return compute_distribution(gold, F.col("customer_segment"), "customer_segment")


def filter_complete_orders(orders: DataFrame) -> DataFrame:
    """Keep orders that have all five fields. A non-finite amount counts as missing."""
    return orders.withColumn("amount", money.finite_or_null("amount")).dropna(
        subset=ORDER_COLUMNS
    )


def gate_failure_reason() -> Column:
    """Return why an order could fail gold's quality gate: missing fields or non-positive amount."""
    fields = (
        money.finite_or_null(name) if name == "amount" else F.col(name)
        for name in ORDER_COLUMNS
    )
    is_incomplete = F.greatest(*map(F.isnull, fields))
    return F.when(is_incomplete, "incomplete").when(
        F.col("amount") <= 0, "non_positive_amount"
    )


def expectation_counts(row_filter: str = "true") -> dict[str, Column]:
    """Build pass and fail count aggregates per expectation, over rows matching `row_filter`."""
    counts = {}
    for name, condition in EXPECTATIONS.items():
        counts[f"{name}_passed"] = F.expr(
            f"count_if({row_filter} AND ({condition}) IS TRUE)"
        )
        counts[f"{name}_failed"] = F.expr(
            f"count_if({row_filter} AND ({condition}) IS NOT TRUE)"
        )
    return counts


def build_expectation_report(orders: DataFrame) -> DataFrame:
    """Count passed and failed rows per expectation, before and after dropping incomplete orders."""
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in ORDER_COLUMNS)
    datasets = {
        "bronze": expectation_counts(),
        "validated": expectation_counts(is_complete),
    }

    def build_entry(dataset: str, counts: Mapping[str, Column], name: str) -> Column:
        return F.struct(
            F.lit(dataset).alias("dataset"),
            F.lit(name).alias("expectation"),
            counts[f"{name}_passed"].alias("passed_rows"),
            counts[f"{name}_failed"].alias("failed_rows"),
        )

    entries = [
        build_entry(*dataset, name)
        for dataset in datasets.items()
        for name in EXPECTATIONS
    ]
    cleaned_orders = orders.withColumn("amount", money.finite_or_null("amount"))
    return cleaned_orders.agg(F.array(*entries).alias("entries")).select(
        F.inline("entries")
    )
