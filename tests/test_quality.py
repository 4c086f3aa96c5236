"""Tests for each stage of the quality gate, using deliberately corrupted gold data."""

import pytest
from pyspark.sql import functions as F

from ordermill.plans.validate import (
    ValidationResult,
    evaluate_quality_gate,
    report_quality,
)
from ordermill.sources.schemas import GOLD
from tests.compare import collect_rows
from tests.samples import SHOP_GOLD, frame


@pytest.fixture
def gold(spark):
    return frame(spark, SHOP_GOLD, GOLD)


def corrupt_columns(gold, **expressions):
    return gold.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def test_allows_extra_columns_and_nulls_in_optional_columns(gold):
    null_expressions = {"city_rank": "int(NULL)", "customer_segment": "string(NULL)"}
    assert evaluate_quality_gate(
        corrupt_columns(gold, note="'extra'", **null_expressions)
    ) == ValidationResult(9)


def test_empty_gold_fails_before_schema_check(gold):
    assert evaluate_quality_gate(gold.drop("city").limit(0)) == ValidationResult(
        0, "row_count", "gold_orders is empty"
    )


def test_schema_check_reports_all_missing_columns_and_type_mismatches(gold):
    result = evaluate_quality_gate(
        corrupt_columns(gold.drop("city"), total_spent="'a lot'")
    )
    assert result == ValidationResult(
        9, "schema", "city is missing; total_spent is string, not double"
    )


def test_null_check_failure_skips_range_checks(spark, gold):
    result = evaluate_quality_gate(
        corrupt_columns(gold, city="nullif(city, 'Ashby')", city_rank="0")
    )
    assert result == ValidationResult(9, "nulls", "city has 3 nulls (33.33%)")
    statuses = [row[2] for row in collect_rows(result.stages(spark))]
    assert statuses == ["passed", "passed", "failed", "skipped"]


def test_each_violated_rule_reports_a_reason(gold):
    invalid_df = corrupt_columns(
        gold,
        total_spent="total_spent - 600",
        overall_rank="overall_rank - 1",
        customer_segment="if(city = 'Corwen', 'VIP', customer_segment)",
    )
    assert evaluate_quality_gate(invalid_df).fail_reason.split("; ") == [
        "total_spent must be > 0 — 4 violations",
        "overall_rank must be >= 1 — 1 violations",
        "customer_segment must be valid — 3 violations",
    ]


def test_allows_nulls_up_to_max_null_rate(gold):
    one_third_null_df = corrupt_columns(gold, city="nullif(city, 'Ashby')")
    assert evaluate_quality_gate(
        one_third_null_df, max_null_rate=1 / 3
    ) == ValidationResult(9)
    assert (
        evaluate_quality_gate(one_third_null_df, max_null_rate=0.33).failed_stage
        == "nulls"
    )


def test_quality_report_is_recorded_in_run_metrics(warehouse, gold):
    warehouse.gold.overwrite(corrupt_columns(gold, city="nullif(city, 'Ashby')"), "run")
    report_quality(warehouse, "run")
    metrics = warehouse.metrics.values("run", "quality_report")
    assert len(metrics) == 20
    assert {check: count for check, count in metrics.items() if count} == {
        "nulls: city": 3
    }
