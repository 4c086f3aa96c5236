"""The validate task: a quality gate that blocks invalid gold data from the model and consumers."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from ordermill.operators.quality import (
    build_check_report,
    find_schema_errors,
    find_violating_rows,
)
from ordermill.plans.versions import resolve_run_version
from ordermill.sources.frames import create_small_dataframe
from ordermill.sources.tables import Version
from ordermill.sources.warehouse import Warehouse

TASK = "validate"

# Quality gate stages, in evaluation order.
STAGES = ("row_count", "schema", "nulls", "ranges")


class ValidationResult(NamedTuple):
    """Quality gate result, with the first failed stage (if any) and its failure reason."""

    gold_row_count: int
    failed_stage: str | None = None
    fail_reason: str | None = None

    def stages(self, spark: SparkSession) -> DataFrame:
        """Return one row per stage with its status: passed, failed, or skipped after a failure."""
        rows = []
        status = "passed"
        for stage_no, stage in enumerate(STAGES, start=1):
            if stage == self.failed_stage:
                rows.append(
                    (stage_no, stage, "failed", self.fail_reason, self.gold_row_count)
                )
                status = "skipped"
            else:
                rows.append((stage_no, stage, status, None, self.gold_row_count))
        return create_small_dataframe(
            spark,
            rows,
            "stage_no int, stage string, status string, fail_reason string, gold_row_count bigint",
        )


class QualityGateError(ValueError):
    """Raised when gold fails the quality gate, blocking all downstream tasks."""

    def __init__(self, result: ValidationResult):
        super().__init__(result.fail_reason)
        self.verdict = result


def evaluate_quality_gate(
    gold_df: DataFrame, max_null_rate: float = 0.0
) -> ValidationResult:
    """Run all checks in one pass and report the failure reasons for the first failing stage.

    Each column may have a null rate of up to `max_null_rate`.
    """
    schema_errors = find_schema_errors(gold_df.schema)

    def format_failure_reason(check: Row) -> str:
        match check.check_kind:
            case "row_count":
                return f"{check.subject} is empty"
            case "schema":
                return schema_errors[check.subject]
            case "nulls":
                return (
                    f"{check.subject} has {check.violations} nulls ({check.rate:.2%})"
                )
            case _:
                return f"{check.subject} — {check.violations} violations"

    def is_within_null_threshold(check: Row) -> bool:
        return check.check_kind == "nulls" and check.rate <= max_null_rate

    checks = build_check_report(gold_df).collect()
    failures = [
        check
        for check in checks
        if check.violations and not is_within_null_threshold(check)
    ]
    for stage in STAGES:
        if reasons := [
            format_failure_reason(check)
            for check in failures
            if check.check_kind == stage
        ]:
            return ValidationResult(checks[0].checked_rows, stage, "; ".join(reasons))
    return ValidationResult(checks[0].checked_rows)


def validate(
    warehouse: Warehouse, run_id: str, max_null_rate: float = 0.0
) -> ValidationResult:
    """Validate the run's gold version. On failure, record metrics and raise `QualityGateError`."""
    version = resolve_run_version(warehouse.gold, run_id)
    gold_df = warehouse.gold.read(version)
    result = evaluate_quality_gate(gold_df, max_null_rate)
    metrics = {
        "gold_version": version.number,
        "failed_stage": result.failed_stage,
        "gold_row_count": result.gold_row_count,
        "total_amount": version.counts.get("total_amount"),
        "fail_reason": result.fail_reason,
    }
    if result.failed_stage:
        warehouse.metrics.record(run_id, TASK, status="failed", **metrics)
        raise QualityGateError(result)
    band_counts = dict(gold_df.groupBy("customer_segment").count().collect())
    warehouse.metrics.record(
        run_id, TASK, status="success", band_distribution=band_counts, **metrics
    )
    return result


def get_validated_gold_version(warehouse: Warehouse, run_id: str) -> Version | None:
    """Return the run's validated gold version, if any. Re-raise a recorded gate failure."""
    metrics = warehouse.metrics.values(run_id, TASK)
    if metrics.get("failed_stage"):
        raise QualityGateError(
            ValidationResult(*map(metrics.get, ValidationResult._fields))
        )
    return (
        warehouse.gold.version(metrics["gold_version"])
        if "gold_version" in metrics
        else None
    )


def report_quality(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Run all checks on gold and record the results as run metrics. Violations do not raise."""
    report_df = build_check_report(warehouse.gold.read()).drop("checked_rows")
    checks = report_df.collect()
    violation_counts = {
        f"{kind}: {subject}": violations for kind, subject, violations, *_ in checks
    }
    warehouse.metrics.record(run_id, "quality_report", **violation_counts)
    return create_small_dataframe(warehouse.spark, checks, report_df.schema.toDDL())


def write_violations(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Overwrite the gold_violations table with the gold rows that fail a check."""
    table = warehouse.table("gold_violations")
    return table.read(
        table.overwrite(find_violating_rows(warehouse.gold.read()), run_id)
    )
