"""CLI with one subcommand per job, task and lookup. Results are printed as JSON lines."""

import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from ordermill.functions.bands import DEFAULT_SPEND_THRESHOLDS, SpendThresholds
from ordermill.plans import bronze, declarative, deliveries, orders_job, publish
from ordermill.plans.ingest import ingest
from ordermill.plans.refresh import refresh_gold
from ordermill.plans.segment import publish_segments, run_segmentation
from ordermill.plans.transform import backfill_gold, month_ends_before, transform
from ordermill.plans.validate import (
    QualityGateError,
    report_quality,
    write_violations,
    validate,
)
from ordermill.plans.versions import SupersededError, diff_versions
from ordermill.reports.catalogue import ANALYSES
from ordermill.reports.merge_audits import ignored_changes, merge_conflicts
from ordermill.serving import lookups
from ordermill.serving.questions import answer_questions
from ordermill.session import get_session
from ordermill.sources import schemas
from ordermill.sources.frames import create_small_dataframe
from ordermill.sources.scratch import measure_size
from ordermill.sources.tables import NotCommittedError
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming import (
    csv_files,
    customers,
    figures,
    medallion,
    orders,
    recency,
)
from ordermill.streaming.runner import read_order_stream

Command = Callable[[Warehouse, Namespace], None]

_ORDER_STREAMS = {
    "current-orders": orders.stream_current_orders,
    "purchases": orders.stream_purchases,
    "customer-metrics": figures.stream_customer_metrics,
    "hourly-quality": figures.stream_hourly_quality,
    "daily-revenue": figures.stream_daily_revenue,
    "recency-changes": recency.stream_recency_changes,
}

_OPTIONS = {
    "--landing": {"required": True, "help": "the folder of CSV files"},
    "--incoming": {
        "required": True,
        "help": "the Parquet file or folder of incoming orders",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the day that counts as today (yyyy-mm-dd)",
    },
    "--run-id": {
        "help": "names the run; give an earlier one to resume it (default: the time)"
    },
    "--strict": {
        "action": "store_true",
        "help": "also quarantine orders that would fail the gate",
    },
    "--null-safe": {
        "action": "store_true",
        "help": "let null match null in the merge keys",
    },
    "--bands": {
        "type": lambda text: SpendThresholds(*map(float, text.split(","))),
        "default": DEFAULT_SPEND_THRESHOLDS,
        "help": "the spend above which a customer is of high and of medium value, as in 1200,600",
    },
    "--max-null-rate": {
        "type": float,
        "default": 0.0,
        "help": "the share of nulls that may pass",
    },
    "--hold-last": {
        "action": "store_true",
        "help": "merge a delivery only once the next begins",
    },
    "--max-rows": {"type": int, "default": 10_000, "help": "the most rows to print"},
    "--every": {
        "help": "keep running and look for input this often, such as '1 minute'"
    },
    "--files-per-batch": {"type": int, "help": "the most files in one micro-batch"},
    "--months": {"type": int, "default": 12, "help": "how many month ends to go back"},
    "--city": {"help": "only this city, spelt exactly"},
    "--cluster": {"help": "only this cluster, such as 'High Value'"},
    "--limit": {
        "type": int,
        "default": lookups.DEFAULT_LIMIT,
        "help": "the page size, 1 to 100",
    },
    "--offset": {"type": int, "default": 0, "help": "the rows to skip"},
    "--all-cities": {
        "action": "store_true",
        "help": "one row for each of the customer's cities",
    },
    "--into": {"help": "store the result as this table instead of printing it"},
    "--since": {
        "type": int,
        "required": True,
        "help": "the number of the earlier version",
    },
    "analysis": {"choices": list(ANALYSES)},
    "statement": {"help": "a query over the tables by their names"},
    "customer_id": {"type": int},
    "job": {"choices": ["layers", "scores", "band-crossings", *_ORDER_STREAMS]},
    "question": {"nargs": "+"},
    "table": {"help": "the name of a table, such as bronze_orders"},
    "path": {"help": "an unpartitioned Parquet file or folder"},
}

_JOB_OPTIONS = ("--strict", "--null-safe", "--bands", "--max-null-rate")
_STREAM_OPTIONS = ("--every", "--files-per-batch")

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


class CommandError(Exception):
    """An error reported with a message and exit status 1, without a traceback."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command using the Spark session provided by the environment."""
    args = _build_parser().parse_args(argv)
    spark = get_session(f"ordermill {args.command}")
    try:
        if args.schema:
            args.run(
                Warehouse.in_catalog(spark, args.catalog, args.schema, args.warehouse),
                args,
            )
        else:
            args.run(Warehouse(spark, args.warehouse), args)
    except (CommandError, NotCommittedError, QualityGateError, SupersededError) as exc:
        print(f"ordermill {args.command}: {exc}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ordermill", description="Order analytics on Spark.")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    now = datetime.now(UTC)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--warehouse", required=True, help="the location of the tables"
        )
        subparser.add_argument(
            "--schema", help="keep the tables in this schema, readable by name"
        )
        subparser.add_argument(
            "--catalog", default="spark_catalog", help="the schema's catalog"
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        # A stream may run for days, so it resolves the current date as it runs.
        as_of = None if name == "stream" else now.date()
        subparser.set_defaults(
            run=handler, as_of=as_of, run_id=f"{now:%Y%m%dT%H%M%S.%f}"
        )
    return parser


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _to_json_lines(df: DataFrame) -> DataFrame:
    return df.selectExpr("to_json(struct(*), map('ignoreNullFields', 'false'))")


def _print_rows(df: DataFrame) -> None:
    for (line,) in _to_json_lines(df).toLocalIterator():
        print(line)


def _output_rows(df: DataFrame, warehouse: Warehouse, args: Namespace) -> None:
    if args.into:
        print(json.dumps(warehouse.table(args.into).overwrite(df, args.run_id).counts))
        return
    lines = _to_json_lines(df).take(args.max_rows + 1)
    if len(lines) > args.max_rows:
        raise CommandError(
            f"the result has more than {args.max_rows} rows; store it with --into"
        )
    for (line,) in lines:
        print(line)


@_register_command("run", "--landing", "--as-of", "--run-id", *_JOB_OPTIONS)
def _run(warehouse: Warehouse, args: Namespace) -> None:
    """Run the scheduled job: ingest, transform, validate, segment and report."""
    succeeded = orders_job.run_orders_job(
        warehouse, args.landing, args.as_of, args.run_id, **_get_job_settings(args)
    )
    _print_rows(orders_job.run_summary(warehouse, args.run_id))
    if not succeeded:
        raise CommandError(f"run {args.run_id} failed")


@_register_command("run-deliveries", "--incoming", *_JOB_OPTIONS)
def _run_deliveries(warehouse: Warehouse, args: Namespace) -> None:
    """Run the scheduled job once per delivery of typed orders, as of the delivery date."""
    incoming_df = _read_incoming(warehouse, args)
    runs = orders_job.run_per_delivery(
        warehouse, incoming_df, **_get_job_settings(args)
    )
    for run in runs:
        print(json.dumps(run._asdict(), default=str))
    if not all(run.succeeded for run in runs):
        raise CommandError("some runs failed")


@_register_command("ingest", "--landing", "--run-id", "--strict")
def _ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert the landed CSV files into bronze."""
    print(json.dumps(ingest(warehouse, args.landing, args.run_id, args.strict).counts))


@_register_command("transform", "--as-of", "--run-id", "--null-safe", "--bands")
def _transform(warehouse: Warehouse, args: Namespace) -> None:
    """Update silver and gold from bronze."""
    gold_version = transform(
        warehouse, args.as_of, args.run_id, args.null_safe, args.bands
    )
    print(json.dumps(gold_version.counts))


@_register_command("validate", "--run-id", "--max-null-rate")
def _validate(warehouse: Warehouse, args: Namespace) -> None:
    """Run the quality gate on gold; exit with status 1 if it fails."""
    _print_rows(
        validate(warehouse, args.run_id, args.max_null_rate).stages(warehouse.spark)
    )


@_register_command("quality", "--run-id")
def _quality(warehouse: Warehouse, args: Namespace) -> None:
    """Report all quality checks on gold and write the violating rows to gold_violations."""
    write_violations(warehouse, args.run_id)
    _print_rows(report_quality(warehouse, args.run_id))


@_register_command("segment", "--run-id")
def _segment(warehouse: Warehouse, args: Namespace) -> None:
    """Train and register a model, and publish customer_segments."""
    print(json.dumps(run_segmentation(warehouse, args.run_id).counts))


@_register_command("score", "--run-id")
def _score(warehouse: Warehouse, args: Namespace) -> None:
    """Publish customer_segments with the current model, without training."""
    print(json.dumps(publish_segments(warehouse, args.run_id).counts))


@_register_command("declarative", "--landing", "--run-id")
def _declarative(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the four datasets of the declarative job, and print its expectation counts."""
    declarative.refresh_datasets(warehouse, args.landing, args.run_id)
    print(json.dumps(warehouse.metrics.values(args.run_id, declarative.VALIDATED)))


@_register_command("audit-merge", "--incoming", "--run-id")
def _audit_merge(warehouse: Warehouse, args: Namespace) -> None:
    """Before a merge, write duplicate ids to merge_conflicts, lost updates to ignored_changes."""
    source = measure_size(_read_incoming(warehouse, args))
    audits = {"merge_conflicts": merge_conflicts, "ignored_changes": ignored_changes}
    for name, audit in audits.items():
        version = warehouse.table(name).overwrite(
            audit(warehouse.bronze.read(), source), args.run_id
        )
        print(json.dumps({"table": name} | version.counts))


@_register_command("merge-deliveries", "--incoming")
def _merge_deliveries(warehouse: Warehouse, args: Namespace) -> None:
    """Merge pending deliveries into bronze, committing one table version per delivery."""
    deliveries.merge_deliveries(warehouse.bronze, _read_incoming(warehouse, args))
    _print_rows(deliveries.read_delivery_log(warehouse.bronze))


@_register_command("refresh", "--incoming", "--as-of", "--run-id", "--bands")
def _refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Merge incoming orders into bronze and recompute gold for the affected customers."""
    source = measure_size(_read_incoming(warehouse, args))
    merge_result = bronze.merge_orders(
        warehouse.bronze, source, ["row_id"], args.run_id
    )
    changes_df = refresh_gold(
        warehouse, merge_result, args.as_of, args.run_id, args.bands
    )
    _print_rows(changes_df.groupBy("change_kind").count())


@_register_command("backfill", "--as-of", "--months", "--run-id")
def _backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill gold_history with month-end snapshots of gold."""
    dates = month_ends_before(args.as_of, args.months)
    version = backfill_gold(
        warehouse.gold_history, warehouse.silver.read(), dates, args.run_id
    )
    print(json.dumps(version.counts))


@_register_command("export-ranking", "--run-id")
def _export_ranking(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite ranking_export with the full spend ranking."""
    publish.export_ranking(warehouse, warehouse.segments.read(), args.run_id)


@_register_command(
    "stream", "job", "--incoming", "--as-of", "--bands", "--hold-last", *_STREAM_OPTIONS
)
def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job over incoming orders, resuming from its last checkpoint."""
    stream_df = read_order_stream(warehouse.spark, args.incoming, args.files_per_batch)
    if args.job == "layers":
        medallion.stream_layers(
            stream_df, warehouse, args.as_of, args.every, args.hold_last, args.bands
        )
    elif args.job == "scores":
        customers.stream_scores(
            stream_df, warehouse, as_of=args.as_of, every=args.every
        )
    elif args.job == "band-crossings":
        customers.stream_crossings(stream_df, warehouse, args.every, args.bands)
    else:
        _ORDER_STREAMS[args.job](stream_df, warehouse, args.every)


@_register_command("stream-files", "--landing", *_STREAM_OPTIONS)
def _stream_files(warehouse: Warehouse, args: Namespace) -> None:
    """Append orders from CSV files that have not been ingested yet."""
    csv_files.stream_files(warehouse, args.landing, args.every, args.files_per_batch)


@_register_command("top-customers", "--city", "--limit", "--offset")
def _top_customers(warehouse: Warehouse, args: Namespace) -> None:
    """Print a page of the spend ranking."""
    try:
        page = lookups.top_customers(
            warehouse.segments.read(), args.city, args.limit, args.offset
        )
    except ValueError as exc:
        raise CommandError(exc) from exc
    _print_rows(page)


@_register_command("customer-segments", "--cluster")
def _customer_segments(warehouse: Warehouse, args: Namespace) -> None:
    """Print the size of each cluster."""
    _print_rows(lookups.get_segment_counts(warehouse.segments.read(), args.cluster))


@_register_command("customer", "customer_id", "--all-cities")
def _customer(warehouse: Warehouse, args: Namespace) -> None:
    """Print a customer's profile; exit with status 1 if the customer is not found."""
    profile = lookups.get_customer_profile(
        warehouse.segments.read(), args.customer_id, args.all_cities
    )
    if profile.isEmpty():
        raise CommandError(f"there is no customer {args.customer_id}")
    _print_rows(profile)


@_register_command("revenue-by-city")
def _revenue_by_city(warehouse: Warehouse, _: Namespace) -> None:
    """Print revenue by city."""
    _print_rows(lookups.revenue_by_city(warehouse.segments.read()))


@_register_command("report")
def _report(warehouse: Warehouse, _: Namespace) -> None:
    """Print the dashboard report for the last run that published customer_segments."""
    _print_rows(
        publish.publish_report(warehouse, warehouse.segments.current().commit_id)
    )


@_register_command("ask", "question")
def _ask(warehouse: Warehouse, args: Namespace) -> None:
    """Answer plain-English questions, one per argument."""
    schema = "question_id bigint, question string"
    questions_df = create_small_dataframe(
        warehouse.spark, enumerate(args.question), schema
    )
    answers_df = answer_questions(
        questions_df, warehouse.gold.read(), warehouse.segments.read()
    )
    _print_rows(answers_df.orderBy("question_id").select("question", "answer"))


@_register_command("analyse", "analysis", "--as-of", "--into", "--max-rows", "--run-id")
def _analyse(warehouse: Warehouse, args: Namespace) -> None:
    """Run a city, customer, layer or model report against the warehouse tables."""
    _output_rows(ANALYSES[args.analysis](warehouse, args.as_of), warehouse, args)


@_register_command("sql", "statement", "--into", "--max-rows", "--run-id")
def _sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run a Spark SQL query over the current version of the tables."""
    warehouse.create_views()
    _output_rows(warehouse.spark.sql(args.statement), warehouse, args)


@_register_command("diff", "table", "--since", "--into", "--max-rows", "--run-id")
def _diff(warehouse: Warehouse, args: Namespace) -> None:
    """List the rows added to or removed from a table since an earlier version."""
    table = warehouse.table(args.table)
    _output_rows(
        diff_versions(table, table.version(args.since), table.current()),
        warehouse,
        args,
    )


@_register_command("adopt", "table", "path")
def _adopt(warehouse: Warehouse, args: Namespace) -> None:
    """Register existing Parquet data as a new table without copying it."""
    warehouse.table(args.table).adopt(
        args.path, warehouse.spark.read.parquet(args.path).schema
    )


@_register_command("compact", "table", "--run-id")
def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact a table into as few directories as possible, applying all corrections."""
    print(
        json.dumps(
            {"folders": len(warehouse.table(args.table).compact(args.run_id).paths)}
        )
    )


@_register_command("history", "table")
def _history(warehouse: Warehouse, args: Namespace) -> None:
    """Print a table's version history."""
    for version in warehouse.table(args.table).history():
        commit = {
            "version": version.number,
            "id": version.commit_id,
            "at": version.committed_at,
        }
        print(json.dumps(commit | version.counts))


@_register_command("metrics")
def _metrics(warehouse: Warehouse, _: Namespace) -> None:
    """Print the task metrics recorded across all runs."""
    _print_rows(warehouse.metrics.read().orderBy("recorded_at", "key"))


def _read_incoming(warehouse: Warehouse, args: Namespace) -> DataFrame:
    return warehouse.spark.read.schema(schemas.INCOMING_ORDERS).parquet(args.incoming)


def _get_job_settings(args: Namespace) -> dict[str, object]:
    return {
        name: getattr(args, name)
        for name in ("strict", "null_safe", "bands", "max_null_rate")
    }
