"""However a stream is cut, killed and restarted, its table ends as one batch query says."""

import os
import random
import shutil
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ordermill.ml.features import Scaling
from ordermill.ml.model import SegmentModel
from ordermill.ml.registry import register_model
from ordermill.queries import streams, streams_sql
from ordermill.queries.inputs import Inputs
from ordermill.sources.schemas import INCOMING_ORDERS
from ordermill.sources.scratch import measure_size
from ordermill.sources.tables import Fold
from ordermill.streaming import (
    csv_files,
    customers,
    figures,
    inbox,
    medallion,
    orders,
    recency,
    runner,
    state,
)
from ordermill.streaming.runner import read_order_stream
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.samples import (
    FEB,
    HEADER,
    JAN,
    MAR,
    TODAY,
    make_delivery_rows,
    frame,
    land,
    write_parquet,
    write_tables,
)


def layers(incoming, warehouse):
    medallion.stream_layers(incoming, warehouse, TODAY)
    return warehouse.gold.read()


def scores(incoming, warehouse):
    return customers.stream_scores(incoming, warehouse, as_of=TODAY)


# Each job with the table that it commits last, and with what it must return in the end.
JOBS = {
    layers: ("gold_orders", streams_sql.METRICS_AFTER_DELIVERIES),
    scores: (customers.SCORES_TABLE, streams_sql.RESCORED_CUSTOMERS),
    customers.stream_crossings: (
        customers.BAND_TRANSITIONS_TABLE,
        streams_sql.BAND_CROSSINGS,
    ),
    orders.stream_current_orders: (
        orders.CURRENT_ORDERS_TABLE,
        streams_sql.CURRENT_ORDERS,
    ),
    orders.stream_purchases: (orders.PURCHASES_TABLE, streams_sql.STREAMED_PURCHASES),
    figures.stream_customer_metrics: (
        figures.METRICS_TABLE,
        streams_sql.COMPLETE_ORDER_METRICS,
    ),
    figures.stream_hourly_quality: (
        figures.HOURLY_QUALITY_TABLE,
        streams_sql.HOURLY_QUALITY,
    ),
    figures.stream_daily_revenue: (
        figures.DAILY_REVENUE_TABLE,
        streams_sql.CITY_DAILY_REVENUE,
    ),
    recency.stream_recency_changes: (
        recency.CHANGES_TABLE,
        streams_sql.RECENCY_CHANGES,
    ),
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_stream_survives_dying_inside_a_batch(
    spark, awkward_dir, tmp_path, fail_commits, job
):
    last_table, expected = JOBS[job]
    inputs = Inputs(spark, awkward_dir)
    warehouse = inputs.with_models(inputs.warehouse_with_bronze())
    rows = collect_rows(inputs.incoming())

    def deliver(*numbers):
        delivered = [row for row in rows if row[-2] in numbers]
        write_parquet(tmp_path / f"{numbers[0]}.parquet", delivered, INCOMING_ORDERS)

    def run():
        return job(read_order_stream(spark, str(tmp_path)), warehouse)

    deliver(1)
    run()
    deliver(2, 3, 4)
    fail_commits(last_table)
    with pytest.raises(
        (StreamingQueryException, ConnectionError), match="storage went away"
    ):
        run()
    deliver(5, 6)
    assert_matches_sql(run(), expected, awkward_dir)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_files_may_come_singly_shuffled_and_late(spark, awkward_dir, tmp_path, job):
    inputs = Inputs(spark, awkward_dir)
    warehouse = inputs.with_models(inputs.warehouse_with_bronze())
    rows = collect_rows(inputs.incoming())
    pick = random.Random(2)

    # A delivery has sixty rows, so the files cut deliveries in two, and so does each stop.
    for landed in (
        [(0, 30), (30, 90)],
        [(150, 200), (270, 360)],
        [(90, 150), (200, 270)],
    ):
        for start, stop in landed:
            write_parquet(
                tmp_path / f"{start}.parquet", rows[start:stop], INCOMING_ORDERS
            )
            os.utime(
                tmp_path / f"{start}.parquet", (0, 10**9 - start - pick.randrange(20))
            )
        result = job(
            read_order_stream(spark, str(tmp_path), files_per_batch=1), warehouse
        )
    assert_matches_sql(result, JOBS[job][1], awkward_dir)


def test_a_held_delivery_is_merged_once_and_whole(spark, warehouse, tmp_path):
    halves = make_delivery_rows((1, 10, JAN, 5.0, "Ash"), (1, 10, JAN, 6.0, "Ash"))
    merged = []
    for no, row in enumerate(
        [*halves, *make_delivery_rows((2, 20, JAN, 7.0, "Elm"), delivery_no=2)]
    ):
        write_parquet(tmp_path / "feed" / f"{no}.parquet", [row], INCOMING_ORDERS)
        incoming = read_order_stream(spark, str(tmp_path / "feed"))
        medallion.stream_layers(incoming, warehouse, TODAY, hold_last=True)
        merged.append(len(warehouse.bronze.history()))
    assert merged == [0, 0, 1]
    assert_rows_equal(warehouse.bronze.read(), [row[:5] for row in halves])
    recorded = warehouse.metrics.values(
        warehouse.gold.latest().commit_id, medallion.JOB_NAME
    )
    assert recorded == {"bronze_row_count": 2, "gold_row_count": 1}


def test_late_rows_never_undo_what_another_job_wrote(spark, warehouse, tmp_path):
    early, late = make_delivery_rows(
        (1, 10, JAN, 5.0, "Ash"), (None, 10, JAN, 6.0, "Ash")
    )
    write_parquet(tmp_path / "feed" / "a.parquet", [late], INCOMING_ORDERS)
    orders.stream_current_orders(
        read_order_stream(spark, str(tmp_path / "feed")), warehouse
    )
    set_aside = warehouse.table(orders.ORDERS_WITHOUT_ID_TABLE)
    assert_rows_equal(set_aside.read(), [late])

    set_aside.append(set_aside.read(), "by hand")
    write_parquet(tmp_path / "feed" / "b.parquet", [early], INCOMING_ORDERS)
    with pytest.raises(RuntimeError, match="another job"):
        orders.stream_current_orders(
            read_order_stream(spark, str(tmp_path / "feed")), warehouse
        )


def test_a_running_stream_follows_the_calendar(spark, warehouse, tmp_path, monkeypatch):
    days = [TODAY, TODAY + timedelta(1)]

    def next_day(seconds):
        assert seconds == 60
        del days[0]
        if not days:
            raise InterruptedError

    monkeypatch.setattr(runner, "today", lambda: days[0])
    monkeypatch.setattr(inbox, "sleep", next_day)
    write_parquet(
        tmp_path / "a.parquet",
        make_delivery_rows((1, 10, MAR, 5.0, "Ash")),
        INCOMING_ORDERS,
    )
    with pytest.raises(InterruptedError):
        incoming = read_order_stream(spark, str(tmp_path / "a.parquet"))
        medallion.stream_layers(incoming, warehouse, every="1 minute")
    gold = warehouse.gold
    assert [gold.read(v).first().days_since_last_order for v in gold.history()] == [
        17,
        18,
    ]


def test_a_running_stream_scores_with_the_newest_model(
    spark, warehouse, tmp_path, monkeypatch
):
    near, far = (0.0,) * 4, (1e6,) * 4
    waiting = [(1, (near, far)), (2, (far, near))]

    def register_and_deliver(_=None):
        if not waiting:
            raise InterruptedError
        no, centres = waiting.pop(0)
        register_model(
            warehouse.models, SegmentModel(Scaling(near, (1.0,) * 4), centres), str(no)
        )
        delivery = make_delivery_rows((no, no, MAR, 5.0, "Ash"), delivery_no=no)
        write_parquet(tmp_path / "feed" / f"{no}.parquet", delivery, INCOMING_ORDERS)

    monkeypatch.setattr(inbox, "sleep", register_and_deliver)
    register_and_deliver()
    with pytest.raises(InterruptedError):
        incoming = read_order_stream(spark, str(tmp_path / "feed"))
        customers.stream_scores(incoming, warehouse, every="1 second")
    scored = warehouse.table(customers.SCORES_TABLE).read()
    assert_rows_equal(scored.select("customer_id", "cluster_no"), [(1, 0), (2, 1)])


def test_each_batch_records_its_expectations(spark, warehouse, tmp_path):
    rows = make_delivery_rows(
        (1, 10, JAN, 5.0, "Ash"), (2, 10, JAN, 0.0, "Ash"), (3, None, JAN, 5.0, "Ash")
    )
    write_parquet(tmp_path / "a.parquet", rows, INCOMING_ORDERS)
    figures.stream_customer_metrics(
        read_order_stream(spark, str(tmp_path / "a.parquet")), warehouse
    )
    assert warehouse.metrics.values(
        f"{figures.METRICS_TABLE}-0", figures.METRICS_TABLE
    ) == {
        "valid_amount_passed": 1,
        "valid_amount_failed": 1,
        "valid_customer_passed": 2,
        "valid_customer_failed": 0,
    }


def test_a_batch_of_one_month_reads_one_month_of_purchases(
    spark, warehouse, monkeypatch
):
    def batch(*days):
        rows = make_delivery_rows(*((1, 10, day, 5.0, "Ash") for day in days))
        return measure_size(frame(spark, rows, INCOMING_ORDERS))

    monkeypatch.setattr(state, "MAX_FOLDERS", 1)
    known = warehouse.table("purchases")
    for no, days in enumerate([(JAN, FEB, None), (FEB + timedelta(1),), (MAR,)]):
        state.insert_new_purchases(known, batch(*days), str(no))
    assert len(known.latest().paths) == 4 and known.read().count() == 5

    unknown = state.find_new_purchases(batch(FEB, FEB + timedelta(2)), known)
    assert {Path(file).parent.name for file in unknown.inputFiles()} == {
        "part=2026-02-01"
    }
    assert_rows_equal(unknown.select("order_date"), [(FEB + timedelta(2),)])


def test_small_batches_leave_large_state_unwritten(spark, warehouse, monkeypatch):
    monkeypatch.setattr(state, "MAX_FOLDERS", 2)
    table = warehouse.table("sums")
    fold = Fold(["id"], ["sum(n) AS n"])
    written = [
        state.merge_aggregates(
            table, spark.range(keys).withColumn("n", F.expr("1L")), fold, str(no)
        )
        for no, keys in enumerate([10, 1, 2, 1, 20, 1])
    ]
    assert [version.counts["written_rows"] for version in written] == [
        10,
        1,
        2,
        2,
        20,
        20,
    ]
    assert [len(version.paths) for version in written] == [1, 2, 3, 2, 3, 1]
    assert [table.read(version).where("id = 0").first().n for version in written] == [
        *range(1, 7)
    ]


def test_recency_changes_by_waiting_and_by_buying(spark, tmp_path):
    def day(no):
        return date(2026, 3, 1) + timedelta(no)

    stored = [
        (1, 1, day(-91), 5.0, "Ash"),
        (2, 2, day(-364), 5.0, None),
        (3, 3, day(-90), 5.0, ""),
    ]
    bought = [
        (4, 4, day(-89), 0),
        (5, 3, day(1), 1),
        (6, 2, day(3), 4),
        (7, 1, day(-91), 4),
    ]
    incoming = [
        (
            no,
            customer,
            ordered,
            5.0,
            {2: None, 3: ""}.get(customer, "Elm"),
            no,
            1,
            arrived,
        )
        for no, customer, ordered, waited in bought
        for arrived in [datetime(2026, 3, 1 + waited, 12)]
    ]
    write_tables(tmp_path, {"bronze_orders": stored, "incoming_orders": incoming})
    assert_rows_equal(
        streams.stream_recency_changes(spark, str(tmp_path)),
        [
            (day(0), 1, "Ash", "Active", "Warm", day(-91)),
            (day(0), 4, "Elm", "Absent", "Active", day(-89)),
            (day(2), 4, "Elm", "Active", "Warm", day(-89)),
            (day(2), 2, None, "Warm", "Inactive", day(-364)),
            (day(4), 2, None, "Inactive", "Active", day(3)),
        ],
    )


def test_a_replayed_or_empty_delivery_changes_no_table(spark, warehouse, tmp_path):
    feed = tmp_path / "feed"
    write_parquet(
        feed / "first.parquet",
        make_delivery_rows((None, None, JAN, 5.0, None)),
        INCOMING_ORDERS,
    )
    layers(read_order_stream(spark, str(feed)), warehouse)

    shutil.copyfile(feed / "first.parquet", feed / "again.parquet")
    write_parquet(feed / "empty.parquet", [], INCOMING_ORDERS)
    gold = layers(read_order_stream(spark, str(feed), files_per_batch=1), warehouse)
    tables = (warehouse.bronze, warehouse.silver, warehouse.gold)
    assert [len(table.history()) for table in tables] == [1, 1, 1]
    assert_rows_equal(gold.select("total_orders", "total_spent"), [(1, 5.0)])


def test_a_skipped_row_does_not_hide_a_later_copy_of_its_purchase(spark, tmp_path):
    without_city = (1, 10, JAN, 700.0, None)
    complete = (2, 10, JAN, 700.0, "Ash")
    write_tables(
        tmp_path,
        {"incoming_orders": make_delivery_rows(without_city, complete, complete)},
    )
    crossings = streams.stream_band_crossings(spark, str(tmp_path))
    assert_rows_equal(
        crossings, [(1001, 10, "Ash", "Low Value", "Medium Value", 700.0)]
    )
    assert_matches_sql(crossings, streams_sql.BAND_CROSSINGS, str(tmp_path))


def test_each_landed_file_is_taken_once(warehouse, tmp_path, fail_commits):
    # The line with a guest in it is made up to be unreadable.
    landing = land(tmp_path / "landing", b=f"{HEADER}\n1,2,Ash,2026-01-15,5\n2,guest\n")
    fail_commits(csv_files.FILE_AUDIT_TABLE)
    with pytest.raises(StreamingQueryException, match="storage went away"):
        csv_files.stream_files(warehouse, landing)

    land(Path(landing), a="amount,id\n0.1,3\n\n0.2,4", c=HEADER)
    assert_rows_equal(
        csv_files.stream_files(warehouse, landing),
        [
            ("a.csv", 2, 0, 0.3, None),
            ("b.csv", 1, 1, 5.0, JAN),
            ("c.csv", 0, 0, 0.0, None),
        ],
    )
    assert_rows_equal(
        warehouse.table(csv_files.ORDERS_TABLE).read().select("id"), [(1,), (3,), (4,)]
    )
    assert warehouse.table(csv_files.QUARANTINE_TABLE).read().count() == 1
