"""Tests for merges into bronze, silver and gold, using hand-computed expected results."""

import random
from math import nan

import pytest

from ordermill.operators import corrections, joins
from ordermill.operators.dedup import in_months, collect_order_months, to_silver
from ordermill.operators.gold import to_gold
from ordermill.plans.bronze import merge_orders
from ordermill.plans.deliveries import merge_deliveries
from ordermill.plans.refresh import refresh_gold
from ordermill.plans.transform import (
    backfill_gold,
    find_missing_purchases,
    transform,
    update_silver,
)
from ordermill.sources.schemas import INCOMING_ORDERS, ORDER_COLUMNS
from ordermill.sources.scratch import measure_size
from ordermill.sources.tables import Table
from tests.compare import assert_rows_equal, collect_rows, count_shuffled_rows
from tests.samples import (
    FEB,
    JAN,
    MAR,
    TODAY,
    make_delivery_rows,
    make_edge_case_order,
    frame,
    make_orders_df,
)


def merge(warehouse, commit_id, *rows):
    source = measure_size(
        frame(warehouse.spark, make_delivery_rows(*rows), INCOMING_ORDERS)
    )
    return merge_orders(warehouse.bronze, source, ["row_id"], commit_id)


def test_merge_updates_order_only_when_amount_or_date_changes(warehouse):
    merge(
        warehouse,
        "first",
        (1, 10, JAN, 5.0, "Ash"),
        (1, 10, JAN, 6.0, "Ash"),
        (2, 20, JAN, 5.0, "Ash"),
        (3, 30, JAN, None, "Ash"),
        (4, 40, JAN, nan, "Ash"),
        (None, 50, JAN, 5.0, "Ash"),
    )
    version = merge(
        warehouse,
        "second",
        (1, 11, FEB, 9.0, "superseded"),
        (1, 12, JAN, 6.0, "Elm"),
        (2, 21, JAN, 5.0, "Elm"),
        (3, 30, JAN, 5.0, "Ash"),
        (4, 40, JAN, nan, "Elm"),
        (None, 50, JAN, 5.0, "Ash"),
        *[(6, 60, MAR, 1.0, "Oak")] * 2,
    )
    assert_rows_equal(
        warehouse.bronze.read_with_actions(version),
        [
            (1, 12, JAN, 6.0, "Elm", "updated"),
            (1, 10, JAN, 6.0, "Ash", "kept"),
            (2, 20, JAN, 5.0, "Ash", "kept"),
            (3, 30, JAN, None, "Ash", "kept"),
            (4, 40, JAN, nan, "Ash", "kept"),
            (None, 50, JAN, 5.0, "Ash", "kept"),
            (None, 50, JAN, 5.0, "Ash", "inserted"),
            *[(6, 60, MAR, 1.0, "Oak", "inserted")] * 2,
        ],
    )
    assert (version.counts["table_rows"], version.counts["table_cents"]) == (9, 2900)


def test_sparse_corrections_write_only_changed_rows(warehouse):
    bronze = warehouse.bronze
    initial_rows = [(i, i, JAN, 5.0, "Ash") for i in range(1000)]
    first = merge(warehouse, "load", *initial_rows)
    second = merge(
        warehouse, "fix", *((i, i, JAN, 6.0, "Ash") for i in range(0, 1000, 100))
    )
    assert second.carried == first.paths and bronze.read_written(second).count() == 10
    assert_rows_equal(bronze.read(first), initial_rows)
    assert_rows_equal(bronze.read().groupBy("amount").count(), [(5.0, 990), (6.0, 10)])


def test_alternating_corrections_survive_compaction(
    spark, warehouse, without_broadcasts
):
    bronze = warehouse.bronze
    original = (1, 10, None, 5.0, "Ash")
    corrected = (1, 10, None, 6.0, "Ash")
    versions = [
        merge(warehouse, str(i), row, row)
        for i, row in enumerate([original, corrected] * 2)
    ]
    bronze.append(make_orders_df(spark, original), "repair")
    assert_rows_equal(bronze.read(), [corrected, corrected, original])
    merge(warehouse, "last", (1, 10, None, 5.0, "Elm"))
    assert_rows_equal(bronze.read(), [original, *[(1, 10, None, 5.0, "Elm")] * 2])
    assert (
        bronze.latest().counts["table_cents"] == 1500
        and len(bronze.latest().paths) == 2
    )
    assert [collect_rows(bronze.read(version)) for version in versions[1:3]] == [
        [corrected] * 2,
        [original] * 2,
    ]


def test_merge_scans_bronze_once_when_source_is_too_large_to_broadcast(
    spark, warehouse, monkeypatch
):
    def make_orders(amount, ids):
        return [(i, i, JAN, amount, "Ash") for i in ids]

    original_scan = Table.scan
    scanned_rows = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            scanned_rows.add(batch.num_rows)
            yield batch

    def scan_and_count(table, paths, schema):
        return original_scan(table, paths, schema).mapInArrow(count_rows, schema)

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1024)
    merge(warehouse, "load", *make_orders(5.0, [None, 0, *range(1000)]))
    merge(warehouse, "there", *make_orders(6.0, range(100)))
    merge(warehouse, "back", *make_orders(5.0, range(50)))
    with monkeypatch.context() as patch:
        patch.setattr(Table, "scan", scan_and_count)
        version = merge(
            warehouse, "again", *make_orders(6.0, [None, 0, *range(25, 125), 1000])
        )

    assert (version.counts["updated_rows"], version.counts["inserted_rows"]) == (52, 2)
    unchanged = make_orders(5.0, [None, *range(1, 25), *range(125, 1000)])
    expected = unchanged + make_orders(6.0, [None, 0, 0, *range(25, 125), 1000])
    assert_rows_equal(warehouse.bronze.read(), expected)
    assert scanned_rows.value == 1002 + 101 + 51


def test_filters_orders_by_collected_months(spark):
    order_dates = [JAN.replace(day=1), JAN.replace(day=31), FEB, None]
    orders_df = make_orders_df(
        spark, *((i, 10, day, 5.0, "Ash") for i, day in enumerate(order_dates))
    )
    for predicate, expected_ids in [
        ("id = 0", [0, 1]),
        ("id > 1", [2, 3]),
        ("id = 3", [3]),
        ("false", []),
    ]:
        filtered_df = orders_df.where(
            in_months(collect_order_months(orders_df.where(predicate)))
        )
        assert_rows_equal(filtered_df.select("id"), zip(expected_ids))


def test_silver_shuffles_only_changed_orders_and_their_months(
    warehouse, without_broadcasts
):
    initial_rows = [(i, i, FEB if i < 10 else JAN, 5.0, "Ash") for i in range(1000)]
    merge(warehouse, "load", *initial_rows, (1000, None, JAN, 5.0, "Ash"))
    update_silver(warehouse, "load")
    bronze_version = merge(
        warehouse, "fix", (1, 1, FEB, 6.0, "Ash"), (2000, 2, FEB, 5.0, "Ash")
    )
    missing_df = find_missing_purchases(warehouse, bronze_version, null_safe=False)
    assert_rows_equal(missing_df.select("id"), [(1,), (1000,)])
    # 10 February purchases, 1 order with a null customer ID, and 2 changed rows shuffled a few times.
    assert count_shuffled_rows(missing_df) <= 10 + 1 + 2 * 4


def test_merge_resumes_from_first_uncommitted_delivery(spark, warehouse, fail_commits):
    bronze = warehouse.bronze
    bronze.append(make_orders_df(spark, (1, 10, JAN, 5.0, "Ash")), "stored")
    rows = [
        *make_delivery_rows(
            (1, 10, JAN, 6.0, "Ash"), (None, 30, JAN, 1.0, "Oak"), delivery_no=1
        ),
        *make_delivery_rows((2, 20, FEB, 7.0, "Elm"), delivery_no=4),
        *make_delivery_rows(
            (2, 20, MAR, 7.0, "Elm"), (1, 10, JAN, 5.0, "Ash"), delivery_no=9
        ),
    ]
    fail_commits("bronze_orders", after=1)
    with pytest.raises(ConnectionError):
        merge_deliveries(bronze, frame(spark, rows, INCOMING_ORDERS))
    committed = bronze.latest()

    versions = merge_deliveries(bronze, frame(spark, rows, INCOMING_ORDERS))
    assert versions[0] == committed
    merge_counts = [
        (v.counts["inserted_rows"], v.counts["updated_rows"]) for v in versions
    ]
    assert merge_counts == [(1, 1), (1, 0), (0, 2)]
    assert_rows_equal(bronze.read(versions[1]), [row[:5] for row in rows[:3]])
    assert_rows_equal(bronze.read(), [rows[i][:5] for i in (1, 3, 4)])
    with pytest.raises(ValueError, match="must arrive whole"):
        merge_deliveries(bronze, frame(spark, rows[:1], INCOMING_ORDERS))
    late_delivery_df = frame(
        spark, make_delivery_rows(rows[0][:5], delivery_no=5), INCOMING_ORDERS
    )
    with pytest.raises(ValueError, match="too late"):
        merge_deliveries(bronze, late_delivery_df)


def test_second_half_of_split_delivery_is_not_treated_as_replay(spark, warehouse):
    first, second = make_delivery_rows(
        (1, 10, JAN, 5.0, "Ash"), (2, 20, JAN, 5.0, "Ash")
    )
    merge_deliveries(warehouse.bronze, frame(spark, [first], INCOMING_ORDERS))
    with pytest.raises(ValueError, match="must arrive whole"):
        merge_deliveries(warehouse.bronze, frame(spark, [second], INCOMING_ORDERS))


@pytest.mark.parametrize(("null_safe", "undated_copies"), [(False, 2), (True, 1)])
def test_silver_appends_current_bronze_rows_after_multiple_merges(
    warehouse, null_safe, undated_copies
):
    original = (5, 10, JAN, 5.0, "Ash")
    undated = (6, 10, None, 5.0, "Ash")
    merge(warehouse, "first", original, undated)
    update_silver(warehouse, "first", null_safe)

    new = (7, 20, FEB, 1.0, "Elm")
    corrected = (5, 10, JAN, 7.0, "Ash")
    merge(warehouse, "second", (5, 10, JAN, 6.0, "corrected again"), new)
    merge(
        warehouse,
        "third",
        corrected,
        (1, 10, JAN, 5.0, "stored"),
        (8, 20, FEB, 1.0, "copy"),
    )
    update_silver(warehouse, "third", null_safe)
    assert_rows_equal(
        warehouse.silver.read().select(*ORDER_COLUMNS),
        [original, corrected, new, *[undated] * undated_copies],
    )


def test_silver_falls_back_to_full_bronze_scan_after_non_merge_write(spark, warehouse):
    merge(warehouse, "first", (1, 10, JAN, 5.0, "Ash"))
    update_silver(warehouse, "first")
    warehouse.bronze.append(make_orders_df(spark, (2, 20, FEB, 5.0, "Elm")), "repair")
    assert update_silver(warehouse, "second").counts["written_rows"] == 1
    assert update_silver(warehouse, "third").counts["written_rows"] == 0


def test_null_safe_transform_is_idempotent(spark, warehouse):
    warehouse.bronze.append(
        make_orders_df(spark, (1, None, JAN, 5.0, "Ash"), (2, 7, None, 6.0, None)), "x"
    )
    first, second = (
        transform(warehouse, TODAY, run_id, null_safe=True) for run_id in ("one", "two")
    )
    assert_rows_equal(warehouse.gold.read(second), warehouse.gold.read(first))


def test_incremental_gold_refresh_matches_full_rebuild(spark, warehouse):
    initial_rows = [
        (1, 10, JAN, 900.0, "Ash"),
        (2, 20, JAN, 50.0, "Ash"),
        (3, None, JAN, 70.0, None),
    ]
    warehouse.bronze.append(make_orders_df(spark, *initial_rows), "stored")
    transform(warehouse, TODAY, "first")
    customer_change_version = merge(warehouse, "fix", (1, 30, JAN, 10.0, "Elm"))
    changes_df = refresh_gold(warehouse, customer_change_version, TODAY, "fix")
    assert_rows_equal(
        changes_df.select("customer_id", "change_kind"),
        [(10, "delete"), (30, "insert")],
    )
    assert_rows_equal(
        warehouse.gold.read(), to_gold(to_silver(warehouse.bronze.read()), TODAY)
    )


@pytest.mark.parametrize("meanwhile", ["merge", "append", "transform"])
def test_refresh_includes_all_changes_since_last_gold_commit(
    spark, warehouse, meanwhile
):
    merge(warehouse, "first", (1, 1, JAN, 5.0, "Ash"))
    transform(warehouse, TODAY, "first")
    if meanwhile == "append":
        warehouse.bronze.append(
            make_orders_df(spark, (2, 2, JAN, 5.0, "Ash")), "between"
        )
    else:
        merge(warehouse, "between", (2, 2, JAN, 5.0, "Ash"), (1, 1, JAN, 7.0, "Ash"))
    if meanwhile == "transform":
        transform(warehouse, TODAY, "between")
    refresh_gold(
        warehouse, merge(warehouse, "last", (3, 3, JAN, 5.0, "Ash")), TODAY, "last"
    )
    order_counts_df = warehouse.gold.read().select("customer_id", "total_orders")
    assert_rows_equal(order_counts_df, [(1, 1), (2, 1), (3, 1)])


def test_backfill_overwrites_only_requested_snapshot_dates(spark, warehouse):
    history = warehouse.gold_history
    backfill_gold(
        history,
        make_orders_df(spark, (1, 10, JAN, 5.0, "Ash")),
        [JAN, FEB, MAR],
        "first",
    )
    backfill_gold(
        history, make_orders_df(spark, (1, 10, FEB, 8.0, "Ash")), [JAN, FEB], "again"
    )
    assert_rows_equal(
        history.read().select("as_of", "total_spent"), [(FEB, 8.0), (MAR, 5.0)]
    )


def test_sliced_replay_matches_row_by_row_replay(spark, monkeypatch):
    def differs(new, old):
        return None not in (new, old) and new != old and str(new) != str(old)

    rng = random.Random(8)
    rows = make_delivery_rows(*(make_edge_case_order(rng, ids=25) for _ in range(900)))
    state_by_id = {}
    for order_id, *values, row_id, _, _ in rows:
        state = state_by_id.get(order_id)
        if (
            state is None
            or differs(values[1], state[1])
            or differs(values[2], state[2])
        ):
            state_by_id[order_id] = (*values, row_id, state[-1] + 1 if state else 0)
    del state_by_id[None]

    monkeypatch.setattr(corrections, "REPLAY_SLICE_ROWS", 20)
    replayed_df = corrections.replay_corrections(
        measure_size(frame(spark, rows, INCOMING_ORDERS))
    )
    assert_rows_equal(
        replayed_df, [(order_id, *state) for order_id, state in state_by_id.items()]
    )
