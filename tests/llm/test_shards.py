"""Test the shard directory and the assignment of rows to shards."""

from collections import Counter
from fractions import Fraction

from pyspark.sql import functions as F

from ordermill.llm.shards import (
    assign_shards,
    read_shards,
    find_shards_for_key,
    write_shards,
)
from tests.compare import assert_rows_equal, get_query_plan, collect_rows
from tests.llm.corpus import ODD_TEXTS, make_documents_df, text

SHARD_SIZE_LIMIT = 4000
ROWS = [(doc_id, text(doc_id, doc_id % 70)) for doc_id in range(300)]


def assert_extendible_hash_invariants(sharded_df, directory_df):
    """Assert that prefixes partition the hash space and buckets are split only when over the size limit."""
    entries = {entry.shard: entry for entry in directory_df.collect()}
    rows = collect_rows(sharded_df.select("shard", "doc_id", "text"))
    subtree_bytes = Counter()
    for shard, _, doc_text in rows:
        for shift in range(shard.bit_length()):
            subtree_bytes[shard >> shift] += len((doc_text or "").encode())

    assert sum(Fraction(1, 2**entry.depth) for entry in entries.values()) == 1
    for shard, entry in entries.items():
        shard_rows = [row for row in rows if row[0] == shard]
        assert shard == int(f"1{entry.prefix}", 2)
        assert not any(shard >> shift in entries for shift in range(1, entry.depth + 1))
        assert (entry.n_rows, entry.n_bytes) == (len(shard_rows), subtree_bytes[shard])
        assert subtree_bytes[shard // 2] > SHARD_SIZE_LIMIT
        assert entry.oversized == (entry.n_bytes > SHARD_SIZE_LIMIT)
        assert not entry.oversized or len(set(shard_rows)) == 1
    assert sum(entry.n_rows for entry in entries.values()) == len(rows)


def test_shards_round_trip_and_support_key_lookup(spark, tmp_path):
    docs_df = make_documents_df(spark, ROWS)
    write_shards(
        docs_df.withColumn("shard", F.lit("replaced")), str(tmp_path), SHARD_SIZE_LIMIT
    )
    sharded_df, directory_df = read_shards(spark, str(tmp_path))
    assert_extendible_hash_invariants(sharded_df, directory_df)
    assert_rows_equal(sharded_df.drop("shard"), docs_df)
    assert len(sharded_df.inputFiles()) == directory_df.where("n_rows > 0").count()
    entry_df = find_shards_for_key(directory_df, F.lit(17)).select("shard")
    assert_rows_equal(entry_df, sharded_df.where("doc_id = 17").select("shard"))


def test_hot_key_is_split_and_only_unsplittable_shards_are_oversized(spark):
    hot_key_rows = [(None, text(seed, 30)) for seed in range(150)]
    rows = [
        *ROWS[:40],
        *hot_key_rows,
        *enumerate(ODD_TEXTS, 1000),
        *[(7, "the same row")] * 500,
    ]
    sharding = assign_shards(make_documents_df(spark, rows), SHARD_SIZE_LIMIT)
    assert_extendible_hash_invariants(*sharding)
    assert sharding.directory.where("oversized").count() == 3
    assert not any(
        keyword in get_query_plan(sharding.rows)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_adding_rows_only_splits_existing_shards(spark, without_broadcasts):
    old_shards, new_shards = (
        dict(
            collect_rows(
                assign_shards(
                    make_documents_df(spark, rows), SHARD_SIZE_LIMIT
                ).rows.select("doc_id", "shard")
            )
        )
        for rows in (ROWS[:100], ROWS)
    )
    assert all(
        bin(new_shards[doc_id]).startswith(bin(shard))
        for doc_id, shard in old_shards.items()
    )


def test_empty_input(spark, tmp_path):
    sharded_df, directory_df = write_shards(make_documents_df(spark, []), str(tmp_path))
    assert_rows_equal(sharded_df, [])
    assert_rows_equal(directory_df, [(1, "", 0, 0, 0, False)])
