"""Skew-aware joins that broadcast inputs known to be small and salt hot keys otherwise."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.sources.scratch import SizedDataFrame, stage_dataframe, stage_with_stats

# Maximum broadcast size, in measured bytes of in-memory rows.
BROADCAST_BYTES = 32 << 20

# Hot keys are detected by sampling. This only affects task balance, never the results.
HOT_KEY_SAMPLE = 0.01
HOT_KEY_MIN_HITS = 50

# In-memory size of a row holding one word of a key bitmap.
WORD_BYTES = 16

_SALT = "_lane"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def salt_bucket_count(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salt buckets needed for each key, including null keys.

    A key is hot once it has half the rows of an average partition, so there are at most twice as
    many hot keys as partitions, regardless of table size.
    """
    key_hash = F.xxhash64(*keys)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    sample = rows.select(key_hash.alias("digest")).sample(HOT_KEY_SAMPLE, seed=0)
    frequent = sample.rollup("digest").count().where(F.col("count") >= HOT_KEY_MIN_HITS)
    hash_counts = dict(
        frequent.orderBy(F.desc("count")).limit(2 * num_partitions + 1).collect()
    )
    sample_size = hash_counts.pop(None, 0)

    hashes_by_bucket_count = defaultdict(list)
    for hot_hash, count in hash_counts.items():
        if skew_ratio := 2 * num_partitions * count // sample_size:
            hashes_by_bucket_count[1 << skew_ratio.bit_length()].append(hot_hash)
    cases = (
        F.when(key_hash.isin(hashes), num_buckets)
        for num_buckets, hashes in hashes_by_bucket_count.items()
    )
    return F.coalesce(*cases, F.lit(1))


def is_hot_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching keys with too many rows for one task."""
    return salt_bucket_count(rows, keys) > 1


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti join on shared key columns, optionally null-safe."""
    if not null_safe:
        return left.join(right, list(keys), how)
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def is_broadcastable(rows: SizedDataFrame) -> bool:
    """Check whether the rows fit within the broadcast threshold."""
    return rows.size <= BROADCAST_BYTES


def estimate_subset_size(parent: SizedDataFrame, subset: DataFrame) -> SizedDataFrame:
    """Estimate the size of a DataFrame no larger than `parent`, such as its distinct keys.

    If `parent` is broadcastable, its stats serve as upper bounds. Otherwise `subset` is measured.
    """
    return (
        parent._replace(frame=subset)
        if is_broadcastable(parent)
        else stage_with_stats(subset)
    )


def prefilter_by_keys(
    rows: DataFrame, keys: Sequence[str], lookup: DataFrame, max_keys: int
) -> DataFrame:
    """Keep rows whose key, including null, may be in `lookup`, which has at most `max_keys` rows.

    This reduces the shuffle in the exact match that must follow. It broadcasts a bounded-size
    bitmap with one bit set per lookup key, so the false positive rate grows with the number of
    keys: 5% at seven million. Rows with the same key are either all kept or all dropped.
    """
    return (
        _apply_bitmap_filter(rows, keys, lookup, "left_semi")
        if _can_use_bitmap_filter(max_keys)
        else rows
    )


def prefilter_and_stage(
    rows: DataFrame, keys: Sequence[str], lookup: SizedDataFrame
) -> DataFrame:
    """Filter like `prefilter_by_keys` and stage the result to avoid repeated full scans."""
    return (
        stage_dataframe(_apply_bitmap_filter(rows, keys, lookup.frame, "left_semi"))
        if _can_use_bitmap_filter(lookup.rows)
        else rows
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | SizedDataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    rare: bool = False,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with few rows per key.

    A lookup of unknown size is staged and measured first. A small lookup is broadcast to avoid
    shuffling `rows`; a large one falls back to `shuffle_join`.
    """
    if not isinstance(lookup, SizedDataFrame):
        lookup = stage_with_stats(lookup)
    if is_broadcastable(lookup):
        return join_on(rows, F.broadcast(lookup.frame), keys, how, null_safe)
    return shuffle_join(rows, lookup, keys, how, null_safe, rare)


def shuffle_join(
    rows: DataFrame,
    lookup: SizedDataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    rare: bool = False,
) -> DataFrame:
    """Run a salted join, prefiltering so that only rows that may match are shuffled.

    For left and anti joins this scans `rows` twice, so they prefilter only if matches are `rare`.
    """
    if how in ("inner", "left_semi"):
        prefiltered = prefilter_by_keys(rows, keys, lookup.frame, lookup.rows)
        return salted_join(prefiltered, lookup.frame, keys, how, null_safe)
    if not (rare and _can_use_bitmap_filter(lookup.rows)):
        return salted_join(rows, lookup.frame, keys, how, null_safe)
    candidates, unmatched = (
        _apply_bitmap_filter(rows, keys, lookup.frame, join_type)
        for join_type in ("left_semi", "left_anti")
    )
    joined = salted_join(candidates, lookup.frame, keys, how, null_safe)
    return joined.unionByName(unmatched, allowMissingColumns=True)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Run a sort-merge join, salting hot keys to spread their rows over several tasks."""
    _require_equal_types(rows, lookup, keys)
    num_buckets = salt_bucket_count(rows, keys)
    # Salt by input partition ID: it splits even exact duplicates and is stable across task retries.
    salted = rows.withColumn(_SALT, F.spark_partition_id() % num_buckets)
    replicated = lookup.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    ).hint("merge")
    return join_on(salted, replicated, [*keys, _SALT], how, null_safe).drop(_SALT)


def full_outer_join_as_structs(keys: Sequence[str], **sides: DataFrame) -> DataFrame:
    """Run a null-safe full outer join of two tables that each have one row per key.

    The result has the keys and one struct per side, which is null where that side lacks the key.
    """
    left, right = (
        side.select(
            F.struct(*keys).alias(key), F.struct(*side.drop(*keys).columns).alias(name)
        )
        for key, (name, side) in zip(("_left", "_right"), sides.items(), strict=True)
    )
    condition = F.expr(" AND ".join(f"_left.{key} <=> _right.{key}" for key in keys))
    joined = left.join(right, condition, "full").withColumn(
        "_key", F.coalesce("_left", "_right")
    )
    return joined.select("_key.*", *sides)


def _can_use_bitmap_filter(num_keys: int) -> bool:
    """Check that there are fewer keys than bitmap bits; otherwise most rows would pass anyway."""
    return num_keys < 64 * (BROADCAST_BYTES // WORD_BYTES)


def _apply_bitmap_filter(
    rows: DataFrame, keys: Sequence[str], lookup: DataFrame, how: str
) -> DataFrame:
    _require_equal_types(rows, lookup, keys)
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(key_hash, F.lit(BROADCAST_BYTES // WORD_BYTES))
    bit_mask = F.call_function(
        "shiftleft", F.expr("1L"), F.shiftrightunsigned(key_hash, 58).cast("int")
    )
    bitmap = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return rows.join(F.broadcast(bitmap), is_set, how)


def _require_equal_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    """Raise TypeError if the join key types differ, since equal values could hash differently."""
    if mismatched := [
        key for key in keys if left.schema[key].dataType != right.schema[key].dataType
    ]:
        raise TypeError(
            f"The sides of the join differ in the type of {', '.join(mismatched)}"
        )
