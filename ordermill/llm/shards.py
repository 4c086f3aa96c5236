"""Size-bounded sharding with extendible hashing (Fagin et al., 1979), in pure Spark SQL.

A row's address is a string of hash bits, and a shard holds all rows whose address starts with its
prefix. A bucket is split on its next bit only when it exceeds the size limit. As the corpus grows,
each shard is therefore either kept or split, and rows never move between existing shards.

A shard id is its prefix with a leading 1 bit: the root shard is 1, and shard n splits into 2n and
2n + 1. The high address bits come from the key, so a key lookup needs only the directory. The low
bits come from the text, so even rows with the same key can be split across shards.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.operators.joins import lookup_join
from ordermill.sources.files import literal_path
from ordermill.sources.scratch import scratch_scope, stage_dataframe

MAX_SHARD_BYTES = 64 << 20

KEY_BITS = 38
TEXT_BITS = 24
ADDRESS_BITS = KEY_BITS + TEXT_BITS

# The first pass covers all splits needed for uniform data. Each later pass adds this many bits.
DEPTH_STRIDE = 8

_BUCKET_AGGREGATES = (
    "sum(n_bytes) AS n_bytes",
    "sum(n_rows) AS n_rows",
    "min(low) AS low",
    "max(high) AS high",
)


class ShardedDataset(NamedTuple):
    """Rows with a `shard` column, and a shard directory (prefix, depth, n_rows, n_bytes, oversized)."""

    rows: DataFrame
    directory: DataFrame


def text_bytes() -> Column:
    """Return a row's size, measured as the UTF-8 byte length of its text."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")


def assign_shards(
    docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES, key: str = "doc_id"
) -> ShardedDataset:
    """Assign rows to shards, splitting buckets until each holds at most `max_bytes` of text.

    Every possible address maps to one shard, so the directory includes empty shards. Null text
    counts as zero bytes, and a null key is hashed like any other. A text above the limit, or rows
    with identical key and text that together exceed it, cannot be split; they get their own shard,
    marked `oversized`. An existing `shard` column is replaced. Empty input produces one empty shard.
    """
    sizes = stage_dataframe(
        docs.select(_address(key).alias("address"), text_bytes().alias("n_bytes"))
    )
    leaves_by_depth = _split(sizes, max_bytes)

    rows = docs.select(_address(key).alias("address"), F.struct("*").alias("doc"))
    rows = rows.withColumn("shard", F.lit(1).cast("bigint"))
    for depth, buckets in list(leaves_by_depth.items())[1:]:
        slot_count = f"shiftleft(1L, {depth} - depth)"
        slots = (
            f"sequence(shard * {slot_count}, shard * {slot_count} + ({slot_count} - 1))"
        )
        directory = buckets.selectExpr(f"explode({slots}) AS slot", "shard AS found")
        rows = lookup_join(rows.withColumn("slot", _bucket(depth)), directory, ["slot"])
        rows = rows.selectExpr("address", "doc", "coalesce(found, shard) AS shard")

    directory = reduce(DataFrame.unionByName, leaves_by_depth.values()).selectExpr(
        "shard",
        "substring(bin(shard), 2) AS prefix",
        "depth",
        "coalesce(n_rows, 0) AS n_rows",
        "coalesce(n_bytes, 0) AS n_bytes",
        f"coalesce(n_bytes, 0) > {max_bytes} AS oversized",
    )
    doc_with_shard = F.col("doc").withField("shard", F.col("shard")).alias("doc")
    return ShardedDataset(rows.select(doc_with_shard).select("doc.*"), directory)


def write_shards(
    docs: DataFrame, folder: str, max_bytes: int = MAX_SHARD_BYTES, key: str = "doc_id"
) -> ShardedDataset:
    """Write one Parquet file per shard under `rows`, then write `directory`, and read both back."""
    with scratch_scope(docs.sparkSession):
        rows, directory = assign_shards(docs, max_bytes, key)
        partitioned = rows.repartition(directory.count(), "shard")
        partitioned.write.partitionBy("shard").parquet(f"{folder}/rows")
        directory.write.parquet(f"{folder}/directory")
    return read_shards(docs.sparkSession, folder, rows.schema)


def read_shards(
    spark: SparkSession, folder: str, schema: StructType | None = None
) -> ShardedDataset:
    """Read a dataset written by `write_shards`. `schema` is required if it has no rows."""
    reader = spark.read.schema(schema) if schema else spark.read
    path = literal_path(folder)
    return ShardedDataset(
        reader.parquet(f"{path}/rows"), spark.read.parquet(f"{path}/directory")
    )


def find_shards_for_key(directory: DataFrame, key: Column) -> DataFrame:
    """Return directory entries for the shards that may hold `key` (one, unless its rows were split)."""
    bits = F.substring(F.bin(_key_bucket(key)), 2, KEY_BITS)
    return directory.where(bits.startswith(F.substring("prefix", 1, KEY_BITS)))


def _split(sizes: DataFrame, max_bytes: int) -> dict[int, DataFrame]:
    """Return the leaf buckets found in each splitting pass, keyed by that pass's maximum depth."""
    should_split = F.expr(f"(n_bytes > {max_bytes} AND low < high) IS TRUE")
    rows = sizes.selectExpr("*", "1L AS n_rows", "address AS low", "address AS high")
    buckets = stage_dataframe(
        rows.selectExpr("1L AS shard", "0 AS depth", *_BUCKET_AGGREGATES)
    )
    depth = 0
    stride = ((buckets.first().n_bytes or 0) // max_bytes).bit_length() + 1
    leaves_by_depth = {depth: buckets.where(~should_split)}
    while not (
        overflowing := buckets.where(should_split & (F.col("depth") == depth))
    ).isEmpty():
        bucketed = rows.withColumn("shard", _bucket(depth))
        rows_to_split = lookup_join(
            bucketed, overflowing.select("shard"), ["shard"], "left_semi"
        )
        next_depth = min(depth + stride, ADDRESS_BITS)
        buckets = stage_dataframe(
            _split_buckets(rows_to_split, depth, next_depth, should_split)
        )
        depth, stride = next_depth, DEPTH_STRIDE
        leaves_by_depth[depth] = buckets.where(~should_split)
    return leaves_by_depth


def _split_buckets(
    rows: DataFrame, min_depth: int, max_depth: int, should_split: Column
) -> DataFrame:
    """Return both children of every bucket that splits at a depth in [min_depth, max_depth).

    A bucket splits only if all its ancestors do, so each can be evaluated on its own aggregates.
    """
    cells = rows.groupBy(_bucket(max_depth).alias("cell")).agg(
        *map(F.expr, _BUCKET_AGGREGATES)
    )
    exploded = cells.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth + 1), F.lit(max_depth)))
    )
    shard = F.expr(f"shiftright(cell, {max_depth} - depth) AS shard")
    buckets = exploded.groupBy(shard, "depth").agg(*map(F.expr, _BUCKET_AGGREGATES))
    parents = buckets.groupBy(F.expr("shard DIV 2 AS parent"), "depth").agg(
        *map(F.expr, _BUCKET_AGGREGATES)
    )
    children_expr = "explode(array(2 * parent, 2 * parent + 1)) AS shard"
    children = parents.where(should_split).selectExpr(children_expr, "depth")
    return children.join(buckets, ["shard", "depth"], "left")


def _key_bucket(key: Column) -> Column:
    """Hash the key as a string so that its bucket does not depend on its data type."""
    bits = F.shiftrightunsigned(F.xxhash64(key.cast("string")), 64 - KEY_BITS)
    return bits.bitwiseOR(1 << KEY_BITS)


def _address(key: str) -> Column:
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), 64 - TEXT_BITS)
    return F.shiftleft(_key_bucket(F.col(key)), TEXT_BITS).bitwiseOR(text_hash)


def _bucket(depth: int) -> Column:
    return F.shiftright("address", ADDRESS_BITS - depth)
