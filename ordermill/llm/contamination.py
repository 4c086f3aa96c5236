"""Detect benchmark contamination in training documents, allowing for word substitutions.

Texts are tokenized into lowercase, NFKC-normalised runs of letters and digits, or into single
characters for scripts that use no spaces. A document overlaps a benchmark item if an alignment has
13 matching tokens with at most 4 substitutions between them. Items with fewer than 16 tokens must
match on 80% of their tokens, with a minimum of 8, so items with fewer than 8 tokens never match.

A spaced seed hashes the tokens at the 1 positions of a mask and skips those at the 0 positions (Ma,
Tromp and Li, "PatternHunter", 2002). Documents and items are joined on their seeds, and each hit is
verified against the surrounding tokens. A size-capped Bloom filter drops almost all non-matching
seeds map-side. The join condition counts the matching tokens, so a common phrase shared by many
items and documents produces no rows unless it is long enough to qualify as an overlap.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.batches import Columns, map_batches
from ordermill.llm.documents import select_texts, join_doc_results
from ordermill.llm.ragged import Ragged
from ordermill.llm.words import GOLDEN_RATIO_64, split_words
from ordermill.operators.joins import lookup_join
from ordermill.sources.scratch import (
    SizedDataFrame,
    stage_dataframe,
    stage_result,
    stage_with_stats,
)

TARGET_MATCHES = 13
MIN_MATCHES = 8
MAX_SUBSTITUTIONS = 4

# For any placement of substitutions in an overlap, at least one mask selects only matching tokens.
SEED_MASKS = (
    "1111011",
    "10101111",
    "11011101",
    "110010111",
    "111100011",
    "111010000011",
)

# The Bloom filter uses about 64 bits per seed, capped at 2^28 bits (32 MB).
MAX_FILTER_LOG = 28
_PROBE_SHIFTS = (36, 18, 0)

# Context window stored with a seed, relative to its start. Covers any overlap containing the seed.
_MAX_WINDOW_TOKENS = TARGET_MATCHES + MAX_SUBSTITUTIONS
_CONTEXT_OFFSETS = np.arange(
    min(map(len, SEED_MASKS)) - _MAX_WINDOW_TOKENS, _MAX_WINDOW_TOKENS, dtype=np.int32
)

# Unicode scripts that do not separate words with spaces.
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"

# Every token may yield a row for each mask, so batches are smaller than usual.
_BATCH_BYTES = 1 << 19
_SEED_SCHEMA = "id bigint, text_hash bigint, n_tokens int, seed bigint, place int, context array<int>"
_TEXT_HASH_SQL = "xxhash64(coalesce(string(text), ''))"


def find_benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the token spans where documents overlap benchmark items (item_id, text).

    Returns one row per document, item and alignment: doc_id, text_hash, item_id, the document's
    token range [`start`, `stop`), and `item_start`, the token offset of the overlap in the item.
    """
    return stage_result(
        docs.sparkSession, partial(_compute_overlaps, docs, benchmark)
    ).frame


def flag_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return doc_id, contaminated, n_items matched and longest_overlap (in tokens) for each row.

    Each row is evaluated on its own text, so ids may be duplicated or null. Null and empty texts on
    either side never match. Other columns are ignored, and empty input produces an empty result.
    """
    overlaps_by_doc = find_benchmark_overlaps(docs, benchmark).groupBy(
        "doc_id", "text_hash"
    )
    overlap_stats = overlaps_by_doc.agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.expr("max(stop - start) AS longest_overlap"),
    )
    return _join_on_text_hash(select_texts(docs), overlap_stats, "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(longest_overlap, 0) AS longest_overlap",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag, preserving all columns.

    A document's hits are deduplicated to one row map-side, regardless of how many items it overlaps.
    """

    def find_contaminated_keys() -> DataFrame:
        return (
            _find_verified_hits(docs, benchmark)
            .select("doc_id", "text_hash")
            .distinct()
        )

    return _join_on_text_hash(
        docs, stage_result(docs.sparkSession, find_contaminated_keys), "left_anti"
    ).select("doc.*")


def hash_tokens(texts: pa.Array) -> Ragged:
    """Return the token hashes of each text, normalising each distinct word only once per batch."""
    words = split_words(texts)
    lowercase_vocab = pc.ascii_lower(words.vocabulary)
    needs_normalisation = pc.invert(pc.ascii_is_alnum(lowercase_vocab))
    normalised = pc.utf8_lower(
        pc.utf8_normalize(lowercase_vocab.filter(needs_normalisation), "NFKC")
    )
    normalised = pc.replace_substring_regex(normalised, r"[^\pL\pM\pN]+", " ")
    normalised = pc.replace_substring_regex(
        normalised, _UNSPACED_SCRIPT_PATTERN, r" \0 "
    )
    tokens = split_words(
        pc.replace_with_mask(lowercase_vocab, needs_normalisation, normalised)
    )
    return words.codes.expand(tokens.hashes())


def _build_bloom_filter(seeds: SizedDataFrame) -> np.ndarray:
    """Build a Bloom filter over the seeds and return its bitset as 64-bit words."""
    n_bits = 1 << min((64 * max(seeds.rows, 1)).bit_length(), MAX_FILTER_LOG)
    probes = (
        F.shiftrightunsigned("seed", shift).bitwiseAND(n_bits - 1)
        for shift in _PROBE_SHIFTS
    )
    nonzero_words = (
        seeds.frame.select(F.explode(F.array(*probes)).alias("bit"))
        .groupBy(F.expr("int(bit DIV 64) AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset


def _probe_bloom_filter(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that the Bloom filter might contain."""
    seed_indices = np.arange(len(seeds))
    for shift in _PROBE_SHIFTS:
        bit_indices = (seeds >> shift).view(np.int64) & (64 * len(bloom_filter) - 1)
        hit_indices = np.flatnonzero(
            bloom_filter[bit_indices >> 6] >> (bit_indices & 63) & 1
        )
        seed_indices = seed_indices[hit_indices]
        seeds = seeds[hit_indices]
    return seed_indices


def _compute_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    return (
        _find_verified_hits(docs, benchmark)
        .groupBy("doc_id", "text_hash", "item_id", "shift")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .selectExpr("* EXCEPT (shift)", "start - shift AS item_start")
    )


def _find_verified_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the minimal overlaps around each seed hit; `shift` is document offset minus item offset."""
    items = benchmark.selectExpr("item_id AS doc_id", "text").distinct()
    required_matches_sql = f"least({TARGET_MATCHES}, greatest({MIN_MATCHES}, int((4 * n_tokens + 4) DIV 5)))"
    item_context_sql = "transform(context, token -> if(token = 0, NULL, token)) AS item"
    item_seeds = stage_with_stats(
        _extract_seeds(items, lambda seeds: np.arange(len(seeds))).selectExpr(
            "seed",
            "id AS item_id",
            "place AS item_place",
            item_context_sql,
            f"{required_matches_sql} AS needed",
        )
    )
    doc_seeds = stage_dataframe(
        _extract_seeds(
            docs, partial(_probe_bloom_filter, _build_bloom_filter(item_seeds))
        )
    )
    # Unroll the count so codegen compiles it into the join condition; array functions are interpreted.
    # Keep each term short, since the JVM does not JIT-compile methods larger than 8000 bytes.
    match_count_sql = " + ".join(
        f"int({_tokens_match_sql(place)})" for place in range(len(_CONTEXT_OFFSETS))
    )
    hits = lookup_join(doc_seeds, item_seeds, ["seed"], "inner").where(
        f"{match_count_sql} >= needed"
    )

    match_indices_sql = (
        f"filter(sequence(0, size(item) - 1), i -> {_tokens_match_sql('i')})"
    )
    spans_sql = "transform(agreeing, (i, n) -> struct(i AS low, get(agreeing, n + needed - 1) AS high))"
    verified_spans_sql = f"filter({spans_sql}, span -> span.high - span.low < needed + {MAX_SUBSTITUTIONS})"
    return (
        hits.withColumn("agreeing", F.expr(match_indices_sql))
        .selectExpr("*", f"inline({verified_spans_sql})")
        .selectExpr(
            "id AS doc_id",
            "text_hash",
            "item_id",
            "place - item_place AS shift",
            f"place + low + {_CONTEXT_OFFSETS[0]} AS start",
            f"place + high + {_CONTEXT_OFFSETS[0] + 1} AS stop",
        )
    )


def _tokens_match_sql(place: int | str) -> str:
    """Build a SQL predicate testing whether the item and document contexts match at index `place`."""
    return f"get(item, {place}) <=> get(context, {place})"


def _extract_seeds(
    docs: DataFrame, choose: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    texts = select_texts(docs).withColumn("text_hash", F.expr(_TEXT_HASH_SQL))
    return map_batches(
        texts, partial(_extract_batch_seeds, choose), _SEED_SCHEMA, limit=_BATCH_BYTES
    )


def _extract_batch_seeds(
    choose: Callable[[np.ndarray], np.ndarray], batch: pa.RecordBatch
) -> Columns:
    """Return the seeds selected by `choose` with their context, zero-padded at text boundaries."""
    tokens = hash_tokens(batch["text"])
    mask_results = []
    for mask_index, mask in enumerate(SEED_MASKS):
        seeds = np.full(
            max(len(tokens.values) - len(mask) + 1, 0), mask_index, np.uint64
        )
        for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
            seeds *= GOLDEN_RATIO_64
            seeds += tokens.values[offset : offset + len(seeds)]
        starts = choose(seeds)
        rows = np.searchsorted(tokens.offsets, starts, "right") - 1
        in_bounds = starts + len(mask) <= tokens.offsets[rows + 1]
        mask_results.append(
            (seeds[starts[in_bounds]], starts[in_bounds], rows[in_bounds])
        )
    seeds, starts, rows = map(np.concatenate, zip(*mask_results, strict=True))

    window_size = len(_CONTEXT_OFFSETS)
    padded_tokens = np.zeros(
        len(tokens.values) + window_size * (len(tokens) + 1), np.int32
    )
    padded_tokens[
        np.arange(len(tokens.values)) + window_size * (tokens.row_numbers() + 1)
    ] = (tokens.values | 1)
    windows = np.lib.stride_tricks.sliding_window_view(padded_tokens, window_size)
    context = windows[starts + window_size * (rows + 1) + _CONTEXT_OFFSETS[0]]
    return {
        "id": batch["doc_id"].take(rows),
        "text_hash": batch["text_hash"].take(rows),
        "n_tokens": tokens.lengths[rows],
        "seed": seeds.view(np.int64),
        "place": starts - tokens.offsets[rows],
        "context": Ragged.from_matrix(context).to_arrow(),
    }


def _join_on_text_hash(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    join_keys = {
        "doc_id": F.expr("bigint(doc_id)"),
        "text_hash": F.expr(_TEXT_HASH_SQL),
    }
    return join_doc_results(docs, results, how, **join_keys)
