"""Near-duplicate document detection using MinHash LSH banding and odd sketches.

1. Compute each text's band keys, odd sketch and shingle set digest in a single pass. Documents
   with identical sets are linked immediately, and only the lowest id goes to the next step.
2. Select the most central document in each LSH bucket as its pivot. Buckets that share a pivot
   form a candidate group, so a document appears once per group rather than once per band.
3. Filter the candidate groups by odd sketch distance. Only documents with a likely match are reread.
4. Verify links on the full shingle sets: first against the pivot, which settles most of a group of
   near duplicates in linear time, then between each unsettled member and all other members.

The last comparison runs in tiles of bounded size, each returning a spanning forest rather than all
pairs. Bucket sizes are not capped. The cost is unsettled members times members, so it is
superlinear when many documents are similar without being near duplicates.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm import sketches
from ordermill.llm.batches import Columns, arrow_schema, map_batches
from ordermill.llm.components import connected_components
from ordermill.llm.documents import deduplicate_by_id, select_texts, exclude_ids
from ordermill.llm.ragged import Ragged
from ordermill.llm.sketches import SKETCH_WORDS, SimilarityConfig
from ordermill.llm.words import combine
from ordermill.operators.joins import salted_join, lookup_join
from ordermill.sources.scratch import stage_dataframe, stage_result, stage_with_stats

DEFAULT_SIMILARITY = SimilarityConfig()

# Target size of each side of a tile, in sketches or in total shingles. A fixed overhead is added
# to each shingle set's size so that the number of short documents per tile is also bounded.
TILE_SKETCHES = 2048
TILE_SHINGLES = 1 << 18
_SET_OVERHEAD = 256

_DIGEST_COLUMNS = ["digest_a", "digest_b"]
_SIGNATURE_SCHEMA = """doc_id bigint, n_shingles bigint, digest_a bigint, digest_b bigint,
    sketch array<bigint>, bands array<bigint>"""


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the lowest connected id) and kept per document.

    Null or blank texts have no shingles and are never linked. Rows are deduplicated by id, keeping
    the text that sorts first. Rows with a null id are kept and have no component. Other columns
    are ignored, and empty input produces empty output.
    """
    return _compute_groups(deduplicate_by_id(select_texts(docs)), similarity)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return the rows that `group_near_duplicates` marks as kept, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs,
        _compute_groups(select_texts(docs), similarity)
        .where("NOT kept")
        .select("doc_id"),
    )


def _compute_groups(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute() -> DataFrame:
        signatures = stage_dataframe(
            map_batches(
                texts, partial(_compute_signatures, similarity), _SIGNATURE_SCHEMA
            )
        )
        valid_signatures = signatures.where("doc_id IS NOT NULL AND n_shingles > 0")
        exact_links = stage_with_stats(_link_identical_sets(valid_signatures))
        unique_signatures = lookup_join(
            valid_signatures, exact_links, ["doc_id"], "left_anti"
        )
        candidates = _filter_candidates(
            _find_candidate_groups(unique_signatures), unique_signatures, similarity
        )
        links = _verify_candidates(candidates, texts, similarity).union(
            exact_links.frame
        )
        roots = connected_components(links).toDF("doc_id", "root")
        return lookup_join(
            signatures.select("doc_id", "n_shingles"), roots, ["doc_id"]
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(root, doc_id) AS component_id",
            "root IS NULL AS kept",
        )

    return stage_result(texts.sparkSession, compute).frame


def _link_identical_sets(signatures: DataFrame) -> DataFrame:
    """Link each duplicate to the lowest doc_id with an identical shingle set."""
    digests = signatures.select("doc_id", *_DIGEST_COLUMNS)
    groups = digests.groupBy(*_DIGEST_COLUMNS).agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    duplicates = lookup_join(
        digests, groups.where("n > 1").drop("n"), _DIGEST_COLUMNS, "inner"
    )
    return duplicates.where("doc_id > first").select("doc_id", "first")


def _find_candidate_groups(signatures: DataFrame) -> DataFrame:
    """Return (pivot, doc_id) rows such that documents sharing a band also share a pivot.

    A document's centrality is the total size of its shared buckets. This favours the original of
    many edited copies, which shares more bands with them than they do with each other.
    """
    doc_bands = signatures.select("doc_id", F.explode("bands").alias("band"))
    buckets = doc_bands.groupBy("band").count().where("count > 1")
    shared_bands = stage_dataframe(
        lookup_join(doc_bands, buckets, ["band"], "inner")
        .groupBy("doc_id")
        .agg(F.sum("count").alias("centrality"), F.collect_list("band").alias("bands"))
    ).select("doc_id", "centrality", F.explode("bands").alias("band"))
    pivots = shared_bands.groupBy("band").agg(
        F.expr("min(struct(-centrality, doc_id)).doc_id AS pivot")
    )
    return lookup_join(shared_bands, pivots, ["band"]).select("pivot", "doc_id")


def _filter_candidates(
    candidates: DataFrame, signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep candidates whose odd sketch is close to that of their pivot or another group member."""
    paired = _join_pivot_features(
        _with_pivots(signatures.select("doc_id", "sketch"), candidates)
    )
    flagged = stage_dataframe(
        paired.withColumn("settled", _is_close_to_pivot(similarity)).drop("of_pivot")
    )
    pivot_matches = flagged.where("settled").select(
        "pivot", F.explode(F.array("doc_id", "pivot"))
    )
    filter_tile = partial(_filter_tile_candidates, similarity.max_distance)
    tile_matches = _compare_in_tiles(
        flagged, F.lit(1 / TILE_SKETCHES), filter_tile, "pivot bigint, doc_id bigint"
    )
    return tile_matches.union(pivot_matches)


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough verified links to connect all near duplicates in each candidate group."""
    features = map_batches(
        _with_pivots(texts, candidates),
        partial(_compute_shingle_features, similarity),
        "doc_id bigint, pivots array<bigint>, sketch array<bigint>, shingles array<bigint>",
    )
    is_similar = similarity.reached(
        F.expr("bigint(size(array_intersect(shingles, of_pivot.shingles)))"),
        F.expr("bigint(size(shingles)) + size(of_pivot.shingles)"),
    )
    matches_pivot = _is_close_to_pivot(similarity) & is_similar
    flagged = stage_dataframe(
        _join_pivot_features(features)
        .withColumn("settled", matches_pivot)
        .drop("of_pivot")
    )
    weight = (F.size("shingles") + _SET_OVERHEAD) / TILE_SHINGLES
    tile_links = _compare_in_tiles(
        flagged, weight, partial(_find_tile_links, similarity), "a bigint, b bigint"
    )
    return tile_links.union(flagged.where("settled").select("doc_id", "pivot"))


def _with_pivots(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Filter `rows` to the candidates and add each one's pivots (at most one per band)."""
    pivots = candidates.groupBy("doc_id").agg(F.collect_set("pivot").alias("pivots"))
    return lookup_join(rows, pivots, ["doc_id"], "inner")


def _join_pivot_features(features: DataFrame) -> DataFrame:
    """Left join pivot features as `of_pivot` onto each (member, pivot) pair, excluding self-pairs.

    Features grow with the corpus, so they are shuffled once and never broadcast.
    """
    members = stage_dataframe(features).selectExpr(
        "* EXCEPT (pivots)", "explode(pivots) AS pivot"
    )
    pivots = members.where("doc_id = pivot").selectExpr(
        "pivot", "struct(*) AS of_pivot"
    )
    return salted_join(members.where("doc_id <> pivot"), pivots, ["pivot"], "left")


def _is_close_to_pivot(similarity: SimilarityConfig) -> Column:
    hamming_terms = (
        f"bit_count(sketch[{i}] ^ of_pivot.sketch[{i}])" for i in range(SKETCH_WORDS)
    )
    return F.expr(
        f"of_pivot IS NOT NULL AND {' + '.join(hamming_terms)} <= {similarity.max_distance}"
    )


def _compare_in_tiles(
    members: DataFrame, weight: Column, compare: Callable[..., Columns], schema: str
) -> DataFrame:
    """Compare each unsettled member with the rest of its group, assigning each pair to one tile.

    Members are hashed into blocks whose `weight` sums to about 1, with unsettled blocks first. A
    tile pairs an unsettled block with itself or a later block. `compare` receives the tile and the
    row indices of its two sides.
    """
    block_counts = members.groupBy("pivot").agg(
        F.ceil(F.sum(F.when(~F.col("settled"), weight).otherwise(0))).alias("open"),
        F.ceil(F.sum(F.when(F.col("settled"), weight).otherwise(0))).alias("closed"),
        F.count("*").alias("n"),
    )
    block_expr = "if(settled, open + pmod(xxhash64(doc_id), closed), pmod(xxhash64(doc_id), open))"
    other_blocks_expr = "sequence(0L, if(settled, open, open + closed) - 1)"
    tiled = (
        lookup_join(
            members, block_counts.where("open > 0 AND n > 1"), ["pivot"], "inner"
        )
        .selectExpr(
            *members.columns,
            f"{block_expr} AS block",
            f"explode({other_blocks_expr}) AS other",
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )
    output_schema = arrow_schema(schema)

    def compare_tile(tile: pa.Table) -> pa.Table:
        blocks = tile["block"].to_numpy()
        sides = (
            np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
        )
        return pa.table(compare(tile, *sides), schema=output_schema)

    return tiled.groupBy("pivot", "low", "high").applyInArrow(compare_tile, schema)


def _compute_signatures(similarity: SimilarityConfig, batch: pa.RecordBatch) -> Columns:
    shingle_sets = sketches.build_shingle_sets(batch["text"], similarity.shingle_words)
    minhashes = sketches.compute_minhashes(shingle_sets)
    rehashed = shingle_sets.with_values(combine(shingle_sets.values, np.uint64(1)))
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": shingle_sets.lengths,
        "digest_a": shingle_sets.reduce(np.add).view(np.int64),
        "digest_b": rehashed.reduce(np.add).view(np.int64),
        "sketch": Ragged.from_matrix(sketches.odd_sketches(minhashes)).to_arrow(),
        "bands": Ragged.from_matrix(
            sketches.compute_band_keys(minhashes, *similarity.banding)
        ).to_arrow(),
    }


def _compute_shingle_features(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> Columns:
    shingle_sets = sketches.build_shingle_sets(batch["text"], similarity.shingle_words)
    odd_sketches = Ragged.from_matrix(
        sketches.odd_sketches(sketches.compute_minhashes(shingle_sets))
    )
    passthrough = {name: batch[name] for name in ("doc_id", "pivots")}
    return {
        **passthrough,
        "sketch": odd_sketches.to_arrow(),
        "shingles": shingle_sets.to_arrow(),
    }


def _filter_tile_candidates(
    limit: int, tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> Columns:
    odd_sketches = _extract_sketches(tile)
    right_sketches = odd_sketches[right]
    has_match = np.zeros(len(tile), bool)
    for row in left:
        matches = right[
            (sketches.hamming_distances(odd_sketches[row], right_sketches) <= limit)
            & (right != row)
        ]
        has_match[matches] = True
        has_match[row] |= len(matches) > 0
    return {name: tile[name].filter(has_match) for name in ("pivot", "doc_id")}


def _find_tile_links(
    similarity: SimilarityConfig, tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> Columns:
    """Return a spanning forest of the tile's near duplicates, skipping already connected pairs."""
    odd_sketches = _extract_sketches(tile)
    shingle_sets = Ragged.from_arrow(tile["shingles"])
    bitmaps = _build_shared_bitmaps(shingle_sets)
    sizes = shingle_sets.lengths
    components = np.where(tile["settled"].to_numpy(), -1, np.arange(len(tile)))
    links = []
    for row in left:
        unlinked = right[components[right] != components[row]]
        candidates = unlinked[
            sketches.hamming_distances(odd_sketches[row], odd_sketches[unlinked])
            <= similarity.max_distance
        ]
        intersection_sizes = np.bitwise_count(bitmaps[row] & bitmaps[candidates]).sum(
            axis=1, dtype=np.int64
        )
        matches = candidates[
            similarity.reached(intersection_sizes, sizes[row] + sizes[candidates])
        ]
        if len(matches):
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            links += [(row, other) for other in matches[first_indices]]
            components[np.isin(components, matched_components)] = components[row]
    endpoints = tile["doc_id"].to_numpy()[np.array(links, np.int64).reshape(-1, 2)]
    return {"a": endpoints[:, 0], "b": endpoints[:, 1]}


def _build_shared_bitmaps(shingle_sets: Ragged) -> np.ndarray:
    """Encode each set as a bitmap over the shingles that occur in more than one set."""
    _, codes, counts = np.unique(
        shingle_sets.values, return_inverse=True, return_counts=True
    )
    is_shared = counts[codes] > 1
    words, bits = np.divmod((np.cumsum(counts > 1) - 1)[codes[is_shared]], 64)
    bitmaps = np.zeros((len(shingle_sets), words.max(initial=0) + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (shingle_sets.row_numbers()[is_shared], words),
        1 << bits.astype(np.uint64),
    )
    return bitmaps


def _extract_sketches(tile: pa.Table) -> np.ndarray:
    return (
        Ragged.from_arrow(tile["sketch"])
        .values.view(np.uint64)
        .reshape(-1, SKETCH_WORDS)
    )
