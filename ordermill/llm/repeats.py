"""Cross-document passage deduplication using sharded Aho-Corasick automata.

A window is a fixed number of consecutive words. Its anchor is the minimum hash of its shorter
n-grams, so equal windows have equal anchors, and a span of adjacent windows shares one anchor
(Schleimer et al., "Winnowing", 2003). There is roughly one anchor per sixteen words.

1. Detect. Count only the windows whose anchor occurs in at least two distinct texts, and merge
   repeated windows that always co-occur into passages. A text with exact duplicates is repeated
   in full, so it is split into passages without counting.
2. Shard. Assign passages to size-bounded shards by the anchor of their first window.
3. Search. Use each document's anchors to route candidate excerpts to the shards they may match.
   Each excerpt is scanned only by those shards' automata, which compare the actual words.

The cost therefore scales with corpus size, not corpus size times shard count. Per-document data
also scales with the corpus and is never broadcast, but only texts with matches are shuffled.
"""

import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ordermill.llm.batches import Columns, arrow_schema, map_batches
from ordermill.llm.documents import deduplicate_by_id, select_texts
from ordermill.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from ordermill.llm.words import (
    WHITESPACE,
    combine,
    count_words,
    range_coverage_mask,
    reduce_sliding_windows,
    split_words,
)
from ordermill.operators.joins import lookup_join, shuffle_join
from ordermill.sources.scratch import stage_dataframe, stage_result, stage_with_stats

WINDOW_WORDS = 50

# Maximum windows per passage, target words per automaton (about 500 bytes per word), and target
# words scanned per task.
PASSAGE_WINDOWS = 128
AUTOMATON_WORDS = 20_000
LANE_WORDS = 250_000

# Excerpts overlap, so a batch's output can be many times larger than its input texts.
_SLICE_BATCH_BYTES = 1 << 18

_ANCHOR_SPANS_SCHEMA = "stretches array<struct<anchor: bigint, start: int, stop: int>>"
_OCCURRENCE_SCHEMA = "doc_id bigint, start int, stop int, first_doc_id bigint"
_WORD_AND_SPACE_PATTERN = re.compile(f"[^{WHITESPACE}]+[{WHITESPACE}]*")


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word in a window that also occurs in a document with a smaller id.

    Returns doc_id, n_words, n_removed, `removed` (word index ranges, end exclusive) and the
    remaining text with its original whitespace. Windows are matched against the original input,
    and repeats within a single document are kept. Null text is treated as empty. Rows are
    deduplicated by id, keeping the text that sorts first; nothing is removed from rows with a
    null id. Other columns are ignored, and empty input produces empty output.
    """
    texts = deduplicate_by_id(select_texts(docs))

    def collect_matches_by_document() -> DataFrame:
        grouped = _find_occurrences(texts, window).groupBy("doc_id")
        return grouped.agg(F.collect_list(F.struct("start", "stop")).alias("found"))

    matches = stage_result(docs.sparkSession, collect_matches_by_document)
    return map_batches(
        shuffle_join(texts, matches, ["doc_id"], rare=True),
        _remove_word_ranges,
        """doc_id bigint, n_words bigint, n_removed bigint,
        removed array<struct<start: int, stop: int>>, text string""",
    )


def locate_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return the possibly overlapping word ranges that `remove_repeats` would remove.

    Each range includes the id of the earliest document containing one of its matched passages.
    """
    texts = deduplicate_by_id(select_texts(docs))
    return stage_result(
        docs.sparkSession, partial(_find_occurrences, texts, window)
    ).frame


def _find_occurrences(texts: DataFrame, window: int) -> DataFrame:
    texts = texts.where("doc_id IS NOT NULL")
    schema = f"doc_id bigint, digest binary, {_ANCHOR_SPANS_SCHEMA}"
    doc_spans = stage_dataframe(
        map_batches(texts, partial(_compute_anchor_spans, window), schema)
    )
    passages = stage_dataframe(
        _find_repeated_passages(texts, doc_spans.where("size(stretches) > 0"), window)
    )
    return _search_shards(
        stage_dataframe(_shard_search_inputs(texts, doc_spans, passages, window))
    )


def _find_repeated_passages(
    texts: DataFrame, doc_spans: DataFrame, window: int
) -> DataFrame:
    """Return each repeated passage's anchor and window range in the first document containing it."""
    groups = doc_spans.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    flagged = lookup_join(doc_spans, groups.where("n > 1").drop("n"), ["digest"])
    spans = flagged.where("first IS NULL OR first = doc_id").selectExpr(
        "doc_id", "first IS NOT NULL AS copied", "inline(stretches)"
    )
    duplicates = spans.where("copied").selectExpr(
        "doc_id", "0L AS run", "anchor", "start", "stop"
    )
    runs = _assign_run_ids(
        _find_repeated_windows(texts, spans.drop("copied"), window)
    ).unionByName(duplicates)
    return (
        runs.groupBy("doc_id", "run", F.expr(f"start DIV {PASSAGE_WINDOWS}"))
        .agg(
            F.min_by("anchor", "start").alias("anchor"),
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
        )
        .select("doc_id", "anchor", "start", "stop")
    )


def _find_repeated_windows(
    texts: DataFrame, stretches: DataFrame, window: int
) -> DataFrame:
    """Return the first occurrence and statistics of each window found in multiple documents."""
    in_multiple_docs = F.expr("min(doc_id) < max(doc_id) AS recurs")
    anchors = (
        stretches.groupBy("anchor")
        .agg(in_multiple_docs)
        .where("recurs")
        .select("anchor")
    )
    candidates = (
        lookup_join(stretches, anchors, ["anchor"], "left_semi")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("anchor", "start", "stop")).alias("stretches"))
    )
    windows = map_batches(
        shuffle_join(texts, stage_with_stats(candidates), ["doc_id"], "inner"),
        partial(_extract_windows, window),
        "words bigint, next_word bigint, anchor bigint, doc_id bigint, start int",
    )
    window_stats = windows.groupBy("words", "anchor").agg(
        in_multiple_docs,
        F.min("doc_id").alias("doc_id"),
        F.min_by("start", "doc_id").alias("start"),
        F.count("*").alias("n"),
        F.expr("min(next_word) = max(next_word) AS one_sequel"),
    )
    return window_stats.where("recurs")


def _assign_run_ids(windows: DataFrame) -> DataFrame:
    """Assign an id to each run of windows that always co-occur, starting at 1 per document.

    Two windows share a run if the first is always followed by the second and their counts match.
    """
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    continues_run = (
        F.lag("one_sequel").over(window_spec)
        & (F.lag("n").over(window_spec) == F.col("n"))
        & (F.lag("start").over(window_spec) == F.col("start") - 1)
    )
    cumulative_spec = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return windows.withColumn("follows", continues_run).select(
        "doc_id",
        F.count_if(F.expr("follows IS NOT TRUE")).over(cumulative_spec).alias("run"),
        "anchor",
        "start",
        F.expr("start + 1 AS stop"),
    )


def _shard_search_inputs(
    texts: DataFrame, doc_spans: DataFrame, passages: DataFrame, window: int
) -> DataFrame:
    """Return the text and shard of every passage and of every excerpt that may contain one.

    A skewed anchor with too many passages for one automaton is salted into several parts by the
    hash of each passage's first window.
    """
    passages = passages.withColumn("n_words", F.expr(f"stop - start + {window - 1}"))
    shard_count = max(
        1, math.ceil((passages.agg(F.sum("n_words")).first()[0] or 0) / AUTOMATON_WORDS)
    )
    anchor_stats = stage_with_stats(
        passages.groupBy("anchor").agg(
            F.max("n_words").alias("longest"),
            F.ceil(F.sum("n_words") / AUTOMATON_WORDS).alias("parts"),
        )
    )

    def build_slice_expr(is_passage: bool, n_starts: str, n_words: str) -> str:
        return f"""struct({is_passage} AS is_passage, anchor, parts, start,
            {n_starts} AS openings, {n_words} AS n_words) AS piece"""

    spans = doc_spans.selectExpr("doc_id", "inline(stretches)")
    excerpts = lookup_join(spans, anchor_stats, ["anchor"], "inner").selectExpr(
        "doc_id", build_slice_expr(False, "stop - start", "stop - start - 1 + longest")
    )
    slices_by_doc = (
        lookup_join(passages, anchor_stats, ["anchor"])
        .selectExpr("doc_id", build_slice_expr(True, "1", "n_words"))
        .union(excerpts)
        .groupBy("doc_id")
        .agg(F.collect_list("piece").alias("pieces"))
    )
    return map_batches(
        shuffle_join(texts, stage_with_stats(slices_by_doc), ["doc_id"], "inner"),
        partial(_slice_texts, window, shard_count),
        "shard bigint, is_passage boolean, doc_id bigint, start int, n_words int, text string",
        limit=_SLICE_BATCH_BYTES,
    )


def _search_shards(slices: DataFrame) -> DataFrame:
    """Match excerpts per shard, salting large shards into lanes that each rebuild the automaton."""
    lane_count = F.ceil(F.sum("n_words") / LANE_WORDS).alias("lanes")
    lanes_per_shard = slices.where("NOT is_passage").groupBy("shard").agg(lane_count)
    lane_ids = "if(is_passage, sequence(0L, lanes - 1), array(pmod(xxhash64(doc_id, start), lanes)))"
    joined = lookup_join(slices, lanes_per_shard, ["shard"], "inner")
    schema = arrow_schema(_OCCURRENCE_SCHEMA)

    def search_lane(lane: pa.Table) -> pa.Table:
        is_passage = lane["is_passage"].to_numpy()
        passages = lane.filter(is_passage)
        excerpts = lane.filter(~is_passage)
        matches = (
            list(_find_matching_ranges(_build_automaton(passages), excerpts))
            if len(passages)
            else []
        )
        return pa.Table.from_struct_array(pa.array(matches, pa.struct(schema)))

    grouped = joined.withColumn("lane", F.explode(F.expr(lane_ids))).groupBy(
        "shard", "lane"
    )
    return grouped.applyInArrow(search_lane, _OCCURRENCE_SCHEMA)


def _compute_anchor_spans(window: int, batch: pa.RecordBatch) -> Columns:
    """Compute each text's digest and its spans of consecutive windows that share an anchor."""
    words = split_words(batch["text"]).hashes()
    ngram_size = max(1, 2 * window // 5)
    anchors = reduce_sliding_windows(
        reduce_sliding_windows(words, ngram_size), window - ngram_size + 1, np.minimum
    )
    positions = anchors.places()
    is_span_start = run_start_mask(anchors.values) | (positions % PASSAGE_WINDOWS == 0)
    span_anchors = anchors.where(is_span_start)
    starts = positions[is_span_start]
    stops = starts + np.diff(np.flatnonzero(is_span_start), append=len(is_span_start))
    spans = pa.StructArray.from_arrays(
        [span_anchors.values.view(np.int64), starts, stops], ["anchor", "start", "stop"]
    )
    return {
        "doc_id": batch["doc_id"],
        "digest": [xxh3_128_digest(words[row]) for row in range(len(words))],
        "stretches": pa.ListArray.from_arrays(span_anchors.offsets, spans),
    }


def _extract_windows(window: int, batch: pa.RecordBatch) -> Columns:
    """Return every window in the given spans with the next word's hash (0 at the end of a text)."""
    words = split_words(batch["text"]).hashes()
    hashes = reduce_sliding_windows(words, window)
    parent_rows, spans = _flatten_struct_lists(batch["stretches"])
    counts = spans["stop"] - spans["start"]
    rows = np.repeat(parent_rows, counts)
    starts = concat_ranges(spans["start"], counts)
    next_indices = words.offsets[rows] + starts + window
    next_words = words.values.take(next_indices, mode="clip") * (
        next_indices < words.offsets[rows + 1]
    )
    return {
        "words": hashes.values[hashes.offsets[rows] + starts].view(np.int64),
        "next_word": next_words.view(np.int64),
        "anchor": np.repeat(spans["anchor"], counts),
        "doc_id": batch["doc_id"].take(rows),
        "start": starts,
    }


def _slice_texts(window: int, shard_count: int, batch: pa.RecordBatch) -> Columns:
    """Emit each requested text slice once per shard that its candidate start windows hash to."""
    words = split_words(batch["text"])
    hashes = reduce_sliding_windows(words.hashes(), window)
    parent_rows, slices = _flatten_struct_lists(batch["pieces"])
    counts = slices["openings"]
    start_hashes = hashes.values[
        concat_ranges(hashes.offsets[parent_rows] + slices["start"], counts)
    ]
    salts = start_hashes % np.repeat(slices["parts"], counts).view(np.uint64)
    shard_ids = (
        combine(np.repeat(slices["anchor"], counts).view(np.uint64), salts)
        % shard_count
    )
    shards = Ragged(shard_ids.view(np.int64), lengths_to_offsets(counts)).distinct()

    slice_indices = shards.row_numbers()
    rows = parent_rows[slice_indices]
    starts = slices["start"][slice_indices]
    lengths = np.minimum(
        slices["n_words"][slice_indices], words.codes.lengths[rows] - starts
    )
    codes = words.codes.values[
        concat_ranges(words.codes.offsets[rows] + starts, lengths)
    ]
    return {
        "shard": shards.values,
        "is_passage": slices["is_passage"][slice_indices],
        "doc_id": batch["doc_id"].take(rows),
        "start": starts,
        "n_words": lengths,
        "text": words.join(Ragged(codes, lengths_to_offsets(lengths))),
    }


def _build_automaton(passages: pa.Table) -> ahocorasick.Automaton:
    """Index passages, space-padded to match whole words only. Duplicates keep the smallest doc_id."""
    automaton = ahocorasick.Automaton()
    for passage in passages.sort_by([("doc_id", "descending")]).to_pylist():
        automaton.add_word(
            f" {passage['text']} ", (passage["doc_id"], passage["n_words"])
        )
    automaton.make_automaton()
    return automaton


def _find_matching_ranges(
    automaton: ahocorasick.Automaton, excerpts: pa.Table
) -> Iterator[tuple]:
    """Yield the word ranges in each excerpt that match passages from earlier documents.

    Near-duplicate texts produce many nested passages, so matches are merged incrementally. The
    automaton reports them in order of end position.
    """
    for excerpt in excerpts.select(["doc_id", "start", "text"]).to_pylist():
        doc_id, stop, text = excerpt["doc_id"], excerpt["start"], f" {excerpt['text']} "
        merged, cursor = [], 1
        for end, (first_doc_id, n_words) in automaton.iter(text):
            if first_doc_id >= doc_id:
                continue
            stop = stop + text.count(" ", cursor, end + 1)
            cursor = end + 1
            start = stop - n_words
            while merged and merged[-1][1] >= start:
                prev_start, _, prev_doc_id = merged.pop()
                start = min(start, prev_start)
                first_doc_id = min(first_doc_id, prev_doc_id)
            merged.append((start, stop, first_doc_id))
        yield from ((doc_id, *match) for match in merged)


def _remove_word_ranges(batch: pa.RecordBatch) -> Columns:
    offsets = lengths_to_offsets(count_words(batch["text"]))
    parent_rows, ranges = _flatten_struct_lists(batch["found"])
    base = offsets[parent_rows]
    is_removed = Ragged(
        range_coverage_mask(offsets[-1], base + ranges["start"], base + ranges["stop"]),
        offsets,
    )
    texts = batch["text"].to_pylist()
    removed = [[]] * len(batch)
    for row in np.unique(parent_rows):
        texts[row] = "".join(
            compress(
                _WORD_AND_SPACE_PATTERN.findall(texts[row]), (~is_removed[row]).tolist()
            )
        )
        boundaries = np.flatnonzero(
            np.diff(is_removed[row], prepend=False, append=False)
        )
        removed[row] = list(zip(boundaries[::2], boundaries[1::2], strict=True))
    return {
        "doc_id": batch["doc_id"],
        "n_words": is_removed.lengths,
        "n_removed": is_removed.reduce(np.add, np.int64),
        "removed": removed,
        "text": texts,
    }


def _flatten_struct_lists(
    lists: pa.ListArray,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten a list-of-structs column into parent row indices and one array per field."""
    structs = lists.flatten()
    parent_rows = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    fields = zip(structs.type.names, structs.flatten(), strict=True)
    return parent_rows, {
        name: values.to_numpy(zero_copy_only=False) for name, values in fields
    }
