"""Test the predefined queries on the sample tables against brute-force results."""

from collections import Counter
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest

from ordermill.llm import queries
from ordermill.llm.chunks import load_tokenizer
from tests.compare import assert_rows_equal, collect_rows
from tests.llm import brute_force
from tests.llm.brute_force import digest


@pytest.fixture(scope="module")
def texts(spark, medium_dir):
    return dict(
        sorted(
            collect_rows(queries.read_table(spark, medium_dir).select("doc_id", "text"))
        )
    )


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(queries.get_tokenizer_path())


@pytest.fixture(scope="module")
def ids(texts, tokenizer):
    return {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


def test_bpe_round_trip(spark, medium_dir, tokenizer, ids):
    expected = [
        (
            doc_id,
            len(token_ids),
            digest(" ".join(map(str, token_ids))),
            digest(tokenizer.decode(token_ids, False)),
        )
        for doc_id, token_ids in ids.items()
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, medium_dir), expected)


def test_token_file_contents(spark, medium_dir, ids):
    ids_with_eos = [np.array([*token_ids, 1], "<u4") for token_ids in ids.values()]
    offsets = accumulate(map(len, ids_with_eos), initial=0)
    expected = zip(
        ids, offsets, map(len, ids_with_eos), map(crc32, ids_with_eos), strict=False
    )
    assert_rows_equal(queries.token_file_contents(spark, medium_dir), expected)


def test_toxicity_scores(spark, medium_dir, texts):
    scores = queries.toxicity_scores(spark, medium_dir).collect()
    labels_df = queries.read_table(spark, medium_dir, "labels")
    labels = dict(collect_rows(labels_df.select("doc_id", "toxic")))
    assert_rows_equal(
        [row[:2] for row in scores],
        [(doc_id, crc32(b"%d" % doc_id) % 5 == 0) for doc_id in texts],
    )
    held_out_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    confusion = Counter((labels[row.doc_id], row.predicted) for row in held_out_rows)
    assert (
        confusion[0, 1] <= 0.03 * confusion[0, 0] and confusion[1, 1] >= confusion[1, 0]
    )


def test_near_duplicates(spark, medium_dir, texts):
    expected = brute_force.near_duplicate_groups(texts, 85)
    assert_rows_equal(queries.near_duplicates(spark, medium_dir), expected)


def test_contaminated_documents(spark, medium_dir, texts):
    benchmark = queries.read_table(spark, medium_dir, "benchmark").collect()
    items = [brute_force.tokens(item.text) for item in benchmark]
    tokenised = ((doc_id, brute_force.tokens(text)) for doc_id, text in texts.items())
    expected = [
        (doc_id, sum(brute_force.overlaps(tokens, item) for item in items))
        for doc_id, tokens in tokenised
    ]
    flagged_df = queries.contaminated_documents(spark, medium_dir)
    assert_rows_equal(flagged_df.select("doc_id", "n_items"), expected)


def test_repeated_passages(spark, medium_dir, texts):
    word_counts = {
        doc_id: len(brute_force.words(text)) for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            word_counts[doc_id],
            word_counts[doc_id] - len(retained_words),
            digest(" ".join(retained_words)),
        )
        for doc_id, retained_words in brute_force.remove_repeated_spans(
            texts, 50
        ).items()
    ]
    assert_rows_equal(queries.repeated_passages(spark, medium_dir), expected)


def test_quality_verdicts(spark, medium_dir, texts):
    verdicts_df = queries.quality_verdicts(spark, medium_dir)
    expected = [
        (doc_id, *brute_force.quality_measures(text)) for doc_id, text in texts.items()
    ]
    assert_rows_equal(verdicts_df.drop("kept"), expected)
    labelled_rows = verdicts_df.join(
        queries.read_table(spark, medium_dir, "labels"), "doc_id"
    ).collect()
    matches_label = [
        row.kept == (row.quality == 1 and not row.base_failed) for row in labelled_rows
    ]
    assert np.mean(matches_label) > 0.98


def test_personal_data(spark, medium_dir, texts):
    rows = collect_rows(queries.personal_data(spark, medium_dir))
    assert len(rows) == len(texts)
    for doc_id, *counts, identifier_digest, reported_spans in rows:
        spans = brute_force.identifier_spans(texts[doc_id])
        expected_spans = [":".join(map(str, span)) for span in spans]
        assert counts == list(
            map([span[0] for span in spans].count, brute_force.PII_PATTERNS)
        )
        assert identifier_digest == digest(",".join(expected_spans))
        assert set(expected_spans) <= set(reported_spans.split(",")) and bool(
            expected_spans
        ) == bool(reported_spans)


def test_shard_contents(spark, medium_dir, texts):
    sizes = {doc_id: len((text or "").encode()) for doc_id, text in texts.items()}
    contents_df = queries.shard_contents(spark, medium_dir).select(
        "doc_id", "n_bytes", "shard_bytes"
    )
    assert_rows_equal(
        contents_df,
        [(doc_id, size, sum(sizes.values())) for doc_id, size in sizes.items()],
    )
