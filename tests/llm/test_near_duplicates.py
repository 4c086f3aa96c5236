"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import pairwise

import numpy as np
import pytest

from ordermill.llm import near_duplicates, sketches
from ordermill.llm.components import connected_components
from ordermill.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from ordermill.llm.ragged import Ragged
from ordermill.llm.sketches import SimilarityConfig
from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    ODD_TEXTS,
    make_documents_df,
    replace_words,
    generate_words,
    text,
)
from tests.samples import frame


def make_corpus():
    """Build a corpus with exact duplicates, transitive matches, and clusters and pairs around the threshold."""
    rng = random.Random(0)
    base_words = generate_words(1, 150)
    long_doc_words = generate_words(2, 20_000)
    texts = [*ODD_TEXTS, *ODD_TEXTS, "ONE", "É", "é", *[text(3, 30)] * 60]
    texts += [
        replace_words(base_words, rng.sample(range(0, 150, 15), rng.randrange(6)))
        for _ in range(90)
    ]
    texts += [
        replace_words(base_words, rng.sample(range(150), rng.randrange(1, 5)), i)
        for i in range(60)
    ]
    texts += [
        " ".join(long_doc_words[start : start + 100]) for start in range(0, 150, 6)
    ]
    texts += [text(4, 104), text(4, 89), text(5, 104), text(5, 88)]
    texts += [
        replace_words(long_doc_words, []),
        replace_words(long_doc_words, range(19_000, 20_000, 9)),
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


def test_groups_match_brute_force(spark):
    groups_df = group_near_duplicates(
        make_documents_df(spark, make_corpus().items()), SimilarityConfig(85)
    )
    assert_rows_equal(groups_df, brute_force.near_duplicate_groups(make_corpus(), 85))


def test_groups_match_brute_force_with_small_tiles_and_no_broadcasts(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_SKETCHES", 16)
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 6000)
    groups_df = group_near_duplicates(make_documents_df(spark, make_corpus().items()))
    assert_rows_equal(groups_df, brute_force.near_duplicate_groups(make_corpus(), 80))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    duplicate_text = text(1, 50)
    unique_text = text(2, 50)
    retained_rows = [
        (1, duplicate_text),
        (3, unique_text),
        (None, duplicate_text),
        (None, duplicate_text),
        (4, None),
        (5, ""),
    ]
    dropped_rows = [
        (2, f"{duplicate_text} more"),
        (1, duplicate_text),
        (3, "über"),
        (3, None),
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, dropped_rows + retained_rows)
    )
    assert_rows_equal(
        deduplicated_df,
        [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in retained_rows],
    )


def test_empty_input(spark):
    assert_rows_equal(group_near_duplicates(make_documents_df(spark, [])), [])


def test_connected_components_on_long_chain_and_large_star(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(100, 400))]
    edges += [(70, 70), (71, 72), (72, 71)]
    roots = brute_force.least_reachable(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(frame(spark, edges, "a bigint, b bigint"))
    assert_rows_equal(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


@pytest.mark.parametrize("percent", [50, 85, 95])
def test_odd_sketches_estimate_high_similarities_accurately(percent):
    elements = np.random.default_rng(percent).integers(
        2**64, size=(500, 200), dtype=np.uint64
    )
    set_size = 100 + percent
    left_minhashes, right_minhashes = (
        sketches.compute_minhashes(Ragged.from_matrix(subset))
        for subset in (elements[:, :set_size], elements[:, -set_size:])
    )
    distances = sketches.hamming_distances(
        *map(sketches.odd_sketches, (left_minhashes, right_minhashes))
    )
    config = SimilarityConfig(85)
    if percent < config.percent:
        assert (distances > config.max_distance).all()
        return
    band_keys = (
        sketches.compute_band_keys(minhashes, *config.banding)
        for minhashes in (left_minhashes, right_minhashes)
    )
    assert (
        np.equal(*band_keys).any(axis=1).all()
        and (distances <= config.max_distance).all()
    )
    errors = sketches.estimate_jaccard(distances) - percent / 100
    assert abs(errors.mean()) < 0.005 and errors.std() < 0.03
