"""Test contamination detection against brute-force alignment. All benchmark items are synthetic."""

import random
from itertools import combinations

from ordermill.llm import contamination
from ordermill.llm.contamination import (
    SEED_MASKS,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contamination,
)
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


def make_benchmark_df(spark, items):
    return frame(spark, items, "item_id bigint, text string")


def test_seed_masks_cover_every_qualifying_overlap():
    mask_offsets = [
        [offset for offset, bit in enumerate(mask) if bit == "1"] for mask in SEED_MASKS
    ]
    for n_matches, max_substitutions in {
        8: 2,
        9: 2,
        10: 2,
        11: 2,
        12: 3,
        13: 4,
    }.items():
        for matched in map(
            set, combinations(range(n_matches + max_substitutions), n_matches)
        ):
            assert any(
                {start + offset for offset in mask} <= matched
                for mask in mask_offsets
                for start in matched
            )


def test_detects_overlaps_with_substitutions_using_undersized_filter(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(contamination, "MAX_FILTER_LOG", 12)
    rng = random.Random(0)
    items = [
        generate_words(length, length, vocabulary=60)
        for length in (7, 8, 10, 14, 16, 17, 25, 40)
    ]

    def embed_mutated_item(seed):
        item = rng.choice(items)
        mutated = replace_words(
            item, rng.sample(range(len(item)), rng.randrange(len(item) // 2))
        )
        prefix, suffix = (
            text(seed + offset, rng.choice([0, 40]), 60) for offset in (0, 1000)
        )
        return f"{prefix} {mutated} {suffix}"

    texts = [*ODD_TEXTS, *map(embed_mutated_item, range(100, 400))]
    tokenised = map(brute_force.tokens, texts)
    overlap_counts = [
        sum(brute_force.overlaps(tokens, item) for item in items)
        for tokens in tokenised
    ]
    assert 50 < sum(overlap_counts) < 250
    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    flagged_df = flag_contamination(
        make_documents_df(spark, enumerate(texts)), benchmark_df
    ).drop("longest_overlap")
    assert_rows_equal(
        flagged_df,
        [(doc_id, count > 0, count) for doc_id, count in enumerate(overlap_counts)],
    )


def test_matching_ignores_case_punctuation_and_unicode_form(spark):
    item = generate_words(1, 30)
    variant = ", ".join(item[5:25]).upper().replace("Ü", "U\N{COMBINING DIAERESIS}")
    chinese = "".join(map(chr, range(0x4E00, 0x4E14)))
    docs_df = make_documents_df(
        spark, [(1, f"{text(2, 40_000)} ({variant})"), (2, f"龍{chinese}龍")]
    )
    overlaps_df = find_benchmark_overlaps(
        docs_df, make_benchmark_df(spark, [(8, " ".join(item)), (9, chinese)])
    )
    assert_rows_equal(
        overlaps_df.drop("text_hash"), [(1, 8, 40_000, 40_020, 5), (2, 9, 1, 21, 0)]
    )


def test_phrase_shared_by_all_items_must_meet_minimum_length(spark):
    boilerplate = generate_words(1, 13)
    benchmark_df = make_benchmark_df(
        spark, [(i, f"{' '.join(boilerplate)} {text(i, 20)}") for i in range(100, 140)]
    )
    rows = [
        (i, f"{text(i, 30)} {' '.join(boilerplate[: 12 + i % 2])}")
        for i in range(1000, 1100)
    ]
    docs_df = make_documents_df(spark, rows)
    flags = {0: (False, 0, 0), 1: (True, 40, 13)}
    assert_rows_equal(
        flag_contamination(docs_df, benchmark_df),
        [(doc_id, *flags[doc_id % 2]) for doc_id, _ in rows],
    )
    assert_rows_equal(
        drop_contaminated(docs_df, benchmark_df).select("doc_id", "text"), rows[::2]
    )


def test_rows_with_duplicate_or_null_ids_are_filtered_independently(spark):
    item_text = text(1, 20)
    item_words = generate_words(1, 20)
    benchmark_df = make_benchmark_df(
        spark, [(None, item_text), (None, item_text), (2, None), (3, "")]
    )
    clean_rows = [(1, " ".join(item_words[:10])), (2, " ".join(item_words[10:]))]
    clean_rows += [(None, "x"), (3, None), (3, None)]
    clean_df = drop_contaminated(
        make_documents_df(spark, [*clean_rows, (1, item_text), (None, item_text)]),
        benchmark_df,
    )
    assert_rows_equal(
        clean_df, [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in clean_rows]
    )


def test_empty_benchmark_or_documents(spark):
    rows = [(1, text(1, 20))]
    assert_rows_equal(
        flag_contamination(
            make_documents_df(spark, rows), make_benchmark_df(spark, [])
        ),
        [(1, False, 0, 0)],
    )
    assert_rows_equal(
        flag_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ),
        [],
    )
