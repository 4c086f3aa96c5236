"""Test passage deduplication against a brute-force set of all previously seen windows."""

import random

from ordermill.llm import repeats
from ordermill.llm.repeats import locate_repeats, remove_repeats
from tests.compare import assert_rows_equal, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    ODD_TEXTS,
    make_documents_df,
    replace_words,
    generate_words,
    text,
)


def assert_matches_brute_force(spark, texts, window):
    texts_by_id = dict(
        zip(random.Random(1).sample(range(-500, 500), len(texts)), texts, strict=True)
    )
    expected_words = brute_force.remove_repeated_spans(texts_by_id, window)
    rows = collect_rows(
        remove_repeats(make_documents_df(spark, texts_by_id.items()), window)
    )
    assert len(rows) == len(texts)
    for doc_id, n_words, n_removed, removed_spans, retained_text in rows:
        assert brute_force.words(retained_text) == expected_words[doc_id]
        assert (
            n_words
            == len(brute_force.words(texts_by_id[doc_id]))
            == n_removed + len(expected_words[doc_id])
        )
        assert n_removed == sum(span["stop"] - span["start"] for span in removed_spans)


def test_matches_brute_force_on_shared_passages_and_duplicates(spark):
    rng = random.Random(0)
    source_words = generate_words(1, 30_000)

    def embed_passage(seed):
        start = rng.choice([0, 29_700, rng.randrange(400)])
        passage = source_words[start : start + rng.choice([49, 50, 51, 80, 300])]
        prefix, suffix = (
            text(seed + offset, rng.randrange(30)) for offset in (0, 1000)
        )
        return f"{prefix}\n{'  '.join(passage)} {suffix}"

    texts = [
        *ODD_TEXTS,
        *ODD_TEXTS,
        "ha " * 60,
        " ".join(source_words),
        *map(embed_passage, range(10, 90)),
    ]
    texts += [
        *[text(2, 400)] * 40,
        *[text(3, 49)] * 2,
        text(4, 60),
        text(4, 60).upper(),
    ]
    texts += [
        replace_words(generate_words(5, 300), rng.sample(range(300), 3), i)
        for i in range(40)
    ]
    assert_matches_brute_force(spark, [*texts, f"{text(6, 70)} {text(6, 70)}"], 50)


def test_overlapping_repeats_with_small_automata(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(repeats, "PASSAGE_WINDOWS", 7)
    monkeypatch.setattr(repeats, "AUTOMATON_WORDS", 500)
    monkeypatch.setattr(repeats, "LANE_WORDS", 1000)
    texts = [text(seed % 110, seed % 110, vocabulary=2) for seed in range(120)]
    assert_matches_brute_force(spark, texts, 13)


def test_handles_duplicate_and_null_ids_and_preserves_whitespace(spark):
    rows = [
        (1, "a b c"),
        (2, "x\n\ny a b c z"),
        (2, "x\n\ny a b c z"),
        (2, "y"),
        (None, "a b c"),
    ]
    assert_rows_equal(
        remove_repeats(make_documents_df(spark, rows), window=3),
        [
            (1, 3, 0, [], "a b c"),
            (2, 6, 3, [{"start": 2, "stop": 5}], "x\n\ny z"),
            (None, 3, 0, [], "a b c"),
        ],
    )


def test_repeat_references_document_of_first_occurrence(spark):
    rows = [(7, "p a b c d"), (8, "q r a b c d s"), (9, "aa b c dd")]
    assert_rows_equal(
        locate_repeats(make_documents_df(spark, rows), window=3), [(8, 2, 6, 7)]
    )


def test_nested_passages_are_merged(spark):
    words = generate_words(1, 40)
    excerpts = [
        " ".join(words[start:stop]) for start in range(10) for stop in range(30, 40)
    ]
    docs_df = make_documents_df(
        spark, [*enumerate(excerpts * 2), (999, " ".join(words))]
    )
    occurrences = collect_rows(locate_repeats(docs_df, window=20).where("doc_id = 999"))
    assert len(occurrences) < 5 and min(occurrences)[1:3] == (0, 39)


def test_empty_input(spark):
    assert_rows_equal(remove_repeats(make_documents_df(spark, [])), [])
