"""Test quality rules, their metrics and their execution order."""

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm import quality
from ordermill.llm.quality import (
    RULES,
    Texts,
    assess_quality,
    drop_low_quality,
    run_cascade,
)
from tests.compare import assert_rows_equal, get_query_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    ODD_TEXTS,
    make_documents_df,
    generate_words,
    text,
)

CLEAN_TEXTS = [text(1, 10), text(2, 300).replace(" ba", ".\nBa"), text(3, 100_000)]

# Synthetic low-quality texts, each keyed by the single rule it violates.
LOW_QUALITY_TEXTS = {
    "too_few_words": text(4, 9),
    "repeated_phrases": f"{text(5, 11)} {text(6, 78)} {text(5, 11)}",
    "many_symbols": "| ".join(generate_words(7, 50)),
    "repeated_lines": text(8, 200) + "\nbuy" * 4,
    "odd_word_length": " ".join(word * 5 for word in generate_words(9, 30)),
    "mostly_capitals": text(10, 40).upper(),
    "few_letters": " ".join(map(str, range(100, 140))),
    "stuttering": " ".join(f"{word} {word}" for word in generate_words(12, 20)),
    "one_word_dominates": " cheap ".join(generate_words(11, 40)),
}


@pytest.mark.parametrize("name", RULES)
def test_each_rule_rejects_only_the_text_that_violates_it(name):
    texts = [*CLEAN_TEXTS, *LOW_QUALITY_TEXTS.values()]
    assert RULES[name](Texts(pa.array(texts))).tolist() == [
        doc_text == LOW_QUALITY_TEXTS[name] for doc_text in texts
    ]


def test_metrics_and_filtering_on_edge_cases(spark):
    borderline_text = f"{text(5, 10)} {text(6, 80)} {text(5, 10)}"
    repetitive_texts = [
        text(seed, 80, vocabulary=3).replace(" bake", "\n \nbake") for seed in range(20)
    ]
    rows = [
        *enumerate(
            [
                *ODD_TEXTS,
                *CLEAN_TEXTS,
                *LOW_QUALITY_TEXTS.values(),
                borderline_text,
                *repetitive_texts,
            ]
        )
    ]
    rows += [(None, CLEAN_TEXTS[0]), (1, CLEAN_TEXTS[0]), (1, CLEAN_TEXTS[0])]
    valid_rows = [row for row in rows if row[1] in (*CLEAN_TEXTS, borderline_text)]

    assessed_df = assess_quality(make_documents_df(spark, rows)).drop("rejected_by")
    compute_metrics = brute_force.quality_measures
    assert_rows_equal(
        assessed_df,
        [(row[0], *compute_metrics(row[1]), row in valid_rows) for row in rows],
    )
    filtered_df = drop_low_quality(make_documents_df(spark, rows))
    assert_rows_equal(
        filtered_df,
        [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in valid_rows],
    )
    assert "Exchange" not in get_query_plan(filtered_df)


def test_rejection_rate_excludes_rows_rejected_by_earlier_rules():
    rejected = np.array(
        [[1, 1, 0, 0]] * 5 + [[0, 0, 1, 0]] * 2 + [[0, 0, 0, 0]] * 3, bool
    )
    steps = quality.order_rules(
        ["same", "cheap", "dear", "idle"], np.array([2, 1, 9, 3]), rejected
    )
    assert steps == [
        ("cheap", 1, 0.5),
        ("dear", 9, 0.4),
        ("same", 2, 0),
        ("idle", 3, 0),
    ]


def test_plan_cascade_orders_most_selective_rule_first(spark):
    rows = enumerate(
        [*[LOW_QUALITY_TEXTS["many_symbols"]] * 30, *[CLEAN_TEXTS[1]] * 30]
    )
    first_step, *other_steps = quality.plan_cascade(make_documents_df(spark, rows))
    assert (first_step.rule, first_step.rejection_rate, len(other_steps)) == (
        "many_symbols",
        0.5,
        len(RULES) - 1,
    )


def test_cascade_short_circuits_on_rejected_texts():
    evaluated_texts = []

    def spy_rule(texts):
        evaluated_texts.extend(texts.texts.to_pylist())
        return texts.n_words > 100

    rules = {"short": RULES["too_few_words"], "long": spy_rule}
    reasons = run_cascade(
        rules, Texts(pa.array(["few", CLEAN_TEXTS[0], None, CLEAN_TEXTS[1]]))
    )
    assert reasons.to_pylist() == ["short", None, "short", "long"]
    assert evaluated_texts == CLEAN_TEXTS[:2]


def test_empty_input(spark):
    assert_rows_equal(assess_quality(make_documents_df(spark, [])), [])
