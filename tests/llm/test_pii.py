"""Test PII sanitisation. All names, addresses and numbers are synthetic."""

import random

import pytest

from ordermill.llm.pii import RedactionPolicy, sanitise
from tests.compare import assert_rows_equal, get_query_plan, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import ODD_TEXTS, make_documents_df, text

TEXT_FRAGMENTS = [
    "4111 1111-1111 1111",
    "4111111111111112",
    "+1 (202) 555-0143",
    "10.0.0.255",
    "1.2.3.256",
]
TEXT_FRAGMENTS += [
    "0001.2.3.4",
    "jo.e+x@mail.example",
    "@b.example",
    *"+.-_ \n1a😀",
    " ",
    " ",
]

PHONE = "+1 202 555 0143"
FILLER_TEXT = "the " * 100
SANITISATION_CASES = {
    f"Call Quillfeather, the Marzipaner, on {PHONE}.": "Call [REMOVED], the Mar…, on [PHONE].",
    f"{PHONE} is the marzipaner Quillfeather {FILLER_TEXT}QUILLFEATHER Distant": (
        f"[PHONE] [REMOVED] the mar… [REMOVED] {FILLER_TEXT}[REMOVED] [REMOVED]"
    ),
    f"Distant {FILLER_TEXT}+1 (202) 555-0143 quillfeather marzipaner": (
        f"[REMOVED] {FILLER_TEXT}[PHONE] [REMOVED] mar…"
    ),
    "Copied once@mail.example often": "[REMOVED] [EMAIL] [REMOVED]",
    "+378282246310005 or 10.0.0.1@b.example": "[PHONE] [REMOVED] [EMAIL]",
    None: None,
}


def spans_to_tuples(spans):
    return [tuple(span.values()) for span in spans]


@pytest.fixture
def corpus(spark):
    clean_texts = [f"Call the market on {text(seed, 20)}" for seed in range(60)]
    rows = [
        *enumerate([*SANITISATION_CASES, *clean_texts]),
        *[(None, "Copied once@mail.example often")] * 5,
    ]
    return make_documents_df(spark, rows).selectExpr("*", "1 AS pii_spans"), rows


def test_identifier_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    texts = [
        *ODD_TEXTS,
        *("".join(rng.choices(TEXT_FRAGMENTS, k=12)) for _ in range(600)),
    ]
    texts.append(" ".join(rng.choices(TEXT_FRAGMENTS, k=20_000)))
    expected = list(map(brute_force.identifier_spans, texts))
    texts += ["1" * 200_000, "a" * 200_000 + " @", "a@" + "b." * 100_000]
    expected += [[], [], [("email", 0, 200_001)]]

    sanitised_df = sanitise(
        make_documents_df(spark, enumerate(texts)), RedactionPolicy(min_texts=10**6)
    )
    rows = sorted(collect_rows(sanitised_df.select("doc_id", "pii_spans")))
    assert [spans_to_tuples(spans) for _, spans in rows] == expected


def test_quasi_identifiers_are_generalised_or_removed(corpus):
    docs_df, rows = corpus
    sanitised_df = sanitise(docs_df)
    assert sanitised_df.columns == docs_df.columns
    assert_rows_equal(
        sanitised_df.select("doc_id", "text"),
        [(doc_id, SANITISATION_CASES.get(t, t)) for doc_id, t in rows],
    )
    ((spans,),) = collect_rows(sanitised_df.where("doc_id = 0").select("pii_spans"))
    assert spans_to_tuples(spans) == [
        ("removed", 5, 17),
        ("generalised", 23, 33),
        ("phone", 38, 53),
    ]
    assert not any(
        keyword in get_query_plan(sanitised_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_term_common_in_other_documents_is_not_redacted(corpus, without_broadcasts):
    docs_df, rows = corpus
    clean_rows = [(100 + i, f"Quillfeather {text(i, 5)}") for i in range(30)]
    combined_df = docs_df.drop("pii_spans").union(
        make_documents_df(docs_df.sparkSession, clean_rows)
    )
    sanitised_df = sanitise(combined_df).where("doc_id = 0").select("text")
    assert_rows_equal(sanitised_df, [("Call Quillfeather, the Mar…, on [PHONE].",)])


def test_duplicates_count_once_towards_min_texts(corpus):
    docs_df, _ = corpus
    sanitised_df = (
        sanitise(docs_df, RedactionPolicy(min_texts=2))
        .where("doc_id IN (0, 3, 4)")
        .select("text")
    )
    expected = ["Call [REMOVED], the Mar…, on [PHONE].", "Copied [EMAIL] often"]
    assert_rows_equal(
        sanitised_df, [(doc_text,) for doc_text in (*expected, "[PHONE] or [EMAIL]")]
    )


def test_redacts_name_far_from_associated_phone_number(spark):
    clean_rows = [(doc_id, f"the {text(doc_id, 5)}") for doc_id in range(1, 20)]
    docs_df = make_documents_df(
        spark, [(0, f"Quillfeather\n{FILLER_TEXT * 50}{PHONE}"), *clean_rows]
    )
    expected = [(0, f"[REMOVED]\n{FILLER_TEXT * 50}[PHONE]"), *clean_rows]
    assert_rows_equal(sanitise(docs_df).select("doc_id", "text"), expected)


@pytest.mark.parametrize("threshold", [0.9, 0.55])
def test_redacted_spans_match_brute_force(spark, threshold):
    rng = random.Random(1)
    phones = [f"+1 202 555 01{i:02d}" for i in range(40)]
    texts = [
        ", ".join([text(i, 80), *rng.choices(phones[:2] * 15 + phones, k=i % 4)])
        for i in range(120)
    ]
    phone_directory = ", ".join(
        f"{text(200 + i, 2)} +1 303 555 01{i:02d}" for i in range(50)
    )
    texts += [*texts[:10], phone_directory, f"Quillfeather {phone_directory[:900]}"]

    sanitised_df = sanitise(
        make_documents_df(spark, enumerate(texts)), RedactionPolicy(threshold=threshold)
    )
    rows = sorted(collect_rows(sanitised_df.select("doc_id", "pii_spans")))
    expected = brute_force.sanitised_spans(texts, threshold)
    assert {kind for spans in expected for kind, *_ in spans} >= {
        "generalised",
        "removed",
    }
    assert [spans_to_tuples(spans) for _, spans in rows] == expected


def test_empty_input(spark):
    assert_rows_equal(sanitise(make_documents_df(spark, [])), [])
