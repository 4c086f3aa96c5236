"""Test question answering with handwritten questions on the shop data and the sample questions."""

import re
from collections import Counter

import pytest

from ordermill.queries.inputs import Inputs
from ordermill.queries.serving import answer_free_text_questions
from ordermill.serving.questions import answer_questions
from ordermill.sources.schemas import GOLD, QUESTIONS
from ordermill.sources.scratch import stage_dataframe
from tests.samples import JAN, LOW, SHOP_SEGMENTS, frame

# City spelling variants, a punctuation-only city, and a customer with two orders but one amount.
DIRTY_SEGMENTS = [
    (41, "ASHBY", 1, 7.0, 7.0, JAN, 76, LOW, 1, 10, LOW),
    (12, "Ashby ", 1, 0.2, 0.2, JAN, 76, LOW, 1, 11, LOW),
    (13, "?", 2, 50.0, 50.0, JAN, 76, LOW, 1, 9, LOW),
]

# Maps each question to its expected (city, customer_id, value) rows, ordered by position.
EXPECTED_ANSWERS = {
    "What is the total revenue?": [(None, None, 10_200)],
    "What is the total revenue in Ashby?": [("Ashby", None, 4085.4)],
    "What is the total revenue in ASHBY?": [("ASHBY", None, 7)],
    "What is the total revenue in Ashby ?": [("Ashby ", None, 0.2)],
    "What do our sales in Ashby add up to? Thanks": [("Ashby", None, 4085.4)],
    "What  do  our  sales  in  Ashby  add  up  to?": [("Ashby", None, 4085.4)],
    "hello! total sales for the city of ashby": [(None, None, 4092.6)],
    "WHAT IS THE TOTAL REVENUE IN ASHBY?": [(None, None, 4092.6)],
    "What is the revenue per customer?": [(None, None, 850)],
    "How many orders per customer?": [(None, None, 22 / 12)],
    "Average number of orders per customer": [(None, None, 22 / 12)],
    "How many purchases does a buyer in Corwen make on average?": [
        ("Corwen", None, 7 / 3)
    ],
    "How much has the average customer in Corwen spent in total?": [
        ("Corwen", None, 1374)
    ],
    "What is our average order value?": [(None, None, 10_200 / 21)],
    "How many orders were placed in Corwen?": [("Corwen", None, 7)],
    "In Dunmere, how many high-value customers are there?": [("Dunmere", None, 1)],
    "How many customers of the High Value cluster does Dunmere have?": [
        ("Dunmere", None, 0)
    ],
    "Count the warm shoppers in the low value band": [(None, None, 2)],
    "Who is the top customer in Dunmere?": [("Dunmere", 23, 1250)],
    "List the two biggest customers": [("Corwen", 41, 3100), ("Ashby", 17, 2800)],
    "Top 1 low-value customers by orders": [("?", 13, 2)],
    "Which city has the lowest revenue?": [("Ashby ", None, 0.2)],
    "Which city has the most low-value customers?": [("Dunmere", None, 2)],
    "What are the top 2 cities by revenue?": [
        ("Corwen", None, 4122),
        ("Ashby", None, 4085.4),
    ],
    "What is the total spend of customer #41?": [(None, 41, 3107)],
    "Revenue from account 41 in Corwen": [("Corwen", 41, 3100)],
    "How many orders did customer 41 place?": [(None, 41, 5)],
    "Tell me about customer 999": [(None, 999, None)],
}

UNSUPPORTED_QUESTIONS = [
    "How many customers did we have in 2025?",
    "How many customers are older than 41?",
    "What was the revenue last week?",
    "What is the revenue in Atlantis?",
    "What is the revenue in Upper Ashby?",
    "What is the revenue in Ashby and in Corwen?",
    "What is the total revenue in ??",
    "What is the total revenue in  ?",
    "What is the phone number of customer 41?",
    "How many high-value low-value customers are there?",
    "Who are the top 5000 customers?",
    "Revenue by city",
    "How many",
    "",
    None,
]


def ask(spark, questions, segments):
    questions_df = frame(spark, enumerate(questions), QUESTIONS)
    rows = answer_questions(
        questions_df, segments.drop("customer_cluster"), segments
    ).collect()
    answers = {question: [] for question in questions}
    for row in sorted(rows, key=lambda row: row.position):
        answers[row.question].append(row)
    return answers


@pytest.fixture(scope="module")
def answers(spark):
    segments = frame(
        spark,
        SHOP_SEGMENTS + DIRTY_SEGMENTS,
        f"{GOLD.toDDL()}, customer_cluster string",
    )
    return ask(
        spark,
        [*EXPECTED_ANSWERS, *UNSUPPORTED_QUESTIONS, "Who are the top 10 customers?"],
        segments,
    )


@pytest.mark.parametrize("question", EXPECTED_ANSWERS)
def test_returns_expected_answer(answers, question):
    actual = [(row.city, row.customer_id, row.value) for row in answers[question]]
    assert actual == list(map(pytest.approx, EXPECTED_ANSWERS[question]))


@pytest.mark.parametrize("question", UNSUPPORTED_QUESTIONS)
def test_declines_unsupported_question(answers, question):
    assert [(row.intent, row.value) for row in answers[question]] == [(None, None)]


def test_top_n_returns_requested_row_count(answers):
    customer_ids = [row.customer_id for row in answers["Who are the top 10 customers?"]]
    assert customer_ids == [41, 17, 23, 58, 36, 72, 64, 95, 13, 89]


def test_answer_text_describes_metric_and_filters(answers):
    answer_texts = {row.answer for rows in answers.values() for row in rows}
    assert answer_texts > {
        'The revenue in all spellings of "ashby" is 4,092.60.',
        "The number of warm Low Value customers is 2.",
        '"Ashby" has the no. 2 highest revenue: 4,085.40.',
        'Among customers in "Dunmere", customer 23 has the highest revenue: 1,250.00.',
        'The revenue in "ASHBY" is 7.00. Other spellings of this city are counted apart.',
        "There are no figures for that.",
    }


def test_city_revenue_questions_are_answered_correctly_or_declined(spark, medium_dir):
    gold = stage_dataframe(Inputs(spark, medium_dir).customers())
    revenue = Counter()
    for row in gold.where("city IS NOT NULL").collect():
        revenue[f"What is the total revenue in {row.city}?"] += row.total_spent or 0
    answers = ask(
        spark, revenue, gold.selectExpr("*", "customer_segment AS customer_cluster")
    )
    answered = {
        question: row.value for question, (row,) in answers.items() if row.intent
    }
    assert answered == pytest.approx(
        {question: revenue[question] for question in answered}
    )
    assert all(
        len(q) > 100 or re.search(r"in \W+$", q)
        for q in revenue.keys() - answered.keys()
    )


def test_sample_questions_are_answered_unless_unsupported(spark, medium_dir):
    rows = answer_free_text_questions(spark, medium_dir).where("position = 1").collect()
    assert len(rows) == Inputs(spark, medium_dir).questions().count()
    unsupported_pattern = r"\b(why|will|last|during|older|card|product|profit|phone|delivery|in +20\d\d)\b"
    answered = [row.question for row in rows if row.intent]
    assert not [
        question
        for question in answered
        if re.search(unsupported_pattern, question, re.I)
    ]
    assert len(answered) > 0.7 * len(rows)
