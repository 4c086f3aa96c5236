"""Test the five-stage corpus pipeline end to end. All documents and email addresses are synthetic."""

import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from ordermill.llm.chunks import load_tokenizer
from ordermill.llm.queries import read_table, get_tokenizer_path
from ordermill.sources.scratch import stage_dataframe
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import text
from tests.samples import write_parquet

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string"
BENCHMARK_ITEM = text(0, 20)
TEXTS = [
    (1, text(1, 200)),
    (2, text(2, 30_000)),
    (3, f"{text(3, 40)} jo@mail.example"),
    (None, text(4, 40)),
    (5, f"{text(5, 90)} {BENCHMARK_ITEM}"),
    (6, text(1, 170)),
    (1, text(1, 200)),
    (7, text(7, 50).upper()),
    (8, ""),
    (9, None),
]


@pytest.fixture
def folder(spark, tmp_path):
    def write_input_tables(texts):
        rows = [
            (doc_id, doc_text, None, "web", len(doc_text or ""), "extra")
            for doc_id, doc_text in texts
        ]
        write_parquet(
            tmp_path / "documents.parquet", rows, StructType.fromDDL(DOCUMENTS_SCHEMA)
        )
        benchmark_schema = StructType.fromDDL("item_id bigint, text string")
        write_parquet(
            tmp_path / "benchmark.parquet", [(1, BENCHMARK_ITEM)], benchmark_schema
        )
        return str(tmp_path)

    return write_input_tables


def test_each_stage_consumes_previous_stage_output(spark, folder):
    data_dir = folder(TEXTS)
    docs_df = read_table(spark, data_dir)
    *cleaning_stages, (_, encode) = corpus_pipeline.STAGES
    for (_, run_stage), expected_count in zip(
        cleaning_stages, (7, 5, 4, 4), strict=True
    ):
        input_df = docs_df
        docs_df = stage_dataframe(run_stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert_rows_equal(
            docs_df.select("doc_id"), [row[:1] for row in TEXTS[:expected_count]]
        )

    expected = dict(TEXTS[:4]) | {3: f"{text(3, 40)} [EMAIL]"}
    assert_rows_equal(
        docs_df.select("text", "n_chars"),
        [(doc_text, len(doc_text)) for doc_text in expected.values()],
    )
    tokenizer = load_tokenizer(get_tokenizer_path())
    encoded = dict(
        collect_rows(encode(spark, docs_df, data_dir).select("doc_id", "ids"))
    )
    assert encoded == {
        doc_id: tokenizer.encode(doc_text).ids for doc_id, doc_text in expected.items()
    }


def test_redacts_name_associated_with_email_in_single_document(spark, folder):
    # The name and email address are synthetic.
    clean_rows = [(doc_id, f"Write to {text(doc_id, 5)}") for doc_id in range(1, 20)]
    data_dir = folder([(0, "Write to Quillfeather: jo@mail.example"), *clean_rows])
    sanitised_df = corpus_pipeline.personal_data(
        spark, read_table(spark, data_dir), data_dir
    )
    assert_rows_equal(
        sanitised_df.select("doc_id", "text"),
        [(0, "Write to [REMOVED]: [EMAIL]"), *clean_rows],
    )


def test_empty_input(spark, folder):
    assert_rows_equal(corpus_pipeline.run(spark, folder([])), [])
