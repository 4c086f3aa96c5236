"""Test Simple-8b encoding and the token file format built on it."""

from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from ordermill.llm import simple8b
from ordermill.llm.chunks import load_tokenizer
from ordermill.llm.token_files import read_index, read_token_files, write_token_files
from tests.compare import assert_rows_equal
from tests.llm.corpus import ODD_TEXTS, make_documents_df, text, tokenizer_path

ROWS = [
    *((70 - i, text(i, 40 * i)) for i in range(40)),
    *enumerate(ODD_TEXTS, -3),
    (50, "a second text"),
    (50, "a second text"),
    (None, "no id"),
    (2**62, text(1, 60_000)),
]

VARIABLE_WIDTH_INTEGERS = st.integers(0, 62).flatmap(
    lambda bits: st.integers(0, 2**bits)
)
NUMBERS = VARIABLE_WIDTH_INTEGERS | st.integers(-(2**63), 0)
RUNS = st.lists(
    st.tuples(NUMBERS, st.sampled_from([1, 1, 2, 7, 130, 1100])), max_size=30
)


def expected_documents(eos_id):
    tokenizer = load_tokenizer(tokenizer_path())
    offset = 0
    for doc_id, doc_text in sorted(
        ROWS, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = [*tokenizer.encode(doc_text or "", add_special_tokens=False).ids, eos_id]
        yield doc_id, offset, len(ids), crc32(np.array(ids, "<i4")), ids
        offset += len(ids)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens") / "ü 100%"
    write_token_files(
        make_documents_df(spark, ROWS), str(output_dir), tokenizer_path(), -100, 200_000
    )
    return output_dir


@settings(deadline=None, derandomize=True, database=None)
@given(runs=RUNS, ends=st.tuples(st.floats(0, 1), st.floats(0, 1)))
def test_simple8b_round_trips_arbitrary_values_and_slices(runs, ends):
    values = np.array(
        [value for value, run_length in runs for _ in range(run_length)], np.int64
    )
    packed = simple8b.pack(values)
    start, stop = sorted(int(fraction * len(values)) for fraction in ends)
    assert np.array_equal(packed.unpack(0, len(values)), values)
    assert np.array_equal(packed.unpack(start, stop), values[start:stop])


def test_simple8b_packs_maximum_values_per_word():
    packed = simple8b.pack(
        np.array([0] * 240 + [1] * 60 + [4095] * 5 + [40_000, 1, 2, -1])
    )
    assert (packed.words >> 60 & 15).tolist() == [0, 2, 11, 13, 15]
    assert packed.words.view(np.uint64)[3] == 13 << 60 | 2 << 40 | 1 << 20 | 40_000
    assert packed.escapes.tolist() == [-1]


def test_reads_documents_in_order_across_multiple_files(spark, corpus):
    assert len(list(corpus.glob("*.s8b"))) > 2
    (corpus / "tokens-000000-of-a-lost-task.s8b").write_bytes(b"half a segment")
    assert_rows_equal(read_token_files(spark, str(corpus)), expected_documents(-100))


def test_reads_only_requested_doc_id_range(spark, corpus):
    expected = [row for row in expected_documents(-100) if row[0] in range(45, 52)]
    assert_rows_equal(read_token_files(spark, str(corpus), (45, 51)), expected)


def test_write_raises_if_corpus_exists(spark, corpus):
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, []), str(corpus), tokenizer_path(), 1
        )


def test_read_raises_on_corrupt_file(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, [(1, "some words")]),
        str(tmp_path),
        tokenizer_path(),
        1,
    )
    token_file = tmp_path / read_index(spark, str(tmp_path)).first().file
    token_file.write_bytes(token_file.read_bytes()[:-1] + b"\xff")
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path):
    write_token_files(make_documents_df(spark, []), str(tmp_path), tokenizer_path(), 1)
    assert_rows_equal(read_token_files(spark, str(tmp_path)), [])
