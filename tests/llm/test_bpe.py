"""Test BPE encoding and decoding against the tokenizers library."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import bpe, chunks
from ordermill.llm.ragged import Ragged
from tests.compare import assert_rows_equal
from tests.llm.corpus import ODD_TEXTS, make_documents_df, text, tokenizer_path

TEXT_FRAGMENTS = [*"ab AS.,'s1\n\t!Σİ\u0301 \u3000😀", "'ll", "  ", "<|endoftext|>"]
TEXTS = st.one_of(
    st.text(), st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = tokenizer_path(request.param)
    return bpe.BpeCodec(path), chunks.load_tokenizer(path)


def assert_matches_reference_tokenizer(codec, tokenizer, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(doc_text or "", add_special_tokens=False).ids
        for doc_text in texts
    ]
    assert ids.to_arrow().to_pylist() == expected
    assert codec.decode(ids).to_pylist() == tokenizer.decode_batch(expected, False)


def write_modified_tokenizer(tmp_path, section, **overrides):
    config = json.loads(Path(tokenizer_path("byte_bpe_50k.json")).read_text())
    config[section] |= overrides
    (tmp_path / "changed.json").write_text(json.dumps(config))
    return str(tmp_path / "changed.json")


@settings(deadline=None, derandomize=True, database=None)
@given(texts=st.lists(TEXTS, max_size=8))
def test_matches_reference_on_arbitrary_text(both, texts):
    assert_matches_reference_tokenizer(*both, texts)


def test_matches_reference_on_edge_cases_and_long_texts(both):
    long_word = "".join(random.Random(1).choices("etaoinshr", k=20_000))
    assert_matches_reference_tokenizer(*both, [*ODD_TEXTS, long_word, text(1, 50_000)])


def test_chunk_cache_eviction_does_not_change_output(both, monkeypatch):
    monkeypatch.setattr(chunks, "MEMO_BYTES", 2000)
    for seed in range(5):
        assert_matches_reference_tokenizer(*both, [text(seed, 60, vocabulary=90)])


def test_decoding_arbitrary_ids_matches_reference(both):
    codec, tokenizer = both
    ids = [
        random.Random(seed).choices(range(60_000), k=30) + [160, 200]
        for seed in range(50)
    ]
    assert codec.decode(Ragged.from_lists(ids)).to_pylist() == tokenizer.decode_batch(
        ids, False
    )


def test_excludes_split_rules_that_change_tokenization(tmp_path):
    path = write_modified_tokenizer(tmp_path, "pre_tokenizer", add_prefix_space=True)
    tokenizer = chunks.load_tokenizer(path)
    assert [rule.before for rule in chunks.find_safe_split_rules(tokenizer)] == [b" "]
    assert_matches_reference_tokenizer(
        bpe.BpeCodec(path), tokenizer, ["One, two.\nThree four"]
    )


def test_rejects_unsupported_tokenizers(tmp_path):
    with pytest.raises(ValueError, match="dropout"):
        bpe.BpeCodec(write_modified_tokenizer(tmp_path, "model", dropout=0.1))
    with pytest.raises(ValueError, match="must come after"):
        bpe.MergeTable.of(
            [("ab", "a"), ("a", "b")], {"a": 0, "b": 1, "ab": 2, "aba": 3}
        )


def test_byte_level_vocabulary_round_trips_every_row(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    rows = [*enumerate(ODD_TEXTS), (3, "one"), (None, "no id")]
    decoded_df = bpe.decode(bpe.encode(make_documents_df(spark, rows), path), path)
    assert_rows_equal(
        decoded_df, [(doc_id, original or "") for doc_id, original in rows]
    )


def test_empty_input(spark):
    assert_rows_equal(
        bpe.encode_and_decode(make_documents_df(spark, []), tokenizer_path()), []
    )
