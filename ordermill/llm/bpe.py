"""Byte-pair encoding and decoding, with the merges of many words done at once in NumPy.

The symbols of all words lie in one flat array. Each round finds the pair of lowest rank in every
word, by binary search among the sorted pair keys, and merges it; words that have no such pair left
drop out. The tokenizers library only reads the file, and normalises and splits the text, so that
Unicode is treated exactly as the vocabulary expects.
"""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.batches import Columns, map_batches
from ordermill.llm.chunks import ChunkEncoder, load_tokenizer, find_safe_split_rules
from ordermill.llm.documents import select_texts
from ordermill.llm.ragged import Ragged, concat_ranges
from ordermill.llm.words import code_points

_NO_MERGE_RANK = np.iinfo(np.int32).max
_ENCODED_SCHEMA = "doc_id bigint, n_tokens bigint, ids array<int>"

# Settings of a tokenizer file that would change the ids and are not implemented.
_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per row: doc_id, n_tokens, and the ids of the whole text, with no special tokens added.

    A null text is empty. Rows are encoded one by one and nothing is shuffled, so ids may repeat or
    be null. Other columns are ignored, and no rows give no rows.
    """
    return map_batches(
        select_texts(docs), partial(_encode, BpeCodec(tokenizer_file)), _ENCODED_SCHEMA
    )


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per row of (doc_id, ids): doc_id and text. Null and unknown ids are passed over."""
    codec = BpeCodec(tokenizer_file)

    def compute(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "text": codec.decode(Ragged.from_arrow(batch["ids"])),
        }

    rows = encoded.select(
        F.col("doc_id").cast("bigint"), F.array_compact("ids").alias("ids")
    )
    return map_batches(rows, compute, "doc_id bigint, text string", "ids")


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Like `encode`, with the text that the ids stand for as `decoded`, in the same pass."""
    codec = BpeCodec(tokenizer_file)

    def compute(batch: pa.RecordBatch) -> Columns:
        encoded = _encode(codec, batch)
        return {**encoded, "decoded": codec.decode(Ragged.from_arrow(encoded["ids"]))}

    return map_batches(
        select_texts(docs), compute, f"{_ENCODED_SCHEMA}, decoded string"
    )


@dataclass(frozen=True)
class MergeTable:
    """The ascending keys of all pairs that merge, their ranks, and the symbol made at each rank."""

    keys: np.ndarray
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def of(cls, pairs: Sequence[Sequence[str]], vocabulary: Mapping[str, int]) -> Self:
        triples = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        left, right, results = np.array(triples, np.int32).reshape(-1, 3).T
        ranks = np.arange(len(triples), dtype=np.int32)
        made_at = np.full(max(vocabulary.values()) + 1, -1)
        np.maximum.at(made_at, results, ranks)
        if (np.maximum(made_at[left], made_at[right]) >= ranks).any():
            raise ValueError(
                "Every merge must come after the merges that make its two symbols"
            )
        keys = _pair_keys(left, right)
        order = np.argsort(keys)
        # A last key above all others spares the search a check of its bounds.
        keys = np.append(keys[order], np.iinfo(np.int64).max)
        return cls(keys, np.append(ranks[order], np.int32(_NO_MERGE_RANK)), results)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pair_keys(left, right)
        found = np.searchsorted(self.keys, keys)
        return np.where(self.keys[found] == keys, self.ranks[found], _NO_MERGE_RANK)

    def apply(self, words: Ragged) -> Ragged:
        """Merge the symbols of every word until none of its pairs has a rank."""
        final = np.full(len(words.values), -1, np.int32)
        symbols = words.values.astype(np.int32)
        owners = words.row_numbers().astype(np.int32)
        homes = np.arange(len(symbols), dtype=np.int32)
        ranks = np.zeros(len(symbols), np.int32)
        stale = np.ones(len(symbols), bool)
        while len(symbols):
            last = np.append(owners[1:] != owners[:-1], True)
            pairs = np.flatnonzero(stale & ~last)
            ranks[pairs] = self.rank(symbols[pairs], symbols[pairs + 1])
            ranks[last] = _NO_MERGE_RANK
            bounds = np.flatnonzero(np.append(True, last))
            lowest = np.repeat(np.minimum.reduceat(ranks, bounds[:-1]), np.diff(bounds))
            active = lowest != _NO_MERGE_RANK
            final[homes[~active]] = symbols[~active]

            merged = _select_non_overlapping_pairs(
                np.flatnonzero(active & (ranks == lowest))
            )
            symbols[merged] = self.results[ranks[merged]]
            active[merged + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[merged] = True
            left = np.flatnonzero(active)
            symbols = symbols[left]
            owners = owners[left]
            homes = homes[left]
            ranks = ranks[left]
            stale = changed[left] | np.roll(changed[left], -1)
        return words.with_values(final).where(final >= 0)


class BpeCodec:
    """A BPE tokenizer file of the tokenizers library, as tables that travel with the tasks."""

    def __init__(self, tokenizer_file: str):
        tokenizer = load_tokenizer(tokenizer_file)
        config = json.loads(tokenizer.to_str())
        _validate_tokenizer_config(config)
        vocabulary = config["model"]["vocab"]
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._inner = _build_symbol_table(vocabulary, "")
        self._final = _build_symbol_table(
            vocabulary, config["model"]["end_of_word_suffix"] or ""
        )
        self._merges = MergeTable.of(config["model"]["merges"], vocabulary)
        self._by_chunk = ChunkEncoder(
            find_safe_split_rules(tokenizer), self._encode_chunks
        )

        self._byte_level = config["decoder"] is not None
        tokens = {no: token for token, no in (vocabulary | self._added).items()}
        spell = _token_to_bytes if self._byte_level else str.encode
        spellings = [
            spell(tokens[no]) if no in tokens else None for no in range(max(tokens) + 1)
        ]
        self._spellings = pa.array(spellings, pa.binary())

    def encode(self, texts: pa.Array) -> Ragged:
        return self._by_chunk(texts)

    def decode(self, ids: Ragged) -> pa.Array:
        """Without a decoder in the file, a text is its tokens with a space between them."""
        ids = ids.where((ids.values >= 0) & (ids.values < len(self._spellings)))
        tokens = self._spellings.take(ids.values)
        if tokens.null_count:
            return self.decode(
                ids.where(tokens.is_valid().to_numpy(zero_copy_only=False))
            )
        rows = pa.ListArray.from_arrays(ids.offsets, tokens)
        if not self._byte_level:
            return pc.binary_join(rows, b" ").view(pa.string())
        joined = pc.binary_join(rows, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _encode_chunks(self, chunks: Sequence[str]) -> Ragged:
        """An added token stands as a negative number until the words around it are merged."""
        numbers: dict[str, int] = {}
        added = {token: -1 - no for no, token in enumerate(reversed(self._added))}
        pieces, offsets = [], [0]
        for chunk in chunks:
            for part in self._added_pattern.split(chunk):
                if part in added:
                    pieces.append(added[part])
                else:
                    pieces += [
                        numbers.setdefault(word, len(numbers))
                        for word in self._words(part)
                    ]
            offsets.append(len(pieces))
        merged = self._merges.apply(self._symbols(list(numbers)))
        table = Ragged.concat(
            [merged, Ragged.from_lists([[no] for no in self._added.values()])]
        )
        rows = np.array(pieces, np.int64) % max(len(table), 1)
        return Ragged(rows, np.array(offsets)).expand(table)

    def _words(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._pre_tokenizer is None:
            return [text]
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(text)]

    def _symbols(self, words: Sequence[str]) -> Ragged:
        """A symbol for each character that the vocabulary has."""
        points = code_points(words)
        symbols = self._inner.take(points.values, mode="clip")
        ends = points.offsets[1:][points.lengths > 0] - 1
        symbols[ends] = self._final.take(points.values[ends], mode="clip")
        return points.with_values(symbols).where(symbols >= 0)


def _encode(codec: BpeCodec, batch: pa.RecordBatch) -> Columns:
    ids = codec.encode(batch["text"])
    return {"doc_id": batch["doc_id"], "n_tokens": ids.lengths, "ids": ids.to_arrow()}


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _select_non_overlapping_pairs(pairs: np.ndarray) -> np.ndarray:
    """Of pairs that overlap, as in a run of one letter, every second one from the left."""
    lengths = np.diff(np.flatnonzero(np.diff(pairs, prepend=-2) > 1), append=len(pairs))
    return pairs[concat_ranges(np.zeros_like(lengths), lengths) % 2 == 0]


def _build_symbol_table(vocabulary: Mapping[str, int], suffix: str) -> np.ndarray:
    """By code point, the id of the character with the suffix, or -1. The last entry is -1."""
    ids = {
        ord(token[0]): no
        for token, no in vocabulary.items()
        if token and token[1:] == suffix
    }
    table = np.full(max(ids, default=0) + 2, -1, np.int32)
    table[list(ids)] = list(ids.values())
    return table


# Byte-level vocabularies write a visible Latin-1 byte as itself, and the others from U+0100 on.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + no): byte
    for no, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def _validate_tokenizer_config(config: Mapping) -> None:
    model = config["model"]
    decoder = config["decoder"]
    found = [name for name in _MODEL_OPTIONS if model.get(name)]
    found += [
        name
        for name in _TOKEN_OPTIONS
        if any(one[name] for one in config["added_tokens"])
    ]
    if model["type"] != "BPE":
        found.append(f"a {model['type']} model")
    if decoder and decoder["type"] != "ByteLevel":
        found.append(f"a {decoder['type']} decoder")
    if found:
        raise ValueError(f"Tokenizers with {', '.join(found)} are not supported")
