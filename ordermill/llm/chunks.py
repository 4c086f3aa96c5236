"""Cached tokenisation that encodes each distinct chunk of text only once.

Most tokenizers never merge across word boundaries, so a text's token ids are the concatenation of
its chunks' ids. This property is tested for each tokenizer rather than assumed.
"""

import os
import string
from collections.abc import Callable, Sequence
from itertools import batched, compress, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ordermill.llm.ragged import Ragged
from ordermill.llm.words import hash_strings, is_in_byte_set, utf8_bytes

# A task clears its cache of chunks and token ids once the cache exceeds this size.
MEMO_BYTES = 80 << 20

# Classify bytes by whether they can end a UTF-8 whitespace character (the highest is U+3000).
_WHITESPACE_END_BYTES = {
    chr(code_point).encode()[-1]
    for code_point in range(0x3001)
    if chr(code_point).isspace()
}
_NON_WHITESPACE_BYTES = bytes(set(range(256)) - _WHITESPACE_END_BYTES)

# Samples of each character class that tokenizers distinguish.
_PROBE_STRINGS = ("a", "S", "Σ", "1", ".", "-", "'s", "\u0301", " ", "\n", "\u00a0")


class SplitRule(NamedTuple):
    """A chunk boundary where a byte in `after` is followed by a byte in `before`."""

    after: bytes
    before: bytes


_WHITESPACE_SPLIT_RULES = (
    SplitRule(_NON_WHITESPACE_BYTES, b" "),
    SplitRule(_NON_WHITESPACE_BYTES, b"\n"),
)
_SPLIT_RULES = (
    *_WHITESPACE_SPLIT_RULES,
    SplitRule(string.ascii_letters.encode(), b'.,!?;:"#$%&()*+-/='),
)

# Number of chunks passed to the tokenizers library per call.
_GROUP_SIZE = 128


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled. Executors do not need the file."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_with_tokenizer(tokenizer: Tokenizer, texts: Sequence[str]) -> Ragged:
    """Encode each text to token ids with the tokenizers library, without adding special tokens."""
    # Spark gives each task one core, but by default the library starts a thread per machine core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encode = tokenizer.encode_batch_fast
    batches = batched(texts, _GROUP_SIZE)
    encodings = (
        enc for batch in batches for enc in encode(batch, add_special_tokens=False)
    )
    return Ragged.from_lists([encoding.ids for encoding in encodings])


def find_safe_split_rules(tokenizer: Tokenizer) -> list[SplitRule]:
    """Return the split rules that preserve token ids for every sequence of three probe strings."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    texts = [f"x{''.join(probes)}x" for probes in product(_PROBE_STRINGS, repeat=3)]
    texts += [
        f"x{probe}{token}{probe}x" for token in added_tokens for probe in _PROBE_STRINGS
    ]
    expected = encode_with_tokenizer(tokenizer, texts).to_arrow()

    def is_safe(rule: SplitRule) -> bool:
        encoder = ChunkEncoder(
            [rule], lambda chunks: encode_with_tokenizer(tokenizer, chunks)
        )
        return encoder(pa.array(texts)).to_arrow() == expected

    return list(filter(is_safe, _SPLIT_RULES))


class LibraryEncoder:
    """Encodes chunks with the tokenizers library.

    Encoding chunks individually takes twice as long. If the vocabulary has an end-of-word suffix,
    plain words are therefore concatenated, encoded together, and split after end-of-word tokens.
    """

    def __init__(self, tokenizer: Tokenizer, split_rules: Sequence[SplitRule]):
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        if suffix and set(_WHITESPACE_SPLIT_RULES) <= set(split_rules):
            word_end_ids = [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
            self._ends_word[word_end_ids] = True

    def __call__(self, chunks: Sequence[str]) -> Ragged:
        is_word = np.array(
            [chunk[0] in " \n" and chunk[1:].isalpha() for chunk in chunks], bool
        )
        is_word &= self._ends_word.any()
        non_word_ids = encode_with_tokenizer(
            self._tokenizer, list(compress(chunks, ~is_word))
        )
        word_ids = map(
            self._encode_words, batched(compress(chunks, is_word), _GROUP_SIZE)
        )
        return Ragged.concat([non_word_ids, *word_ids]).take(
            np.argsort(np.argsort(is_word, kind="stable"))
        )

    def _encode_words(self, words: Sequence[str]) -> Ragged:
        token_ids = encode_with_tokenizer(self._tokenizer, ["".join(words)]).values
        end_offsets = np.flatnonzero(self._ends_word[token_ids]) + 1
        if len(end_offsets) != len(words):
            return encode_with_tokenizer(self._tokenizer, words)
        return Ragged(token_ids, np.append(0, end_offsets))


class ChunkEncoder:
    """Encodes batches of texts, calling `encode` only for chunks that are not cached."""

    def __init__(
        self, split_rules: Sequence[SplitRule], encode: Callable[[list[str]], Ragged]
    ):
        self._cuts = split_rules
        self._encode = encode
        self._forget()

    def __call__(self, texts: pa.Array) -> Ragged:
        cache = (
            self._chunks,
            self._ids.values,
            self._ids.offsets,
            self._hashes,
            self._numbers,
        )
        if sum(array.nbytes for array in cache) > MEMO_BYTES:
            self._forget()
        chunks, offsets = self._split(texts)
        dict_array = chunks.dictionary_encode()
        cache_indices = self._remember(dict_array.dictionary)
        return Ragged(dict_array.indices.to_numpy(), offsets).expand(
            self._ids.take(cache_indices)
        )

    def _forget(self) -> None:
        """Reset the cache to an empty sentinel chunk whose maximal hash keeps lookups in bounds."""
        self._chunks, self._ids = pa.array([""]), Ragged.from_lists([[]])
        self._hashes, self._numbers = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int32
        )

    def _remember(self, chunks: pa.Array) -> np.ndarray:
        """Return each distinct chunk's cache index by binary search on hashes, caching misses."""
        hashes = hash_strings(chunks)
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        indices = np.empty(len(chunks), np.int32)
        indices[order] = self._numbers[positions]
        is_new = pc.not_equal(self._chunks.take(indices), chunks).to_numpy(
            zero_copy_only=False
        )
        indices[is_new] = len(self._chunks) + np.arange(is_new.sum())

        new_chunks = chunks.filter(is_new)
        is_new_sorted = is_new[order]
        self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        self._ids = Ragged.concat([self._ids, self._encode(new_chunks.to_pylist())])
        self._hashes = np.insert(
            self._hashes, positions[is_new_sorted], hashes[order[is_new_sorted]]
        )
        self._numbers = np.insert(
            self._numbers, positions[is_new_sorted], indices[order[is_new_sorted]]
        )
        return indices

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into chunks, returning the flat chunk array and each text's offset in it."""
        data = utf8_bytes(texts)
        is_boundary = np.zeros(len(data.values) + 1, bool)
        is_boundary[data.offsets] = True
        for after, before in self._cuts:
            is_boundary[1:-1] |= is_in_byte_set(
                data.values[:-1], after
            ) & is_in_byte_set(data.values[1:], before)
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = map(pa.py_buffer, (boundaries, data.values))
        chunks = pa.StringArray.from_buffers(len(boundaries) - 1, *buffers)
        return chunks, np.searchsorted(boundaries, data.offsets)
