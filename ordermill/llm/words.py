"""Tokenisation and 64-bit hashing of words and word n-grams, vectorised over batches of texts.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from ordermill.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

WHITESPACE = " \t\n\v\f\r"

# Odd multipliers with well-distributed bits: 2^64 over the golden ratio, and one from SplitMix64.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class IndexedWords(NamedTuple):
    """The words of each text, dictionary-encoded as indices into the batch's vocabulary."""

    codes: Ragged
    vocabulary: pa.Array

    def hashes(self) -> Ragged:
        """Return each text's word hashes, which are stable across batches."""
        return self.codes.with_values(hash_strings(self.vocabulary)[self.codes.values])

    def join(self, codes: Ragged) -> pa.Array:
        """Decode each row of vocabulary indices into a space-separated string."""
        offsets = pa.array(codes.offsets, pa.int32())
        words = pa.ListArray.from_arrays(offsets, self.vocabulary.take(codes.values))
        return pc.binary_join(words, " ")


def split_words(texts: pa.Array) -> IndexedWords:
    """Split each text on ASCII whitespace. Null texts are treated as empty."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = tokens.flatten().dictionary_encode()
    codes = Ragged(
        encoded.indices.to_numpy(), tokens.offsets.to_numpy().astype(np.int64)
    )
    empty_code = pc.index(encoded.dictionary, "").as_py()
    return IndexedWords(
        codes if empty_code < 0 else codes.where(codes.values != empty_code),
        encoded.dictionary,
    )


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of each text's UTF-8 bytes. Null texts are treated as empty."""
    texts = texts.fill_null("").cast(pa.string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset :][: len(texts) + 1].astype(
        np.int64
    )
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Ragged(values, offsets - offsets[0])


def code_points(strings: Sequence[str]) -> Ragged:
    """Return the Unicode code points of each string."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    return Ragged(
        np.frombuffer("".join(strings).encode("utf-32-le"), "<u4"),
        lengths_to_offsets(lengths),
    )


def is_in_byte_set(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that belong to `byte_set`."""
    table = bytes(byte in byte_set for byte in range(256))
    return np.frombuffer(bytearray(data).translate(table), bool)


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text. This is much cheaper than splitting it."""
    data = utf8_bytes(texts)
    is_whitespace = is_in_byte_set(data.values, WHITESPACE.encode())
    follows_boundary = np.roll(is_whitespace, 1)
    follows_boundary[data.offsets[:-1][data.lengths > 0]] = True
    return data.count(follows_boundary & ~is_whitespace)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of 64-bit integers."""
    mixed = first * GOLDEN_RATIO_64 + second
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def reduce_sliding_windows(
    rows: Ragged, width: int, merge: Callable = combine
) -> Ragged:
    """Reduce every sliding window of `width` values in each row with `merge`.

    The default hashes each window; `np.minimum`, for example, gives a rolling minimum. Windows
    double in width with each step, so wide ones cost little more than narrow ones.
    """
    values, current_width = rows.values, 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = merge(values[:-step], values[step:])
        current_width += step
    counts = np.maximum(rows.lengths - width + 1, 0)
    return Ragged(
        values[concat_ranges(rows.offsets[:-1], counts)], lengths_to_offsets(counts)
    )


def range_coverage_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` marking positions inside any range. Ranges may overlap."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
