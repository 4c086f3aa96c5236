"""Simple-8b: integers packed into 64-bit words (Anh and Moffat, 2010).

The top four bits of a word select how many values are packed into the remaining sixty. A value too
wide for any slot, such as a negative one, is stored in an escape table, and its word holds the
table index. Words never cross block boundaries, so any range can be decoded independently.
"""

from dataclasses import dataclass

import numpy as np

from ordermill.llm.ragged import lengths_to_offsets

# Values per word and bits per value, indexed by selector.
VALUES_PER_WORD = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BIT_WIDTHS = 60 // VALUES_PER_WORD

BLOCK_VALUES = 1024

# In a single-value word (the last selector), this bit marks the rest as an escape table index.
ESCAPE = 1 << 59


@dataclass(frozen=True)
class PackedValues:
    """Encoded words, the word offset of each block (plus the end offset), and the escape table."""

    words: np.ndarray
    block_offsets: np.ndarray
    escapes: np.ndarray

    def unpack(self, start: int, stop: int) -> np.ndarray:
        """Return the values in [start, stop), decoding only the blocks that contain them."""
        start_block = start // BLOCK_VALUES
        stop_block = -(-stop // BLOCK_VALUES)
        words = self.words[
            self.block_offsets[start_block] : self.block_offsets[stop_block]
        ]
        selectors = words >> 60 & 15
        offsets = lengths_to_offsets(VALUES_PER_WORD[selectors])
        values = np.empty(offsets[-1], np.int64)
        for selector in np.flatnonzero(np.bincount(selectors)):
            indices = np.flatnonzero(selectors == selector)
            selected_words = words[indices]
            positions = offsets[indices]
            width = BIT_WIDTHS[selector]
            for slot in range(VALUES_PER_WORD[selector]):
                values[positions + slot] = (
                    selected_words >> slot * width & (1 << width) - 1
                )
        escape_positions = np.flatnonzero(values >= ESCAPE)
        values[escape_positions] = self.escapes[values[escape_positions] - ESCAPE]
        return values[
            start - start_block * BLOCK_VALUES : stop - start_block * BLOCK_VALUES
        ]


def pack(values: np.ndarray) -> PackedValues:
    """Encode integers by greedily packing as many consecutive values as fit into each word."""
    values = values.astype(np.int64)
    escape_positions = np.flatnonzero(values.view(np.uint64) >= ESCAPE)
    escapes = values[escape_positions]
    values[escape_positions] = ESCAPE + np.arange(len(escape_positions))

    best_selectors = _choose_selectors(values)
    starts = _find_word_starts(best_selectors)
    selectors = best_selectors[starts]
    words = selectors.astype(np.int64) << 60
    for selector in np.flatnonzero(np.bincount(selectors)):
        indices = np.flatnonzero(selectors == selector)
        selected_words = words[indices]
        positions = starts[indices]
        for slot in range(VALUES_PER_WORD[selector]):
            selected_words |= values[positions + slot] << slot * BIT_WIDTHS[selector]
        words[indices] = selected_words
    block_boundaries = np.arange(0, len(values) + BLOCK_VALUES, BLOCK_VALUES)
    return PackedValues(words, np.searchsorted(starts, block_boundaries), escapes)


def _choose_selectors(values: np.ndarray) -> np.ndarray:
    """Return the densest selector that fits at each position without crossing a block boundary."""
    selectors = np.full(len(values), len(VALUES_PER_WORD) - 1, np.uint8)
    window_bits, window_size = values, 1
    for count, width in zip(VALUES_PER_WORD[-2::-1], BIT_WIDTHS[-2::-1], strict=True):
        step, window_size = count - window_size, count
        window_bits = window_bits[:-step] | window_bits[step:]
        fits = window_bits < 1 << width
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    remaining_in_block = BLOCK_VALUES - np.arange(BLOCK_VALUES)
    min_selectors = np.searchsorted(-VALUES_PER_WORD, -remaining_in_block).astype(
        np.uint8
    )
    return np.maximum(selectors, np.resize(min_selectors, len(selectors)))


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the index of the first value in each word, vectorized across blocks."""
    is_word_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_VALUES)
    while len(positions):
        is_word_start[positions] = True
        positions = positions + VALUES_PER_WORD[selectors[positions]]
        positions = positions[
            (positions % BLOCK_VALUES > 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_word_start)
