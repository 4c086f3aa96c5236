"""Shingle sets, MinHash signatures, LSH band keys and odd sketches for near-duplicate detection.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) is a bitmap in which each MinHash sample flips one
bit. Shared samples cancel in the XOR of two documents' sketches, so the remaining set bits measure
how much the documents differ. The estimate is most accurate for nearly identical documents.
"""

import math
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermill.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from ordermill.llm.words import combine, reduce_sliding_windows, split_words

NUM_MINHASHES = 256
SKETCH_BITS = 512
SKETCH_WORDS = SKETCH_BITS // 64

_MINHASH_SEEDS = combine(np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64), np.uint64(0))


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings, where `percent` is the minimum Jaccard similarity of shingle sets.

    LSH banding and sketch filtering each have a false negative rate of at most `miss` for pairs
    exactly at the threshold. The rate drops sharply for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    miss: float = 1e-6

    def __post_init__(self) -> None:
        if not 10 <= self.percent <= 100:
            raise ValueError("The similarity must be between 10 and 100 percent")

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The LSH band count and width that satisfy `miss`, preferring wider, then fewer bands."""
        return next(
            (band_count, band_width)
            for band_width in range(NUM_MINHASHES, 0, -1)
            for band_count in range(1, NUM_MINHASHES // band_width + 1)
            if (1 - (self.percent / 100) ** band_width) ** band_count <= self.miss
        )

    @cached_property
    def max_distance(self) -> int:
        """The sketch Hamming distance that near-duplicates exceed with probability at most `miss`.

        The number of mismatched samples is binomial, and each mismatch flips two random bits.
        """
        p_match = self.percent / 100
        set_fraction = np.arange(SKETCH_BITS + 1) / SKETCH_BITS
        flip_pmf = (set_fraction == 0).astype(float)
        distance_pmf = np.zeros(SKETCH_BITS + 1)
        for n_diff in range(NUM_MINHASHES + 1):
            binom = float(math.comb(NUM_MINHASHES, n_diff))
            distance_pmf += (
                binom
                * p_match ** (NUM_MINHASHES - n_diff)
                * (1 - p_match) ** n_diff
                * flip_pmf
            )
            for _ in range(2):
                p_clear = flip_pmf * set_fraction
                flip_pmf = np.roll(p_clear, -1) + np.roll(flip_pmf - p_clear, 1)
        return int(np.searchsorted(np.cumsum(distance_pmf), 1 - self.miss))

    def reached(self, intersection_size, total_size):
        """Return whether two sets meet the Jaccard threshold. `total_size` is the sum of their sizes."""
        return 100 * intersection_size >= self.percent * (
            total_size - intersection_size
        )


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Hash the distinct `width`-word shingles of ASCII-lowercased texts. A shorter text is one shingle."""
    words = split_words(pc.ascii_lower(texts)).hashes()
    offsets = lengths_to_offsets(
        np.where(words.lengths > 0, np.maximum(words.lengths, width), 0)
    )
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.lengths)] = words.values
    return reduce_sliding_windows(Ragged(padded, offsets), width).distinct()


def compute_minhashes(shingle_sets: Ragged) -> np.ndarray:
    """Return one signature per set. Equal values mean the same minimum under the same permutation."""
    keys = shingle_sets.values.astype(np.uint32)
    non_empty = shingle_sets.lengths > 0
    starts = shingle_sets.offsets[:-1][non_empty]
    minhashes = np.zeros((len(shingle_sets), NUM_MINHASHES), np.uint64)
    permuted = np.empty_like(keys)
    for hash_index, multiplier in enumerate(_MINHASH_SEEDS.astype(np.uint32) | 1):
        np.multiply(keys, multiplier, out=permuted)
        minhashes[non_empty, hash_index] = np.minimum.reduceat(permuted, starts)
    return combine(minhashes, _MINHASH_SEEDS)


def compute_band_keys(
    samples: np.ndarray, band_count: int, band_width: int
) -> np.ndarray:
    """Return each set's LSH band keys. Two sets share a key if all samples in that band match."""
    return reduce(
        combine, np.split(samples[:, : band_count * band_width], band_width, axis=1)
    )


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Return `SKETCH_WORDS` words per set, where each bit is the parity of the samples hashed to it."""
    bits = (samples % SKETCH_BITS).astype(np.int64) + SKETCH_BITS * np.arange(
        len(samples)
    )[:, None]
    parity = np.bincount(bits.ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(parity).view(np.uint64).reshape(-1, SKETCH_WORDS)


def hamming_distances(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.bitwise_count(sketch ^ others).sum(axis=-1)


def estimate_jaccard(distance: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distance between odd sketches."""
    agreement = np.maximum(1 - 2 * distance / SKETCH_BITS, 1 / SKETCH_BITS)
    return np.maximum(1 + SKETCH_BITS / (4 * NUM_MINHASHES) * np.log(agreement), 0)
