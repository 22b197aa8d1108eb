"""MinHash signatures of word shingles, LSH banding, and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit per MinHash value. Values shared by two documents cancel in the XOR of their sketches,
so every bit goes towards counting the few that differ. For similar documents, a 64-byte sketch is therefore nearly
as accurate as the full 1 KB signature.
"""

import math
from collections.abc import Sequence

import numpy as np

from metersift.llm.batches import (
    HASH_MULTIPLIERS,
    hash_windows,
    hash_words,
    run_start_mask,
    mix64,
)

NUM_PERMUTATIONS = 256
SKETCH_BITS = 512

# The bands in which two documents collide are stored as a bitmask in a signed 64-bit integer.
MAX_BANDS = 63

_SEEDS = mix64(
    np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64) * HASH_MULTIPLIERS[0]
)
_MASKS = (_SEEDS >> 32).astype(np.uint32)
_FACTORS = _SEEDS.astype(np.uint32) | 1
_SHINGLE_BATCH_SIZE = 256


def shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    hashes, offsets = hash_words([text.lower() for text in texts])
    window_hashes = hash_windows(hashes, width)
    doc_shingles = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        is_short = end - start < width
        shingles = np.sort(
            hash_windows(hashes[start:end], end - start)
            if is_short
            else window_hashes[start : end - width + 1]
        )
        doc_shingles.append(shingles[run_start_mask(shingles)])
    return doc_shingles


def minhash(doc_shingles: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a MinHash signature of ``NUM_PERMUTATIONS`` values for each shingle set."""
    signatures = np.full(
        (len(doc_shingles), NUM_PERMUTATIONS), np.iinfo(np.uint32).max, np.uint32
    )
    for signature, shingles in zip(signatures, doc_shingles, strict=True):
        hashes32 = (shingles >> 32).astype(np.uint32)[:, None]
        for start in range(0, len(hashes32), _SHINGLE_BATCH_SIZE):
            permuted = hashes32[start : start + _SHINGLE_BATCH_SIZE] ^ _MASKS
            permuted *= _FACTORS
            np.minimum(signature, permuted.min(axis=0), out=signature)
    return signatures


def choose_bands(threshold: float, miss_rate: float) -> tuple[int, int]:
    """Return the band count and largest band size with a false negative rate of at most ``miss_rate`` at ``threshold``."""
    for band_size in range(NUM_PERMUTATIONS, 0, -1):
        collision_prob = threshold**band_size
        available_bands = min(NUM_PERMUTATIONS // band_size, MAX_BANDS)
        if (1 - collision_prob) ** available_bands <= miss_rate:
            return (
                1
                if collision_prob == 1
                else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
            ), band_size
    raise ValueError(
        f"{NUM_PERMUTATIONS} samples cannot find similarity {threshold} with a miss rate of {miss_rate}"
    )


def band_keys(signatures: np.ndarray, n_bands: int, band_size: int) -> np.ndarray:
    """Compute a 64-bit LSH bucket key for each signature and band."""
    salted_hashes = mix64(
        signatures[:, : n_bands * band_size] + _SEEDS[: n_bands * band_size]
    )
    return salted_hashes.reshape(-1, n_bands, band_size).sum(axis=2).view(np.int64)


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Compress each signature into ``SKETCH_BITS`` parity bits, packed into 64-bit words."""
    bit_indices = (mix64(signatures ^ _SEEDS) % SKETCH_BITS).astype(
        np.int64
    ) + SKETCH_BITS * np.arange(len(signatures))[:, None]
    flip_counts = np.bincount(
        bit_indices.ravel(), minlength=SKETCH_BITS * len(signatures)
    )
    return np.packbits(flip_counts & 1).view(np.uint64).reshape(len(signatures), -1)


def _hamming_to_jaccard(hamming_distance: np.ndarray) -> np.ndarray:
    parity_bias = np.maximum(1 - 2 * hamming_distance / SKETCH_BITS, 1 / SKETCH_BITS)
    return np.maximum(1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(parity_bias), 0)


def estimate_similarity(sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
    """Estimate the Jaccard similarity of ``sketch`` to each of ``other_sketches`` from their Hamming distance."""
    return _hamming_to_jaccard(np.bitwise_count(other_sketches ^ sketch).sum(axis=1))


def compute_estimate_cutoff(threshold: float, miss_rate: float) -> float:
    """Return the estimate cutoff that rejects a pair at ``threshold`` with probability at most ``miss_rate``.

    The cutoff is derived from the exact distribution of the Hamming distance: each MinHash value differs with
    probability ``1 - threshold``, in which case it flips two random bits.
    """
    set_bit_fraction = np.arange(SKETCH_BITS + 1) / SKETCH_BITS

    def flip_random_bit(pmf: np.ndarray) -> np.ndarray:
        return np.roll(pmf * (1 - set_bit_fraction), 1) + np.roll(
            pmf * set_bit_fraction, -1
        )

    pmf = (set_bit_fraction == 0).astype(float)
    for _ in range(NUM_PERMUTATIONS):
        pmf = threshold * pmf + (1 - threshold) * flip_random_bit(flip_random_bit(pmf))
    return float(
        _hamming_to_jaccard(np.searchsorted(np.cumsum(pmf), 1 - miss_rate) + 0.5)
    )
