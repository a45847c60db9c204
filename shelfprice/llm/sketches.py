"""Compute shingle sets, MinHash signatures, LSH band keys and odd sketches for a batch of texts.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per MinHash value. Values shared by
two texts cancel out in the XOR of their sketches, leaving all bits to measure the few that differ.
The estimate therefore becomes more precise as similarity increases.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from shelfprice.llm.words import NON_BLANK, split_words

NUM_PERMUTATIONS = 256
SKETCH_BITS = 1024

# Prune a candidate pair only if its estimate is this many standard deviations below the threshold.
_NUM_STDDEVS = 5


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    A shorter text produces a single shingle, and a text with no words produces none.
    """
    words = split_words(texts, NON_BLANK, lower=True)
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.ids
    ]
    padded = np.insert(word_hashes, np.repeat(words.bounds[1:], shingle_size), 0)
    shingles = padded
    for offset in range(1, shingle_size):
        shingles = splitmix64(shingles[:-1]) + padded[offset:]

    shingle_sets = []
    for start, end in pairwise(
        words.bounds + shingle_size * np.arange(len(words.bounds))
    ):
        n_words = end - start - shingle_size
        hashes = np.sort(
            shingles[start : start + max(n_words - shingle_size + 1, min(n_words, 1))]
        )
        shingle_sets.append(
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        )
    return shingle_sets


def compute_minhashes(
    shingle_sets: list[np.ndarray], num_permutations: int = NUM_PERMUTATIONS
) -> np.ndarray:
    """Return one MinHash signature per set, with each minimum mixed with its permutation ID."""
    padded_sets = [
        shingles if len(shingles) else np.zeros(1, np.uint64)
        for shingles in shingle_sets
    ]
    shingles = np.concatenate(padded_sets).astype(np.uint32)
    starts = np.cumsum([0, *map(len, padded_sets[:-1])])
    permutation_ids = np.arange(1, num_permutations + 1, dtype=np.uint64)
    minima = np.empty((num_permutations, len(shingle_sets)), np.uint32)
    permuted = np.empty_like(shingles)
    for row, multiplier in zip(
        minima, splitmix64(permutation_ids).astype(np.uint32) | 1
    ):
        np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), starts, out=row
        )
    return splitmix64(minima.T + (permutation_ids << 32))


def compute_band_keys(
    signatures: np.ndarray, num_bands: int, band_size: int
) -> np.ndarray:
    """Return a 64-bit key for each LSH band, with one row per signature."""
    bands = signatures[:, : num_bands * band_size].reshape(
        len(signatures), num_bands, band_size
    )
    return bands.sum(axis=2).astype(np.int64)


def compute_odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Return one packed sketch per signature. A bit is set if an odd number of values map to it."""
    num_texts = len(signatures)
    bit_indices = (signatures % SKETCH_BITS).astype(np.int64) + SKETCH_BITS * np.arange(
        num_texts
    )[:, None]
    parity = np.zeros(num_texts * SKETCH_BITS, np.uint8)
    np.bitwise_xor.at(parity, bit_indices.ravel(), np.uint8(1))
    return np.packbits(parity.reshape(num_texts, SKETCH_BITS), axis=1)


def estimate_similarity(hamming_distances: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distance between two odd sketches."""
    parity_bias = np.maximum(1 - 2 * hamming_distances / SKETCH_BITS, 1 / SKETCH_BITS)
    return np.maximum(0, 1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(parity_bias))


def min_matching_samples(similarity: float) -> int:
    """Return the minimum number of matching MinHash values for a similarity threshold."""
    expected = NUM_PERMUTATIONS * similarity
    return math.floor(expected - _NUM_STDDEVS * math.sqrt(expected * (1 - similarity)))


def max_hamming_distance(similarity: float) -> int:
    """Return the maximum Hamming distance between odd sketches for a similarity threshold."""
    sampling_variance = similarity * (1 - similarity) / NUM_PERMUTATIONS
    load = 8 * NUM_PERMUTATIONS * (1 - similarity) / SKETCH_BITS
    collision_variance = (
        SKETCH_BITS * (math.expm1(load) - load) / (4 * NUM_PERMUTATIONS) ** 2
    )
    lower_bound = similarity - _NUM_STDDEVS * math.sqrt(
        sampling_variance + collision_variance
    )
    return int(
        (estimate_similarity(np.arange(1, SKETCH_BITS + 1)) >= lower_bound).sum()
    )
