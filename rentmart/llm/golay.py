"""Locality-sensitive hash (LSH) keys for 64-bit fingerprints. Any two within Hamming distance four share a key.

The perfect Golay code has 4,096 codewords of 23 bits, and every word is within distance three of exactly one. A word
has either one or six *nearby* codewords, meaning those within distance four. So if two words differ in one bit, each
one's nearest codeword is among the other's nearby codewords, and if they differ in two, their nearby codewords overlap.

A fingerprint is split into three segments. Every distribution of four bit errors across them is covered by one of the
:data:`SEGMENT_TOLERANCES`. A key combines two or three segments, giving it over 30 bits; a single 12-bit codeword index
would put the whole corpus into only 4,096 buckets.
"""

from functools import cache
from itertools import combinations

import numpy as np

GENERATOR_POLYNOMIAL = 0b110001110101
WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
MAX_NEARBY = 6
NONE = -1

MAX_ERRORS = 4

# Bit offset and width of each segment.
BIT_SEGMENTS = ((0, 22), (22, 21), (43, 21))

# Number of bit errors each key type tolerates in each segment.
SEGMENT_TOLERANCES = [
    pattern[rotation:] + pattern[:rotation]
    for pattern in ((2, 1, 1), (0, 2, MAX_ERRORS), (0, MAX_ERRORS, 1))
    for rotation in range(len(BIT_SEGMENTS))
]


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the indices of codewords within four bits of each 23-bit word, nearest first, padded with :data:`NONE`."""
    error_patterns = _build_syndrome_table()[_compute_syndromes(words)]
    return np.where(
        error_patterns == NONE, NONE, (words[:, None] ^ error_patterns) >> CHECK_BITS
    )


def stored_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index keys (about 35 per fingerprint) and the fingerprint for each key."""
    return _keys(fingerprints, SEGMENT_TOLERANCES)


def probing_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the probe keys that find all neighbours (about 180 per fingerprint) and the fingerprint for each key."""
    probe_tolerances = {
        tuple(2 if num_errors == 1 else num_errors for num_errors in tolerance)
        for tolerance in SEGMENT_TOLERANCES
    }
    return _keys(fingerprints, sorted(probe_tolerances))


def _keys(
    fingerprints: np.ndarray, tolerances: list[tuple[int, ...]]
) -> tuple[np.ndarray, np.ndarray]:
    """Build keys from each segment's raw bits (0 errors), nearest codeword (1) or nearby codewords (2), or omit it."""
    segments = [
        (fingerprints >> offset) & ((1 << width) - 1) for offset, width in BIT_SEGMENTS
    ]
    codewords = list(map(nearby_codewords, segments))
    all_keys, all_rows = [], []
    for tolerance in tolerances:
        rows = np.arange(len(fingerprints))
        keys = np.zeros(len(fingerprints), np.int64)
        key_type = 0
        for num_errors, segment, nearby, (_, width) in zip(
            tolerance, segments, codewords, BIT_SEGMENTS
        ):
            key_type = 3 * key_type + (num_errors > 0) + (num_errors == MAX_ERRORS)
            if num_errors == 0:
                keys = (keys << width) | segment[rows]
            elif num_errors < MAX_ERRORS:
                candidates = nearby[rows, : 1 if num_errors == 1 else MAX_NEARBY]
                row_idx, col_idx = np.nonzero(candidates != NONE)
                rows = rows[row_idx]
                keys = (keys[row_idx] << INDEX_BITS) | candidates[row_idx, col_idx]
        all_keys.append((key_type << (len(BIT_SEGMENTS) * INDEX_BITS)) | keys)
        all_rows.append(rows)
    return np.concatenate(all_keys), fingerprints[np.concatenate(all_rows)]


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's remainder modulo the generator polynomial. Codewords have syndrome 0."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ ((words >> bit) & 1) * (
            GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
        )
    return words


@cache
def _build_syndrome_table() -> np.ndarray:
    """Build a lookup table from syndrome to error patterns of up to four bits, lowest Hamming weight first."""
    bit_masks = [1 << bit for bit in range(WORD_BITS)]
    error_patterns = np.array(
        [sum(masks) for weight in range(5) for masks in combinations(bit_masks, weight)]
    )
    table = np.full((1 << CHECK_BITS, MAX_NEARBY), NONE)
    counts = np.zeros(1 << CHECK_BITS, int)
    for pattern, syndrome in zip(error_patterns, _compute_syndromes(error_patterns)):
        table[syndrome, counts[syndrome]] = pattern
        counts[syndrome] += 1
    return table
