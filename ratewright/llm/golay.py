"""Fuzzy hashing of 23-bit words with the binary Golay code.

This is a perfect code: every word is within Hamming distance 3 of exactly one of the 4,096 codewords.
Flipping one bit of a word leaves its nearest codeword unchanged, unless the word was at distance 3;
in that case it may decode to one of the five codewords at distance 4 from the original word.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def get_probe_indices(words: np.ndarray) -> np.ndarray:
    """Return six 12-bit codeword indices per word: the nearest, then those it could decode to after one bit flip.

    If there are no alternatives, the index of the nearest codeword is repeated.
    """
    return (words[:, None] ^ _ERROR_PATTERNS[_compute_syndromes(words)]) >> _CHECK_BITS


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


def _build_error_patterns() -> np.ndarray:
    """Build a lookup table from syndrome to error patterns of up to four bits, by ascending Hamming weight."""
    errors = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(WORD_BITS), weight)
    ]
    by_syndrome = [[] for _ in range(1 << _CHECK_BITS)]
    for error, syndrome in zip(
        errors, _compute_syndromes(np.array(errors)), strict=True
    ):
        by_syndrome[syndrome].append(error)
    return np.array(
        [patterns * (6 // len(patterns)) for patterns in by_syndrome], np.uint64
    )


_ERROR_PATTERNS = _build_error_patterns()
