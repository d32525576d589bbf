"""The perfect binary Golay code: every 23-bit word lies within 3 bits of exactly one codeword."""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

LENGTH, CHECK_BITS = 23, 11
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1


def _remainder(word: int) -> int:
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECK_BITS)
    return word


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The check bits of each 12-bit message, and the error of at most 3 bits behind each remainder."""
    checks = np.array([_remainder(message << CHECK_BITS) for message in range(1 << (LENGTH - CHECK_BITS))])
    errors = np.zeros(1 << CHECK_BITS, np.int64)
    for size in (1, 2, 3):
        for bits in combinations(range(LENGTH), size):
            error = sum(1 << bit for bit in bits)
            errors[_remainder(error)] = error
    return checks, errors


def nearest_codeword(words: np.ndarray) -> np.ndarray:
    """Index (0 to 4095) of the codeword nearest to each 23-bit word."""
    checks, errors = _tables()
    remainder = (words & ((1 << CHECK_BITS) - 1)) ^ checks[words >> CHECK_BITS]
    return (words ^ errors[remainder]) >> CHECK_BITS


def nearby_codewords(words: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Codeword indices of words and of all words one of the lowest ``bits`` away, at most 6 a word.

    Returns one row per word, and a mask of the first occurrence of each index in its row. Two words at
    most 2 bits apart have a word in the middle, so they share an index; each also has the index of
    every word 1 bit away.
    """
    flips = np.array([0, *(1 << bit for bit in range(bits))])
    found = np.sort(nearest_codeword(words[:, None] ^ flips), axis=1)
    first = np.ones(found.shape, bool)
    first[:, 1:] = found[:, 1:] != found[:, :-1]
    return found, first
