"""SHA-256 over many inputs at once, with hash states that can be stored and resumed.

A hex digest is 64 characters, exactly one block of SHA-256. So the state before any child of a tree node
is eight 32-bit words, and hashing can go on from there. Digests and states are arrays of 8 rows,
blocks of 16 rows, with one column for each input.
"""

from __future__ import annotations

import numpy as np


def _root_fractions(count: int, power: int) -> np.ndarray:
    """The first 32 bits of the fractions of the square or cube roots of the first primes."""
    primes = [n for n in range(2, 312) if all(n % d for d in range(2, int(n ** 0.5) + 1))][:count]
    return np.array([int(p ** (1 / power) % 1 * 2 ** 32) for p in primes], np.uint32)


START = _root_fractions(8, 2)[:, None]
_ROUNDS = _root_fractions(64, 3)
_HEX = np.array([int.from_bytes(f"{n:04x}".encode(), "big") for n in range(1 << 16)], np.uint32)


def _turned(words: np.ndarray, *bits: int) -> np.ndarray:
    first, *others = [(words >> np.uint32(n)) | (words << np.uint32(32 - n)) for n in bits]
    for other in others:
        first ^= other
    return first


def absorb(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The states after one more block each; a single state or block serves all columns of the other."""
    words = list(blocks)
    for i in range(16, 64):
        early, late = words[i - 15], words[i - 2]
        words.append(words[i - 16] + words[i - 7] + (_turned(early, 7, 18) ^ (early >> np.uint32(3)))
                     + (_turned(late, 17, 19) ^ (late >> np.uint32(10))))
    a, b, c, d, e, f, g, h = states
    for constant, word in zip(_ROUNDS, words):
        first = h + _turned(e, 6, 11, 25) + (g ^ (e & (f ^ g))) + (word + constant)
        second = _turned(a, 2, 13, 22) + ((a & b) | (c & (a | b)))
        a, b, c, d, e, f, g, h = first + second, a, b, c, d + first, e, f, g
    return np.stack([a, b, c, d, e, f, g, h]) + states


def hex_block(digests: np.ndarray) -> np.ndarray:
    """Digests as the blocks that their lowercase hex text fills."""
    halves = np.stack([digests >> np.uint32(16), digests & np.uint32(0xFFFF)], axis=1)
    return _HEX[halves.reshape(16, -1)]


def close(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Digests of inputs that end after so many whole ``blocks``."""
    last = np.zeros((16, len(blocks)), np.uint32)
    last[0], last[15] = 1 << 31, blocks * 512
    return absorb(states, last)


def unpacked(digests: bytes) -> np.ndarray:
    """Packed digests of 32 bytes as columns."""
    return np.frombuffer(digests, ">u4").reshape(-1, 8).T.astype(np.uint32)


def packed(digests: np.ndarray) -> bytes:
    return digests.T.astype(">u4").tobytes()
