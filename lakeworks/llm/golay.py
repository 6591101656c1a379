"""Golay-code keys: vectors that differ in one bit always share a key.

The extended binary Golay code has 4,096 codewords of 24 bits, any two at least 8 bits apart. A
24-bit vector lies within 3 bits of exactly one codeword, or 4 bits from exactly six. Its keys
are the 12-bit indices of those nearest codewords. Flipping one bit moves a vector one bit away
from its codeword, so both vectors still name a common one.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np

# Generator polynomial of the (23, 12) Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
MAX_KEYS = 6


def _checks(info: int) -> int:
    """The 11 check bits of 12 information bits, and the overall parity bit above them."""
    rest = info << 11
    for bit in range(22, 10, -1):
        if rest >> bit & 1:
            rest ^= GENERATOR << (bit - 11)
    return rest | (info.bit_count() + rest.bit_count()) % 2 << 11


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Check bits by information word; by syndrome, the information parts of the nearest errors and their number."""
    checks = np.array([_checks(i) for i in range(4096)], np.int64)
    errors = np.zeros((4096, MAX_KEYS), np.int64)
    count = np.zeros(4096, np.int64)
    for weight in range(5):
        closed = count > 0
        for bits in combinations(range(24), weight):
            error = sum(1 << b for b in bits)
            syndrome = checks[error >> 12] ^ (error & 4095)
            if not closed[syndrome]:
                errors[syndrome, count[syndrome]] = error >> 12
                count[syndrome] += 1
    return checks, errors, count


def nearest_codewords(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the nearest codewords of 24-bit vectors: an array (n, 6) and how many of the six hold."""
    checks, errors, count = _tables()
    info = vectors >> 12
    syndrome = checks[info] ^ (vectors & 4095)
    return info[:, None] ^ errors[syndrome], count[syndrome]
