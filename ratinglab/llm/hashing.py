"""Hash functions over numpy arrays."""

from __future__ import annotations

import numpy as np


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits; different values stay different."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def seed_of(name: str) -> np.uint64:
    """A 64-bit value for a short string, the same in every process."""
    seed = np.zeros(1, dtype=np.uint64)
    for byte in name.encode() + b"\xff":
        seed = mix64(seed + np.uint64(byte + 1))
    return seed[0]
