"""Fingerprints of all byte windows of a text at once, for texts held in numpy arrays."""

from __future__ import annotations

from functools import cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@cache
def _byte_values() -> np.ndarray:
    return np.random.default_rng(20_011).integers(0, 1 << 64, 256, dtype=np.uint64)


_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    held = _powers.get(base)
    if held is None or len(held) < count:
        steps = np.full(max(count, 1 << 16), base, np.uint64)
        steps[0] = 1
        held = _powers[base] = np.cumprod(steps)
    return held[:count]


class WindowHashes:
    """64-bit fingerprints of the windows of one byte string (under 1024 bytes long each).

    A window's fingerprint is a polynomial of random values of its bytes, mixed so
    that all bits are even; equal windows have equal fingerprints wherever they start.
    """

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values()[data] * _powers_of(_BASE, len(data)), out=self.sums[1:])

    def all(self, length: int) -> np.ndarray:
        """Fingerprints of every window of ``length`` bytes, by start."""
        sums = self.sums
        return mixed((sums[length:] - sums[: max(0, len(sums) - length)]) * _powers_of(_INVERSE, max(0, len(sums) - length)))

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Fingerprints of the windows of ``length`` bytes at ``starts``."""
        return mixed((self.sums[starts + length] - self.sums[starts]) * _powers_of(_INVERSE, len(self.sums))[starts])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread each value's information over all 64 bits, in place and one to one."""
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h
