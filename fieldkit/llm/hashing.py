"""Hashes of many byte strings at once, for use inside tasks."""

from __future__ import annotations

import numpy as np

_U = np.uint64
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit numbers over the whole range, one to one."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


class _Powers:
    """Powers of an odd number modulo 2**64, as many as the longest string so far needs."""

    def __init__(self) -> None:
        self.values = np.ones(1, dtype=np.uint64)

    def __call__(self, n: int) -> np.ndarray:
        if n > len(self.values):
            self.values = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(2 * n, 0x100000001B3, dtype=np.uint64))])
        return self.values


_powers = _Powers()


def hash_strings(letters: np.ndarray, lengths: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of each string; ``letters`` holds their bytes one after the other, none is empty."""
    if not len(lengths):
        return np.zeros(0, dtype=np.uint64)
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(firsts, lengths)
    return mix(np.add.reduceat(values[letters] * _powers(int(lengths.max()) + 1)[place], firsts) + lengths.astype(np.uint64))


def positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start``, ``start + 1``, ... of each stretch, one stretch after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
