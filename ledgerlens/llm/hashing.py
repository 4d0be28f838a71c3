"""Vectorised 64-bit hashes of words and runs of words in UTF-8 text."""

from __future__ import annotations

import numpy as np

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix_bits(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word in the bytes of a text; words end at the six ASCII spaces."""
    solid = np.concatenate([[False], ~_SPACE[data], [False]])
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    firsts = np.cumsum(lengths) - lengths
    letters = data[solid[1:-1]].astype(np.uint64) + np.uint64(1)
    places = np.arange(len(letters)) - np.repeat(firsts, lengths)
    powers = np.cumprod(np.full(lengths.max(), _MULTIPLIER))
    return starts, mix_bits(np.add.reduceat(letters * powers[places], firsts))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words, in their order."""
    count = max(0, len(words) - size + 1)
    runs = words[:count]
    for k in range(1, size):
        runs = mix_bits(runs * _MULTIPLIER + words[k : k + count])
    return runs
