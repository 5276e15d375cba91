"""Words of a text and 64-bit hashes of words and word runs.

A word is a run of bytes other than space and the control characters 0x09-0x0D, which is exactly what
``bytes.split()`` yields.  Hashes of runs are combined from word hashes, so a run's hash does not depend on
the white space between its words.
"""

from __future__ import annotations

import numpy as np
import xxhash

# Splitmix64: increment of its sequence and multipliers of its finaliser.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)


SPACES = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def count_words(text: bytes) -> int:
    """Number of words, without splitting the text."""
    space = SPACES[np.frombuffer(b" " + text, np.uint8)]
    return int(np.count_nonzero(space[:-1] & ~space[1:]))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


def seed(number: int) -> np.uint64:
    """The ``number``-th value of a fixed sequence of 64-bit constants."""
    return np.uint64(number * int(GOLDEN) & 0xFFFFFFFFFFFFFFFF)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash of each run of words ``starts[i]`` to ``stops[i]``, as a difference of polynomial prefix sums."""
    base = np.full(len(hashes) + 1, GOLDEN)
    base[0] = 1
    inverse = np.full(len(hashes) + 1, np.uint64(pow(int(GOLDEN), -1, 1 << 64)))
    inverse[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * np.cumprod(base)[:-1])])
    runs = (sums[stops] - sums[starts]) * np.cumprod(inverse)[starts]
    return mix(runs + (stops - starts).astype(np.uint64))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, by the position of its first word."""
    starts = np.arange(max(0, len(hashes) - length + 1))
    return run_hashes(hashes, starts, starts + length)
