"""Words of whole texts, and fingerprints of the word sequences in them.

A word is a longest run of characters other than the space and the control
characters tab to carriage return. Splitting the UTF-8 bytes at ASCII white
space gives exactly these words; other Unicode spaces stay inside a word.
"""

from __future__ import annotations

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None) -> list[bytes]:
    """The words of a text in order, as UTF-8; none for null."""
    return text.encode("utf-8", "replace").split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash for each word, the same on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit fingerprint for each run of ``size`` consecutive words.

    Two different runs share a fingerprint with a probability of 2**-64.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for i in range(1, size):
        out *= _STEP
        out += hashes[i : i + n]
    return out


def covered(starts: np.ndarray, size: int | np.ndarray, n_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a window of ``size`` words that begins at one of ``starts``."""
    edge = np.zeros(n_words + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, np.minimum(starts + size, n_words), -1)
    return np.cumsum(edge[:-1]) > 0
