"""Words, word hashes and n-gram hashes of UTF-8 text, for use inside Spark tasks.

Texts arrive as bytes: lower-casing and splitting then touch ASCII only, and
every byte of a longer character counts as part of a word.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Lower-cases A-Z and turns every ASCII byte but letters and digits into a space.
ALNUM = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)

#: Words that a task remembers something about; several tasks share an executor's memory.
REMEMBERED_WORDS = 1 << 18

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def spaced_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs between ASCII white space; none for null."""
    return text.lower().split() if text else []


def alnum_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters; none for null."""
    return text.translate(ALNUM).split() if text else []


class WordHashes(dict):
    """64-bit hashes of words, remembered for up to `limit` words."""

    def __init__(self, limit: int = REMEMBERED_WORDS):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) >= self.limit:
            self.clear()
        self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of n words, by its first word's place."""
    count = len(hashes) - n + 1
    if count <= 0:
        return hashes[:0]
    grams = hashes[:count] + np.uint64(n)
    for i in range(1, n):
        grams = grams * _MULTIPLIER + hashes[i : i + count]
    return mix(grams)


def shingle_set(hashes: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct n-word shingles; a shorter text is one shingle, an empty one has none."""
    return np.unique(ngram_hashes(hashes, min(n, len(hashes)))) if len(hashes) else hashes
