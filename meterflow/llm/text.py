"""Word and n-gram hashes of whole texts, computed batch by batch inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

# Bytes that are neither ASCII letters and digits nor part of a non-ASCII character become spaces; A-Z become a-z.
_PLAIN = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256)
)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# About 15 MB for each Python worker.
MAX_REMEMBERED = 100_000


class WordHashes(dict):
    """64-bit hash of each word, remembered for a bounded number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def plain_words(text: str | None) -> list[bytes]:
    """Words as runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_PLAIN).split()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * _MULTIPLIER
    return values ^ (values >> np.uint64(29))


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words, in text order."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    grams = hashes[:count].copy()
    for k in range(1, n):
        grams = mixed(grams) + hashes[k : k + count]
    return mixed(grams)
