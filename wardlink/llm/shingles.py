"""Hashes of words and of word runs, computed for a whole text at once."""

from __future__ import annotations

import numpy as np

#: True for code points of letters and digits; those beyond the table count as letters.
WORD = np.array([chr(c).isalnum() for c in range(0x3000)] + [True])
ODD = np.random.default_rng(1).integers(0, 2**63, 1024, dtype=np.uint64) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number over all its bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def find_words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hash, start and end of each word of letters and digits; case does not count for the hash.

    Places are code points of `text`; lowering a text can change its length, so
    each character is lowered by itself where it does.
    """
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c if len(c.lower()) > 1 else c.lower() for c in text)
    codes = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = WORD[np.minimum(codes, len(WORD) - 1)]
    places = np.flatnonzero(inside & ~np.append(False, inside[:-1])), np.flatnonzero(inside & ~np.append(inside[1:], False)) + 1
    if not len(places[0]):
        return np.empty(0, np.uint64), *places
    letters, sizes = codes[inside].astype(np.uint64), places[1] - places[0]
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(letters)) - np.repeat(starts, sizes)
    return mix(np.add.reduceat((letters + np.uint64(1)) * ODD[place % len(ODD)], starts)), *places


def shingle_hashes(text: str, size: int = 5) -> np.ndarray:
    """64-bit hash of each run of `size` words; of all words, if there are fewer."""
    words = find_words(text)[0]
    size = min(size, len(words))
    if not size:
        return words
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total += words[k : k + len(total)] * ODD[k]
    return mix(total)
