"""64-bit hashes of word sequences, vectorised over a text."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

from orderlens.llm.lookup import Lookup

# Odd multipliers, one per place in a window of words, so that the order of words counts.
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                    0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0x2545F4914F6CDD1D, 0x9FB21C651E98DF25], np.uint64)


def word_hash(word: bytes) -> int:
    return int.from_bytes(blake2b(word, digest_size=8).digest(), "little")


def word_hashes() -> Lookup:
    """Hashes of words (bytes), each computed once."""
    return Lookup(word_hash)


def scramble(h: np.ndarray) -> np.ndarray:
    """A fixed one-to-one mixing of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words (up to 8), from the words' hashes; none if there are fewer."""
    n = len(words) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total += words[i:i + n] * _PLACES[i]
    return scramble(total)
