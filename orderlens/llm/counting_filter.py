"""Compact, lossless counters of word sequences, kept in sorted order.

A sequence of words is packed as one 64-bit id per word and permuted invertibly: its first
id is replaced by a mix of all ids, the others stay. The leading bytes of the mix are the
quotient, of which only the number of entries per value is kept, as a bit vector of about
two bits an entry. All else is the remainder and is kept in full, so sequences never share a
counter and the words can be read back. Filters are sorted by the permuted ids; merging
some of them is one pass over their entries.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from orderlens.llm.hashing import scramble

# Odd multipliers, one per place in a sequence, so that the order of words counts.
_PLACES = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93]
LONGEST = len(_PLACES)
_LARGE = 255

FILTER_COLUMNS = "entries int, quotients binary, remainders binary, counts binary, large binary"


def _inverse(odd: int) -> np.uint64:
    return np.uint64(pow(odd, -1, 1 << 64))


def _unscramble(h: np.ndarray) -> np.ndarray:
    """Undoes ``scramble``."""
    h = h ^ (h >> np.uint64(31)) ^ (h >> np.uint64(62))
    h = h * _inverse(0x94D049BB133111EB)
    h = h ^ (h >> np.uint64(27)) ^ (h >> np.uint64(54))
    h = h * _inverse(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(30)) ^ (h >> np.uint64(60))


def _others(keys: np.ndarray) -> np.ndarray:
    """What the words after the first one add to the mix."""
    total = np.zeros(len(keys), np.uint64)
    for place in range(1, keys.shape[1]):
        total += keys[:, place] * np.uint64(_PLACES[place])
    return total


def permute(ids: np.ndarray) -> np.ndarray:
    """The permuted ids of sequences, one row each."""
    keys = ids.copy()
    keys[:, 0] = scramble(ids[:, 0] * np.uint64(_PLACES[0]) + _others(ids))
    return keys


def restore(keys: np.ndarray) -> np.ndarray:
    """The word ids of permuted sequences."""
    ids = keys.copy()
    ids[:, 0] = (_unscramble(keys[:, 0]) - _others(keys)) * _inverse(_PLACES[0])
    return ids


def tally(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different rows of ``keys`` in ascending order, and the sum of counts of each."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys[:, 0], kind="stable")  # merges runs that are in order already
    keys, counts = keys[order], counts[order]
    same_mix = keys[1:, 0] == keys[:-1, 0]
    differs = (keys[1:] != keys[:-1]).any(axis=1)
    if (same_mix & differs).any():  # different sequences with equal mixes: order by all ids
        order = np.lexsort(keys.T[::-1])
        keys, counts = keys[order], counts[order]
        differs = (keys[1:] != keys[:-1]).any(axis=1)
    starts = np.concatenate([[0], np.flatnonzero(differs) + 1])
    return keys[starts], np.add.reduceat(counts, starts)


def pack(keys: np.ndarray, counts: np.ndarray) -> dict:
    """The filter of sorted keys, as values of ``FILTER_COLUMNS``."""
    n = len(keys)
    lead = min((n.bit_length() - 1) // 8, 3) if n else 0  # leading bytes that make up the quotient
    quotients = (keys[:, 0] >> np.uint64(64 - 8 * lead)).astype(np.int64) if lead else np.zeros(n, np.int64)
    runs = np.zeros(n + (1 << 8 * lead), np.uint8)
    runs[np.arange(n) + quotients] = 1
    low = np.ascontiguousarray(keys[:, 0]).view(np.uint8).reshape(n, 8)[:, :8 - lead]
    large = counts >= _LARGE
    return {
        "entries": n,
        "quotients": np.packbits(runs).tobytes(),
        "remainders": low.tobytes() + np.ascontiguousarray(keys[:, 1:]).tobytes(),
        "counts": np.where(large, _LARGE, counts).astype(np.uint8).tobytes(),
        "large": counts[large].astype(np.int64).tobytes(),
    }


def unpack(n: int, quotients: bytes, remainders: bytes, counts: bytes, large: bytes, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of a filter of sequences of ``words`` words."""
    lead = 8 - (len(remainders) // n - 8 * (words - 1)) if n else 0
    keys = np.zeros((n, words), np.uint64)
    low = np.zeros((n, 8), np.uint8)
    low[:, :8 - lead] = np.frombuffer(remainders, np.uint8, n * (8 - lead)).reshape(n, 8 - lead)
    keys[:, 0] = low.view(np.uint64).ravel()
    if lead:
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))
        keys[:, 0] |= (ones - np.arange(n)).astype(np.uint64) << np.uint64(64 - 8 * lead)
    keys[:, 1:] = np.frombuffer(remainders, np.uint64, offset=n * (8 - lead)).reshape(n, words - 1)
    total = np.frombuffer(counts, np.uint8).astype(np.int64)
    total[total == _LARGE] = np.frombuffer(large, np.int64)
    return keys, total


def merge(filters: Iterable[tuple], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and summed counts of several filters, each a tuple in the order of ``FILTER_COLUMNS``."""
    parts = [unpack(*f, words) for f in filters]
    return tally(np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts]))
