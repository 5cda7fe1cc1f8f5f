"""Per-word values computed once per Python worker and reused across rows."""

from __future__ import annotations

from collections.abc import Callable, Hashable


class Lookup(dict):
    """A dict that computes missing values, so a repeated word costs one dict access.

    It is a cache only: ``trim`` empties it when it holds more than ``limit`` words, and
    keys longer than ``longest`` are never stored, so memory stays bounded on any input.
    """

    def __init__(self, compute: Callable[[Hashable], object], limit: int = 400_000, longest: int = 64):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= self.longest:
            self[key] = value
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            self.clear()
