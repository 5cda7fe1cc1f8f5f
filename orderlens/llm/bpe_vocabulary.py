"""The vocabulary of a byte-pair tokenizer whose words end in a marked symbol.

Reads the tokenizer's JSON file and splits text into words of initial symbols the way
that tokenizer does: special strings first, then NFC, lower case, and one word per run of
letters, per digit, or per run of other characters; white space separates words and is
dropped. Merging the symbols is left to ``token_counts`` and ``bpe_codec``.
"""

from __future__ import annotations

import json
import unicodedata
from dataclasses import dataclass
from functools import cached_property

import regex

from orderlens.llm.lookup import Lookup

# Characters that separate words: Unicode white space.
WHITE_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# A stretch of text between white space; no word reaches beyond one.
CHUNK = f"[^{WHITE_SPACE}]+"


@dataclass(frozen=True)
class BpeVocabulary:
    """Token strings by id, merge rules by rank, and special strings, as the file lists them."""

    tokens: dict[str, int]
    merges: list[tuple[str, str]]
    specials: dict[str, int]
    word_pattern: str
    word_end: str

    @cached_property
    def ranks(self) -> dict[int, int]:
        """The rank of each pair of ids that can be merged, packed as ``left << 32 | right``."""
        return {self.tokens[a] << 32 | self.tokens[b]: rank for rank, (a, b) in enumerate(self.merges)}

    @cached_property
    def merged(self) -> list[int]:
        """The id that the pair of each rank becomes."""
        return [self.tokens[a + b] for a, b in self.merges]

    @cached_property
    def kept(self) -> dict[str, Lookup]:
        """Word lookups of this Python worker, kept from one task to the next."""
        return {}

    @cached_property
    def strings(self) -> dict[int, str]:
        return {i: s for s, i in (self.tokens | self.specials).items()}

    @cached_property
    def _bytes(self) -> tuple[list[int], list[int]]:
        """Ids of the symbols of the 256 byte values, inside a word and at its end."""
        letters = _byte_letters()
        return [self.tokens[c] for c in letters], [self.tokens[c + self.word_end] for c in letters]

    @cached_property
    def _patterns(self):
        special = "|".join(regex.escape(s) for s in sorted(self.specials, key=len, reverse=True))
        return regex.compile(f"({special})" if special else "(?!)"), regex.compile(self.word_pattern)

    def words(self, chunk: str) -> list[str]:
        """The words and special strings of a stretch without white space."""
        special, word = self._patterns
        out = []
        for part in special.split(chunk) if special.search(chunk) else [chunk]:
            if part in self.specials:
                out.append(part)
            else:
                # Lower case letter by letter: a capital sigma becomes the same letter everywhere.
                plain = part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")
                out += word.findall(plain.lower())
        return out

    def symbols(self, word: str) -> list[int]:
        """The initial symbol ids of a word: one per byte, or a special string's own id."""
        if word in self.specials:
            return [self.specials[word]]
        inner, last = self._bytes
        data = word.encode()
        return [*map(inner.__getitem__, data[:-1]), last[data[-1]]]


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte value: itself, or the next one from U+0100."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


def load_vocabulary(path: str) -> BpeVocabulary:
    """Reads a tokenizer file (JSON) whose merges end words with a suffix."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model = spec["model"]
    split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
    return BpeVocabulary(
        tokens=model["vocab"],
        merges=[tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]],
        specials={t["content"]: t["id"] for t in spec["added_tokens"]},
        word_pattern=split["pattern"]["Regex"],
        word_end=model["end_of_word_suffix"],
    )
