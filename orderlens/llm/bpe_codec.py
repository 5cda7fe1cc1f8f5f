"""Byte-pair encoding and decoding of texts.

Merging uses a segment tree over the adjacent pairs of a word: each leaf holds the rank of
the pair that starts there, and the root the lowest one, leftmost first. A merge changes
three leaves, each updated in logarithmic time, until no pair is left that can be merged.
A node has many children, so the tree of an ordinary word is a single level.
Each task encodes a distinct word once and reuses its ids, kept as packed numbers.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.bpe_vocabulary import CHUNK, BpeVocabulary
from orderlens.llm.lookup import Lookup

_NO_RANK = 1 << 30
_CHILDREN = 32
# Words, and stretches between white space, whose ids a task remembers; bytes of ids put out at once.
_WORDS = 300_000
_PIECE_BYTES = 4_000_000


def merge_symbols(symbols: list[int], ranks: dict[int, int], merged: list[int]) -> list[int]:
    """The token ids of a word, from the ids of its initial symbols.

    ``ranks`` and ``merged`` are the merge rules as ``BpeVocabulary`` holds them. The list of
    symbols is used up.
    """
    n = len(symbols)
    if n < 2:
        return symbols
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    rank_of = ranks.get
    no_pair = _NO_RANK << 32
    # A key is rank << 32 | position, so ties go to the left.
    leaves = [rank_of(a << 32 | b, _NO_RANK) << 32 | i for i, (a, b) in enumerate(zip(symbols, symbols[1:]))]
    levels = [[*leaves, no_pair]]
    while len(levels[-1]) > _CHILDREN:
        below = levels[-1]
        levels.append([min(below[i:i + _CHILDREN]) for i in range(0, len(below), _CHILDREN)])
    leaves, root = levels[0], levels[-1]

    while (best := min(root)) < no_pair:
        i = best & 0xFFFFFFFF
        j, h = after[i], before[i]
        symbols[i] = new = merged[best >> 32]
        symbols[j] = -1
        after[i] = k = after[j]
        leaves[j] = no_pair
        if k < n:
            before[k] = i
            leaves[i] = rank_of(new << 32 | symbols[k], _NO_RANK) << 32 | i
        else:
            leaves[i] = no_pair
        if h >= 0:
            leaves[h] = rank_of(symbols[h] << 32 | new, _NO_RANK) << 32 | h
        if root is not leaves:
            for changed in (j, i, max(h, 0)):
                _update(levels, changed)
    return [s for s in symbols if s >= 0]


def _update(levels: list[list[int]], changed: int) -> None:
    """Carries a changed leaf up the tree, as far as it alters a node."""
    for below, above in zip(levels, levels[1:]):
        changed //= _CHILDREN
        lowest = min(below[changed * _CHILDREN:(changed + 1) * _CHILDREN])
        if above[changed] == lowest:
            return
        above[changed] = lowest


def decode(ids: list[int], strings: dict[int, str]) -> str:
    """The text of token ids, special ones included: token strings joined by one space.

    The vocabulary names no decoder, so tokens keep their byte letters and word-end marks.
    """
    return " ".join(map(strings.__getitem__, ids))


def encode(docs: DataFrame, vocabulary: BpeVocabulary, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (array of int), the tokens of each whole text.

    A null or empty text has no ids. Special strings inside a text are one token each. A
    column already named ``ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _in_pieces(batches, _encoder(shared.value)):
            yield _lists(ids)

    return docs.withColumn("ids", encoded(F.col(text)))


def encode_and_decode(docs: DataFrame, vocabulary: BpeVocabulary, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` as ``encode`` adds them and ``decoded``, the text of those ids.

    A text without ids decodes to an empty string. A column already named ``decoded`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        strings = shared.value.strings
        for ids in _in_pieces(batches, _encoder(shared.value)):
            decoded = pa.array([decode(np.frombuffer(own, np.int32).tolist(), strings) for own in ids], pa.string())
            yield pa.StructArray.from_arrays([_lists(ids), decoded], ["ids", "decoded"])

    return (docs.withColumn("encoded_", encoded(F.col(text)))
            .withColumns({"ids": F.col("encoded_.ids"), "decoded": F.col("encoded_.decoded")}).drop("encoded_"))


def _encoder(vocab: BpeVocabulary) -> Callable[[str], bytes]:
    """Gives the ids of a text as packed 32-bit numbers. What it remembers of words goes with it when its task ends."""
    words = Lookup(lambda word: np.array(merge_symbols(vocab.symbols(word), vocab.ranks, vocab.merged), np.int32).tobytes(), _WORDS)
    chunks = Lookup(lambda chunk: b"".join(map(words.__getitem__, vocab.words(chunk))), _WORDS)
    chunks_of = re.compile(CHUNK).findall

    def encoded(text: str) -> bytes:
        words.trim()
        chunks.trim()
        return b"".join(map(chunks.__getitem__, chunks_of(text)))

    return encoded


def _in_pieces(batches: Iterator[pa.Array], encoded: Callable[[str], bytes]) -> Iterator[list[bytes]]:
    """The ids of all texts in order, a few megabytes at a time."""
    for texts in batches:
        piece, size = [], 0
        for t in texts:
            piece.append(encoded(t.as_py() or ""))
            size += len(piece[-1])
            if size > _PIECE_BYTES:
                yield piece
                piece, size = [], 0
        if piece:
            yield piece


def _lists(ids: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
