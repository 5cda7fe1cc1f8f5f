"""Counting the byte-pair tokens of texts without producing them.

A word's token count is its number of initial symbols minus the merges that apply, so the
merge loop keeps a heap of adjacent pairs by rank and a linked list of the symbols left,
and nothing else. Each Python worker counts a distinct word once and reuses the number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.bpe_vocabulary import CHUNK, BpeVocabulary
from orderlens.llm.lookup import Lookup


def count_after_merges(symbols: list[int], ranks: dict[int, int], merged: list[int]) -> int:
    """Symbols left in a word when no adjacent pair can be merged any more.

    ``ranks`` and ``merged`` are the merge rules as ``BpeVocabulary`` holds them. The list of
    symbols is used up.
    """
    left = n = len(symbols)
    if n < 2:
        return n
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    # Heap entries are rank << 32 | position: the lowest rank first, then the leftmost.
    heap = [rank << 32 | i for i in range(n - 1)
            if (rank := ranks.get(symbols[i] << 32 | symbols[i + 1])) is not None]
    heapify(heap)
    while heap:
        best = heappop(heap)
        rank, i = best >> 32, best & 0xFFFFFFFF
        j = after[i]
        if symbols[i] < 0 or j >= n or ranks.get(symbols[i] << 32 | symbols[j]) != rank:
            continue  # one of the two has been merged since
        symbols[i] = new = merged[rank]
        symbols[j] = -1
        left -= 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (rank := ranks.get(new << 32 | symbols[k])) is not None:
                heappush(heap, rank << 32 | i)
        if (h := before[i]) >= 0 and (rank := ranks.get(symbols[h] << 32 | new)) is not None:
            heappush(heap, rank << 32 | h)
    return left


def count_tokens(docs: DataFrame, vocabulary: BpeVocabulary, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text in column ``into`` (long).

    A null or empty text has 0 tokens. Special strings inside a text count as one token.
    A column already named ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("bigint")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = shared.value
        words = vocab.kept.setdefault("counts", Lookup(
            lambda word: count_after_merges(vocab.symbols(word), vocab.ranks, vocab.merged), limit=1_000_000))
        chunks = vocab.kept.setdefault("chunk counts", Lookup(
            lambda chunk: sum(map(words.__getitem__, vocab.words(chunk)))))
        chunks_of = re.compile(CHUNK).findall
        for texts in batches:
            counts = []
            for t in texts:
                counts.append(sum(map(chunks.__getitem__, chunks_of(t.as_py() or ""))))
                chunks.trim()
                words.trim()
            yield pa.array(counts, pa.int64())

    return docs.withColumn(into, counted(F.col(text)))
