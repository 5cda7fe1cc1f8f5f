"""Linking documents whose sets of word shingles are nearly equal.

Every link is found, and no step pairs up the members of a large group:

1. Documents with equal sets become one. The tokens of a set are dealt into cells by hash,
   more cells than the tokens in which two linked sets can differ, so linked sets agree on
   whole cells. Sets that share too few cells with others have no links and drop out.
2. The rest list their rarest tokens, of which linked sets share one. Each set is compared
   with the hub of each listed token, the set that lists it first. Linked sets form groups.
3. A token-group matrix stores the union of the tokens that each group lists, with the
   largest overlap its members can still reach there. A set opens another group only if that
   bound allows a link, and is compared only with members that it allows as well.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.hashing import scramble, window_hashes, word_hashes
from orderlens.llm.lookup import Lookup
from orderlens.llm.stored import stored


def shingle_set(text: str | None, words: Lookup, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words, A-Z in lower case.

    Words are parted by ASCII white space. Fewer than ``size`` words make one shingle of all
    words; no words make none.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
    return np.unique(window_hashes(hashes, min(size, max(1, len(found)))))


@cache
def _largest_sizes(percent: int) -> list[int]:
    """The largest set size of each size class: linked sets are in the same or in adjacent classes."""
    sizes = [1]
    while sizes[-1] < 1 << 40:
        sizes.append((sizes[-1] + 1) * 100 // percent)
    return sizes


def cell_digests(tokens: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Digests of a set's cells, and how many of them a different set as similar has at least.

    A set joins the cells of its own size class and of the one below. There are a quarter more
    cells than the tokens in which two such sets can differ, and some for those that stay
    empty. If too many stay empty, the tokens are dealt anew, as two sets may agree in empty
    cells alone.
    """
    classes, out, needed = _largest_sizes(percent), [], []
    own = bisect_left(classes, len(tokens))
    for size_class in {own, max(own - 1, 0)}:
        largest, least = classes[size_class], classes[size_class - 1] + 1 if size_class else 1
        differ = (largest + largest * 100 // percent) * (100 - percent) // (100 + percent)
        if not differ or not len(tokens):
            continue  # only equal sets are that similar
        n_cells = differ + 2 + differ // 4 + int(3 * (differ + 1) * exp(-least / (differ + 1)))
        for turn in range(8):
            dealt = tokens if turn == 0 else np.sort(scramble(tokens + np.uint64(turn)))
            cell = (dealt >> np.uint64(32)) * np.uint64(n_cells) >> np.uint64(32)
            starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
            label = cell[starts] + np.uint64((size_class * 8 + turn + 1) << 40)
            out.append(scramble(np.add.reduceat(dealt, starts) + scramble(label)))
            if len(starts) > differ:
                needed.append(1 if turn else len(starts) - differ)
                break
        else:
            needed.append(1)
            out.append(np.array([size_class], np.uint64))
    return np.concatenate([*out, np.empty(0, np.uint64)]), min(needed, default=1)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.array(np.concatenate([*arrays, np.empty(0, np.uint64)]).view(np.int64)))


def _set_key(tokens: np.ndarray) -> int:
    return int(scramble(tokens ^ np.uint64(len(tokens))).sum(dtype=np.uint64).view(np.int64))


def _shapes(size: int):
    """Size and key of each text's set."""
    @F.arrow_udf("struct<n: bigint, key: bigint>")
    def shapes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = word_hashes()
        for texts in batches:
            sizes, keys = [], []
            for t in texts:
                tokens = shingle_set(t.as_py(), words, size)
                words.trim()
                sizes.append(len(tokens))
                keys.append(_set_key(tokens))
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())], ["n", "key"])
    return shapes


def _cells(size: int, percent: int):
    """Key and cell digests of each text's set, combined within a batch.

    A digest that several sets of the batch have is listed for the first of them only, and
    counts as met for all of them. Copies of a set met before in the task list nothing.
    """
    @F.arrow_udf("struct<key: bigint, needed: int, met: int, cells: array<bigint>>")
    def cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words, seen = word_hashes(), set()
        for texts in batches:
            keys, needed, own = [], [], []
            for t in texts:
                tokens = shingle_set(t.as_py(), words, size)
                words.trim()
                keys.append(key := _set_key(tokens))
                digests, least = cell_digests(tokens if key not in seen else tokens[:0], percent)
                own.append(np.unique(digests))
                needed.append(least)
                seen.add(key)
            if len(seen) > 1_000_000:
                seen.clear()
            owner, digests = np.repeat(np.arange(len(own)), list(map(len, own))), np.concatenate([*own, np.empty(0, np.uint64)])
            order = np.argsort(digests, kind="stable")
            again = np.concatenate([[False], np.diff(digests[order]) == 0])[:len(order)]
            several = again | np.concatenate([again[1:], [False]])[:len(order)]
            met = np.bincount(owner[order[several]], minlength=len(own))
            first = np.ones(len(order), bool)
            first[order[again]] = False
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner[first], minlength=len(own)))])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(digests[first].view(np.int64)))
            yield pa.StructArray.from_arrays([pa.array(keys, pa.int64()), pa.array(needed, pa.int32()), pa.array(met, pa.int32()), lists],
                                             ["key", "needed", "met", "cells"])
    return cells


def _token_lists(size: int):
    @F.arrow_udf("struct<key: bigint, tokens: array<bigint>>")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = word_hashes()
        for texts in batches:
            sets = []
            for t in texts:
                sets.append(shingle_set(t.as_py(), words, size))
                words.trim()
            yield pa.StructArray.from_arrays([pa.array(map(_set_key, sets), pa.int64()), _lists(sets)], ["key", "tokens"])
    return tokens


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      size: int = 3, percent: int = 90) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Two documents link when 100 * |A and B| >= ``percent`` * |A or B| for their sets of
    ``size``-word shingles; component_id is the smallest id that links reach. Documents without
    words have 0 shingles and link with nothing. Repeated rows are returned as often as given;
    a document without an id gets the smallest id of its component, or null if that has none.
    Sets are compared by 64-bit hashes of their shingles.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    shapes = stored(docs.select("doc_id", _shapes(size)("text").alias("s")).select("doc_id", "s.*"), "shapes")
    sets = shapes.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("first_id"))
    links = _links(docs, shapes, size, percent)
    members = connected_components(links, "one", "other")
    components = stored(
        members.join(sets, F.col("id") == F.col("key"))
        .select("key", F.col("component_id").alias("root"), "first_id"), "members")
    lowest = components.groupBy("root").agg(F.min("first_id").alias("linked_id"))
    linked = components.join(lowest, "root").select("key", "linked_id")
    reached = sets.join(linked, "key", "left").select("key", F.coalesce("linked_id", "first_id").alias("component_id"))
    return (shapes.select("doc_id", "n", "key").join(reached, "key", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def _links(docs: DataFrame, shapes: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs of different sets, by key, that connect all sets that links connect, and no others."""
    cells = docs.select(_cells(size, percent)("text").alias("c")).select("c.key", "c.needed", "c.met", F.posexplode_outer("c.cells"))
    same = Window.partitionBy("cell")
    elsewhere = F.min("key").over(same) != F.max("key").over(same)
    keys = (cells.select("key", "needed", F.when(F.coalesce("pos", F.lit(0)) == 0, F.col("met")).otherwise(0).alias("met"),
                         F.coalesce("col", "key").alias("cell"))
            .withColumn("met", F.col("met") + elsewhere.cast("int"))
            .groupBy("key").agg(F.sum("met").alias("met"), F.min("needed").alias("needed")).where("met >= needed").select("key"))
    ids = stored(shapes.join(keys, "key").groupBy("key").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct(),
                 "candidates")
    sets = stored(
        docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_semi").select(_token_lists(size)("text").alias("s"))
        .select("s.key", "s.tokens", F.size("s.tokens").alias("n")).dropDuplicates(["key"]), "token-sets")
    listed = stored(_rarest_tokens(sets, percent), "token-lists")

    def reachable(n, place, other_n, other_place):
        """Whether sets that first share a token at these places can still be similar enough."""
        return (100 + percent) * F.least(n - place, other_n - other_place) >= percent * (n + other_n)

    hubs = listed.groupBy("token").agg(F.min(F.struct("place", "n", "key")).alias("hub"))
    to_hubs = (listed.join(hubs, "token").where(F.col("key") != F.col("hub.key"))
               .where(reachable(F.col("n"), F.col("place"), F.col("hub.n"), F.col("hub.place")))
               .select(F.col("key").alias("one"), F.col("hub.key").alias("other")).distinct())
    first = stored(_similar(to_hubs, sets, percent), "hub-links")

    groups = stored(connected_components(first, "one", "other")
                    .select(F.col("id").alias("key"), F.col("component_id").alias("group")), "groups")
    listed = stored(listed.join(groups, "key", "left").withColumn("group", F.coalesce("group", "key")), "grouped-lists")
    matrix = listed.groupBy("token", F.col("group").alias("other_group")).agg(
        F.max(F.col("n") - F.col("place")).alias("reach"), F.min("n").alias("least_n"))
    opened = (listed.join(matrix, "token").where("group < other_group")
              .where((100 + percent) * F.least(F.col("n") - F.col("place"), "reach") >= percent * (F.col("n") + F.col("least_n")))
              .select("token", F.col("other_group").alias("group"), F.col("key").alias("one"),
                      F.col("n").alias("one_n"), F.col("place").alias("one_place")))
    inside = (opened.join(listed, ["token", "group"])
              .where(reachable(F.col("one_n"), F.col("one_place"), F.col("n"), F.col("place")))
              .select("one", F.col("key").alias("other")).distinct())
    # The groups stand for the links inside them, so only links between groups are left to follow.
    return (groups.select(F.col("key").alias("one"), F.col("group").alias("other"))
            .unionByName(stored(_similar(inside, sets, percent), "group-links")))


def _rarest_tokens(sets: DataFrame, percent: int) -> DataFrame:
    """(token, key, n, place): the rarest tokens of each set, so many that similar sets share one.

    Tokens are ordered by the number of sets that hold them, then by value. Tokens of one set
    only come first; they take places but need no row.
    """
    tokens = sets.select("key", "n", F.explode("tokens").alias("token"))
    common = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    ordered = tokens.join(common, "token").groupBy("key", "n").agg(
        F.array_sort(F.collect_list(F.struct("holders", "token"))).alias("common"))
    own = F.col("n") - F.size("common")
    needed = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    return (ordered.withColumns({"own": own, "needed": needed.cast("int")}).where("needed > own")
            .select("key", "n", "own", F.posexplode(F.slice("common", F.lit(1), F.col("needed") - F.col("own"))))
            .select("col.token", "key", "n", (F.col("own") + F.col("pos")).alias("place")))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (one, other) whose sets are similar enough, by their exact overlap."""
    first = sets.select(F.col("key").alias("one"), F.col("tokens").alias("a"))
    second = sets.select(F.col("key").alias("other"), F.col("tokens").alias("b"))
    both = F.size(F.array_intersect("a", "b"))
    return (pairs.join(first, "one").join(second, "other")
            .where((100 + percent) * both >= percent * (F.size("a") + F.size("b"))).select("one", "other"))
