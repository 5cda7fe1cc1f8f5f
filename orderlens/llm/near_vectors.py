"""Linking embeddings that point the same way, through a graph built on overlapping shards.

Vectors of a label are split around sampled centres until shards are small; each vector
joins its two nearest shards, and looks for links in every shard whose border is so near that
a linked vector may lie beyond it. Every shard builds a pruned neighbour graph. The lists that
a vector got in its shards are united, and each shard then searches the united graph from its
medoid, widening the range as long as it finds more. Links are confirmed in double
precision. A sample compared with all others audits the recall; it holds vectors that most likely
have links, found without the graph, so rare links are audited too. Where the recall is too low, the search is repeated with a wider reach across borders and longer lists, and at
last with a reach that loses no link and without the graph.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import inf

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.flat_graph import FlatGraph
from orderlens.llm.stored import stored

LEAST_CENTRES, MOST_CENTRES = 16, 256
SHARD_ROWS = 2048
QUERY_ROWS = 4096
KEPT = ["shard", "key", "v", "copies"]
JOINED = pa.list_(pa.struct([("centre", pa.int64()), ("home", pa.bool_()), ("member", pa.bool_())]))
AUDITED = 256
# Vectors that fall on the same side of all random planes of one set most likely link.
PLANE_SETS, PLANES = 8, 40
# How far vectors look across borders, in standard deviations of a random link, and the beam of
# the graph search. The last pair finds every link: no border is too far, and all are compared.
SEARCHES = ((2.0, 48), (4.0, 192), (inf, None))


def link_vectors(vectors: DataFrame, least: float = 0.98, vec_id: str = "vec_id", embedding: str = "embedding",
                 label: str = "label", least_recall: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept, audited_recall) for every row of ``vectors``.

    Vectors of equal labels link if their cosine is ``least`` or more. n_links counts the other
    rows linked directly, component_id is the smallest id that links reach, and kept marks the
    row that has it. Vectors that are null, zero or hold null or non-finite numbers, those
    without a label, and those of another length link with nothing. Equal vectors are searched
    for once. audited_recall is the share of true links found for the audited sample.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"),
                          F.col(embedding).cast("array<double>").alias("v"))
    size = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)  # null or not finite if a number is
    usable = F.col("label").isNotNull() & (size > 0) & (size < float("inf"))
    rows = stored(rows.withColumn("key", F.when(usable, F.xxhash64("label", "v"))), "vectors")
    distinct = stored(rows.where("key is not null").groupBy("key", "label", "v").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id")), "distinct-vectors")
    truth = _true_links(distinct, least)
    for reach, beam in SEARCHES:
        found = stored(_search(stored(_shards(distinct, reach, least), "shards"), beam, least), "found")
        counts = found.groupBy("key").agg(F.sum("links").alias("links"))
        recall = _recall(counts, truth)
        if recall >= least_recall:
            break
    members = connected_components(found, "key", "root").withColumnRenamed("id", "key")
    groups = stored(distinct.select("key", "copies", "first_id").join(members, "key", "left")
                    .withColumn("component", F.coalesce("component_id", "key")).join(counts, "key", "left"), "vector-groups")
    lowest = groups.groupBy("component").agg(F.min("first_id").alias("lowest"))
    linked = groups.join(lowest, "component").select(
        "key", "lowest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("lowest", "vec_id")
    return rows.select("vec_id", "key").join(linked, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"), F.lit(recall).alias("audited_recall"))


def _unit(vectors) -> np.ndarray:
    v = np.array(list(vectors), np.float64)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _joined_centres(reach: float, least: float):
    """For rows of one shard and its centres: the centres that each row joins, and whether it is at home and a member there.

    A vector at home in a shard is at home with its nearest centre and a member of the two
    nearest; another member stays one with its nearest. Between centres equally near, the key
    decides, so that even vectors of one direction are dealt out. All vectors also look for
    links where the border to their nearest centre is within reach.
    """
    def joined(rows: pa.Table, centres: pa.Table) -> pa.Table:
        if not len(rows):
            return pa.table({**{c: rows[c] for c in KEPT}, "to": pa.array([], JOINED)})
        centres = centres.sort_by("slot")
        units, at = _unit(centres["v"].to_numpy()), np.arange(len(rows))
        near = _unit(rows["v"].to_numpy()) @ units.T
        # A link leads at most this far, and in a random direction seldom beyond ``reach`` deviations.
        far = np.sqrt(1 - max(least, 0) ** 2) * min(1, reach / max(units.shape[1] - 1, 1) ** 0.5)
        keys, home, member = (rows[c].to_numpy() for c in ("key", "home", "member"))
        first = _pick(near >= near.max(1, keepdims=True) - 1e-9, keys)
        apart = np.sqrt(np.maximum(2 - 2 * units @ units.T, 0))[first]
        joins = near[at, first][:, None] - near <= far * apart + 1e-9
        rest = near.copy()
        rest[at, first] = -np.inf
        second = _pick(rest >= rest.max(1, keepdims=True) - 1e-9, keys)
        own = np.zeros_like(joins)
        own[at, first] = member
        own[at[home], second[home]] = True
        row, centre = np.nonzero(joins | own)
        to = pa.StructArray.from_arrays([pa.array(centres["slot"].to_numpy()[centre]), pa.array(home[row] & (centre == first[row])),
                                         pa.array(own[row, centre])], fields=list(JOINED.value_type))
        ends = np.searchsorted(row, np.arange(len(rows) + 1)).astype(np.int32)
        return pa.table({**{c: rows[c] for c in KEPT}, "to": pa.ListArray.from_arrays(ends, to)})
    return joined


def _pick(tied: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Per row the number of one true column, chosen by the row's key."""
    wanted = keys % tied.sum(1)
    return (np.cumsum(tied, axis=1) > wanted[:, None]).argmax(1)


def _shards(distinct: DataFrame, reach: float, least: float) -> DataFrame:
    """(shard, home, member, key, v, copies): every vector at home in one shard, and looking for links in others.

    Shards of more than SHARD_ROWS members are split around some of their own vectors, again
    and again.
    """
    waiting = distinct.select(F.xxhash64("label", F.size("v")).alias("shard"), F.lit(True).alias("home"),
                              F.lit(True).alias("member"), "key", "v", "copies")
    ready, turn = None, 0
    while True:
        waiting = stored(waiting, "shard-split")
        sizes = waiting.groupBy("shard").agg(F.count_if("member").alias("rows"), F.ceil(F.count("key") / QUERY_ROWS).cast("int").alias("blocks"))
        large = stored(sizes.where(F.col("rows") > SHARD_ROWS), "large-shards")
        small = waiting.join(large, "shard", "left_anti")
        ready = small if ready is None else ready.unionByName(small)
        if large.isEmpty():
            return ready
        # Rows and centres meet in blocks of a shard, so neither the driver nor a task holds more with more rows.
        waiting = waiting.join(large, "shard")
        mixed = F.xxhash64("key", F.lit(turn))
        slots = F.least(F.greatest(F.ceil(F.col("rows") * 4 / SHARD_ROWS), F.lit(LEAST_CENTRES)), F.lit(MOST_CENTRES))
        centres = waiting.where("member").groupBy("shard", "blocks", F.pmod(mixed, slots).alias("slot")).agg(
            F.min_by("v", mixed).alias("v")).select(F.col("shard").alias("of_shard"), F.explode(F.sequence(
                F.lit(0), F.col("blocks") - 1)).alias("of_block"), "slot", "v")
        blocks = waiting.select(*KEPT, "home", "member", F.pmod(F.xxhash64("key"), "blocks").cast("int").alias("block"))
        joined = blocks.groupBy("shard", "block").cogroup(centres.groupBy("of_shard", "of_block")).applyInArrow(
            _joined_centres(reach, least), "shard bigint, key bigint, v array<double>, copies bigint, "
                                           "to array<struct<centre: bigint, home: boolean, member: boolean>>")
        waiting = joined.select("shard", "key", "v", "copies", F.explode("to").alias("to")).select(
            F.xxhash64("shard", "to.centre").alias("shard"), "to.home", "to.member", "key", "v", "copies")
        turn += 1


def _search(shards: DataFrame, beam: int | None, least: float) -> DataFrame:
    """(key, root, links) per vector and shard: how many rows it links with there, and one linked vector.

    Without a ``beam``, all vectors of a shard are compared. The vectors that look for links in a
    shard meet its members in blocks of about QUERY_ROWS, so no task grows with their number.
    """
    def build(shard: pd.DataFrame) -> pd.DataFrame:
        graph = FlatGraph(_unit(shard.v), beam, beam // 2).build()
        keys = shard.key.to_numpy()
        return pd.DataFrame({"key": keys, "near": [keys[ids[ids >= 0]] for ids in graph.lists]})

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        own, units = shard.key.to_numpy(), _unit(shard.v)
        at_member = np.flatnonzero(shard.member)
        members = shard.iloc[at_member]
        counted = (members.copies * members.home).to_numpy()
        if beam:
            place = pd.Series(range(len(members)), members.key)
            lists = members.near.map(lambda near: place.reindex([] if near is None else near).dropna().astype(int).to_numpy())
            graph = FlatGraph(units[at_member], beam, given=list(lists))
        links, roots, pairs = np.zeros(len(own), np.int64), own.copy(), [(np.empty(0, int),) * 2]
        asking = np.flatnonzero(shard.asks)
        for at in range(0, len(asking) if len(members) else 0, 512):
            queries = units[asking[at:at + 512]]
            rows, ids = graph.within(queries, least) if beam else np.nonzero(queries @ units[at_member].T >= least)
            rows = asking[rows + at]
            other = rows != at_member[ids]
            rows, ids = rows[other], ids[other]
            np.add.at(links, rows, counted[ids])
            pairs.append((rows, at_member[ids]))
        rows, others = (np.concatenate(x) for x in zip(*pairs))
        while True:  # the smallest key that links reach within the shard
            before = roots.copy()
            np.minimum.at(roots, rows, before[others])
            np.minimum.at(roots, others, before[rows])
            if (roots == before).all():
                return pd.DataFrame({"key": own, "root": roots, "links": links})

    found = "key bigint, root bigint, links bigint"
    if not beam:
        return _query_blocks(shards).groupBy("shard", "block").applyInPandas(search, found)
    lists = shards.where("member").groupBy("shard").applyInPandas(build, "key bigint, near array<bigint>")
    # Lists are united both ways: pruning can leave a vector in no list but its own.
    edges = stored(lists.select("key", F.explode("near").alias("other")), "neighbour-lists")
    united = (edges.unionByName(edges.select(F.col("other").alias("key"), F.col("key").alias("other")))
              .groupBy("key").agg(F.collect_set("other").alias("near")))
    return (_query_blocks(shards.join(united, "key", "left")).groupBy("shard", "block")
            .applyInPandas(search, found))


def _query_blocks(shards: DataFrame) -> DataFrame:
    """``shards`` with a ``block``: a shard's members are in all of its blocks, and every vector asks in one."""
    blocks = shards.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / QUERY_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("key"), "blocks").cast("int")
    held = F.when(F.col("member"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))
    return (shards.join(blocks, "shard").withColumn("block", F.explode(held))
            .withColumn("asks", own == F.col("block")).drop("blocks"))


def _sides():
    """For each set of random planes, on which side of each a vector lies, as the bits of one number."""
    @F.arrow_udf("array<bigint>")
    def sides(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            out = np.zeros((len(vectors), PLANE_SETS), np.int64)
            lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                planes = np.random.default_rng(0).normal(size=(length, PLANE_SETS * PLANES))
                above = _unit(vectors.take(pa.array(rows)).to_numpy(zero_copy_only=False)) @ planes > 0
                out[rows] = above.reshape(-1, PLANE_SETS, PLANES) @ (1 << np.arange(PLANES))
            yield pa.array(list(out), pa.list_(pa.int64()))
    return sides


def _likely_linked(distinct: DataFrame) -> DataFrame:
    """The keys of up to AUDITED vectors that share a side of all planes of a set with another."""
    alike = distinct.select("key", "label", F.size("v").alias("length"), F.posexplode(_sides()("v"))).groupBy(
        "label", "length", "pos", "col").agg(F.min("key").alias("a"), F.max("key").alias("b")).where("a < b")
    return alike.select(F.explode(F.array("a", "b")).alias("key")).distinct().orderBy(F.xxhash64("key")).limit(AUDITED)


def _true_links(distinct: DataFrame, least: float) -> DataFrame:
    """(key, true_links) of audited vectors, each compared with all vectors of its label.

    Up to AUDITED of them most likely have links, and as many are any vectors.
    """
    any_keys = distinct.select("key").orderBy(F.xxhash64("key")).limit(AUDITED)
    audited = any_keys.union(_likely_linked(distinct)).distinct()
    sample = distinct.join(F.broadcast(audited), "key").select("key", "label", "v").toPandas()
    queries = {k: (g.key.to_numpy(), _unit(g.v)) for k, g in sample.groupby([sample.label, sample.v.map(len)])}

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for k, own in rows.groupby([rows.label, rows.v.map(len)]):
                if k in queries:
                    keys, units = queries[k]
                    linked = (units @ _unit(own.v).T >= least) & (keys[:, None] != own.key.to_numpy())
                    yield pd.DataFrame({"key": keys, "true_links": linked @ own.copies.to_numpy()})

    return stored(distinct.select("key", "label", "v", "copies").mapInPandas(compare, "key bigint, true_links bigint")
                  .groupBy("key").agg(F.sum("true_links").alias("true_links")), "true-links")


def _recall(counts: DataFrame, truth: DataFrame) -> float:
    """The share of the audited vectors' links that were found; 1 if they have none."""
    found, true = truth.join(counts, "key", "left").agg(
        F.sum(F.least(F.coalesce("links", F.lit(0)), "true_links")), F.sum("true_links")).first()
    return found / true if true else 1.0
