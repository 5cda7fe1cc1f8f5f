"""Dealing rows into shards through a tree of regions, racks and shards.

At every level each child draws a number from the row's key, scaled by the child's weight,
and the lowest draw wins. A draw depends on the key and the child alone, so changing a
weight moves rows only into or out of the subtrees whose weights changed. Built-in
functions only; nothing is shuffled to place a row.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. A weight of 0 takes no rows."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def balanced_tree(shards: int, racks: int = 3, shards_per_rack: int = 4) -> list[Shard]:
    """Equal shards, ``racks`` racks to a region and ``shards_per_rack`` shards to a rack."""
    return [Shard(i, f"region-{i // (racks * shards_per_rack)}", f"rack-{i // shards_per_rack % racks}")
            for i in range(shards)]


def grown(tree: list[Shard]) -> list[Shard]:
    """The tree with one more shard in a region of its own, so that rows move into it alone."""
    number = max((s.number for s in tree), default=-1) + 1
    return [*tree, Shard(number, f"added-{number}", "rack-0")]


def place(key: str, tree: list[Shard]) -> F.Column:
    """The shard number of the row with key column ``key``; null keys share one shard."""
    if not any(s.weight > 0 for s in tree):
        raise ValueError("a tree needs a shard with a positive weight")
    return _descend(key, [s for s in tree if s.weight > 0], ["region", "rack", "number"], "")


def _descend(key: str, shards: list[Shard], levels: list[str], path: str) -> F.Column:
    if not levels:
        return F.lit(shards[0].number)
    children = defaultdict(list)
    for s in shards:
        children[f"{path}/{getattr(s, levels[0])}"].append(s)
    below = [_descend(key, own, levels[1:], name) for name, own in children.items()]
    if len(children) == 1:
        return below[0]
    draws = [F.struct(_draw(key, name, sum(s.weight for s in own)).alias("draw"), F.lit(i).alias("child"))
             for i, (name, own) in enumerate(children.items())]
    chosen = F.array_min(F.array(*draws))["child"]
    out = F.when(chosen == 0, below[0])  # the subtrees not chosen are never evaluated
    for i, child in enumerate(below[1:], 1):
        out = out.when(chosen == i, child)
    return out


def _draw(key: str, name: str, weight: float) -> F.Column:
    """An exponential draw with rate ``weight``: children win in proportion to their weights."""
    unit = (F.shiftrightunsigned(F.xxhash64(F.lit(name), F.col(key)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(unit) / F.lit(weight)


def number_within(rows: DataFrame, group: str, order: list[str], into: str = "slot",
                  rows_per_part: int = 100_000) -> DataFrame:
    """``rows`` numbered from 0 without gaps inside each ``group``, in parts of bounded size.

    Rows of a group are dealt into parts by a hash of the ``order`` columns; each part starts
    where the counts of the parts before it end. Identical rows travel as one row with a
    count, so no key is too frequent for one task. Returns group, order columns and ``into``.
    """
    copies = rows.groupBy(group, *order).agg(F.count(F.lit(1)).alias("copies"))
    parts = max(1, rows.select(group).count() // rows_per_part)
    copies = copies.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (copies.groupBy(group, "part").agg(F.sum("copies").alias("in_part"))
              .select(group, "part", F.coalesce(F.sum("in_part").over(before), F.lit(0)).alias("start")))
    inside = Window.partitionBy(group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (copies.withColumn("ahead", F.coalesce(F.sum("copies").over(inside), F.lit(0)))
            .join(starts, [group, "part"])
            .withColumn("nth", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
            .select(group, *order, (F.col("start") + F.col("ahead") + F.col("nth")).alias(into)))
