"""A Merkle manifest of a dataset: one digest that vouches for every row.

Rows are the leaves of one tree per group, and the roots of the groups are the leaves of
one more tree. Of a tree only every fourth level is stored. Whatever lies between is
computed again, one aligned subtree of up to 4,096 stored nodes at a time, to give the proof
of each leaf, and is not kept. Digests are SHA-256 in hex, of their inputs' texts put together.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.stored import stored
from orderlens.sources.store import create_table, read_stored, table_exists

CHILDREN = 8
LEVELS_APART = 4
SUBTREE = CHILDREN ** LEVELS_APART

# Siblings before and after a node, level by level up to the root.
PROOF = "array<struct<before: string, after: string>>"


def row_digest(columns: Sequence[str]) -> Column:
    """The digest of a row: each value as its UTF-8 length, a colon and the value, or ``-`` if null."""
    values = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


@dataclass(frozen=True)
class Manifest:
    """``rows`` and ``groups`` are the stored levels of both kinds of trees, leaves first."""

    rows: list[DataFrame]
    groups: list[DataFrame]
    columns: tuple[str, ...]
    group: str
    key: str


def write_manifest(rows: DataFrame, path: str, columns: Sequence[str], group: str = "lang", key: str = "doc_id") -> Manifest:
    """Stores the manifest of ``rows`` below the new folder ``path``.

    Digests cover ``columns``. Leaves are ordered by ``key``, rows that repeat a key by digest;
    groups by the bytes of their name. Nulls come first and are values like others. An
    empty table has an empty manifest.
    """
    digests = stored(rows.select(_tree(group).alias("tree"), F.col(key).alias("key"), row_digest(columns).alias("digest")), "row-digests")
    levels = _store_levels(_numbered(digests, ["key", "digest"]), f"{path}/rows")
    roots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest")
    return Manifest(levels, _store_levels(_numbered(stored(roots, "group-roots"), ["key"]), f"{path}/groups"), tuple(columns), group, key)


def read_manifest(spark: SparkSession, path: str, columns: Sequence[str], group: str = "lang", key: str = "doc_id") -> Manifest:
    """The manifest that ``write_manifest`` stored at ``path`` with the same columns."""
    return Manifest(_stored_levels(spark, f"{path}/rows"), _stored_levels(spark, f"{path}/groups"), tuple(columns), group, key)


def verify(manifest: Manifest, rows: DataFrame) -> DataFrame:
    """One row per leaf of the manifest: whether ``rows`` still holds the row it stands for.

    Returns the group and key, leaf, subroot (of its group), root, proof (``PROOF``), and
    folded_root, which the proof gives for the row's digest as it is now; it is null if the row
    is missing. ``verified`` tells whether it equals root. Rows that repeat a key are compared
    in the order of their digests. Rows that the manifest does not know are left out.
    """
    now = _with_copy(rows.select(_tree(manifest.group).alias("tree"), F.col(manifest.key).alias("key"),
                                 row_digest(manifest.columns).alias("digest")))
    leaves, now = _with_copy(manifest.rows[0]), now.withColumnsRenamed({"tree": "tree_now", "key": "key_now", "digest": "found", "copy": "copy_now"})
    same = (F.col("tree") == F.col("tree_now")) & F.col("key").eqNullSafe(F.col("key_now")) & (F.col("copy") == F.col("copy_now"))
    compared = leaves.join(now, same, "left").select(*manifest.rows[0].columns, "found")
    # The proof of a group's root goes on in the tree of groups.
    above = _prove(manifest.groups, None, manifest.groups[0]).select(F.col("key").alias("tree"), F.lit(0).cast("long").alias("pos"), "proof")
    proven = _prove(manifest.rows, above, compared)
    subroots = manifest.rows[-1].select("tree", F.col("digest").alias("subroot"))
    top = manifest.groups[-1].first()
    root = F.lit(top["digest"] if top else None).cast("string")
    folded = F.aggregate("proof", F.col("found"), lambda node, p: F.sha2(F.concat(p["before"], node, p["after"]), 256))
    return proven.join(subroots, "tree").select(
        F.expr("if(tree = '-', null, substr(tree, 2))").alias(manifest.group), F.col("key").alias(manifest.key),
        F.col("digest").alias("leaf"), "subroot", root.alias("root"), "proof", folded.alias("folded_root"),
        F.coalesce(folded == root, F.lit(False)).alias("verified"))


def _tree(group: str) -> Column:
    """The name of a group's tree: never null, in the order of groups with null first."""
    return F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))


def _with_copy(leaves: DataFrame) -> DataFrame:
    return leaves.withColumn("copy", F.row_number().over(Window.partitionBy("tree", "key").orderBy("digest")))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``pos``, the place in their tree (from 0), and ``size``, the rows of that tree.

    Rows are sorted across tasks by range; a tree may span any number of tasks, as may equal rows.
    """
    by = ["tree", *order, "tie"]
    placed = stored(rows.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*by).sortWithinPartitions(*by)
                    .drop("tie").withColumn("at", F.monotonically_increasing_id()), "placed")
    part = F.shiftright("at", 33).alias("part")
    ahead = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("tree", part).agg(F.min("at").alias("first"), F.count("at").alias("n")).select(
        "tree", "part", (F.coalesce(F.sum("n").over(ahead), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    return placed.withColumn("part", part).join(starts, ["tree", "part"]).select(
        *rows.columns, (F.col("at") + F.col("shift")).alias("pos"), "size")


def _store_levels(leaves: DataFrame, path: str) -> list[DataFrame]:
    """Stores the leaves and every fourth level above them, until each tree has a single node."""
    spark, level = leaves.sparkSession, leaves
    levels = []
    while True:
        create_table(level, f"{path}-{len(levels)}")
        levels.append(read_stored(spark, f"{path}-{len(levels)}", level.schema))
        if (levels[-1].agg(F.max("size")).first()[0] or 1) == 1:
            return levels
        level = levels[-1].select("tree", "pos", "size", "digest").groupBy("tree", (F.col("pos") / SUBTREE).cast("long").alias("block")) \
            .applyInArrow(_top, "tree string, pos long, size long, digest string")


def _stored_levels(spark: SparkSession, path: str) -> list[DataFrame]:
    levels = []
    while table_exists(spark, f"{path}-{len(levels)}"):
        levels.append(read_stored(spark, f"{path}-{len(levels)}"))
    return levels


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _subtree(nodes: pa.Table) -> tuple[pa.Table, list[list[str]]]:
    """The stored nodes of one aligned subtree in order, and their digests with all levels up to its top."""
    nodes = nodes.sort_by("pos")
    levels = [nodes["digest"].to_pylist()]
    whole = nodes["size"][0].as_py() <= SUBTREE  # the tree ends within this subtree
    while len(levels[-1]) > 1 if whole else len(levels) <= LEVELS_APART:
        levels.append([_digest("".join(levels[-1][i:i + CHILDREN])) for i in range(0, len(levels[-1]), CHILDREN)])
    return nodes, levels


def _top(key: tuple, nodes: pa.Table) -> pa.Table:
    _, levels = _subtree(nodes)
    size = -(-nodes["size"][0].as_py() // SUBTREE)
    return pa.table({"tree": [key[0].as_py()], "pos": [key[1].as_py()], "size": [size], "digest": levels[-1]})


def _prove(levels: list[DataFrame], above: DataFrame | None, leaves: DataFrame) -> DataFrame:
    """``leaves``, rows of the first level with any further columns, with the ``proof`` of each.

    ``above`` holds the proofs (tree, pos, proof) of the trees' roots in what lies above them.
    """
    if above is None:
        above = levels[-1].select("tree", "pos", F.expr(f"cast(array() as {PROOF})").alias("proof"))
    for level in [*levels[-2:0:-1], leaves] if len(levels) > 1 else []:
        above = _prove_level(level, above)
    return above if len(levels) > 1 else leaves.join(above, ["tree", "pos"])


def _prove_level(level: DataFrame, above: DataFrame) -> DataFrame:
    def proven(nodes: pa.Table, top: pa.Table) -> pa.Table:
        nodes, below = _subtree(nodes)
        upper = top["proof"][0].as_py()
        proofs = []
        for i in range(len(nodes)):
            own = []
            for digests in below[:-1]:
                first = i - i % CHILDREN
                own.append(("".join(digests[first:i]), "".join(digests[i + 1:first + CHILDREN])))
                i //= CHILDREN
            proofs.append([*({"before": b, "after": a} for b, a in own), *upper])
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        return nodes.append_column("proof", pa.array(proofs, kind))

    fields = ", ".join(f"`{name}` {kind}" for name, kind in level.dtypes)
    block = (F.col("pos") / SUBTREE).cast("long")
    return level.groupBy("tree", block.alias("block")).cogroup(above.groupBy("tree", F.col("pos").alias("block"))).applyInArrow(
        proven, f"{fields}, proof {PROOF}")
