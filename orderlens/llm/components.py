"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.stored import stored


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(id, component_id) for every id that occurs in a link; component_id is the smallest id.

    Alternates two star contractions until only stars are left: every node's larger
    neighbours are hung below its smallest neighbour, then its smaller ones are. The
    number of passes grows with the logarithm of the graph, and no pass holds the
    neighbours of a node together: minima are combined before the shuffle. Links with a
    null end and links from a node to itself are ignored.
    """
    ends = F.col(left), F.col(right)
    links = stored(
        links.select(F.greatest(*ends).alias("high"), F.least(*ends).alias("low"))
        .where(ends[0].isNotNull() & ends[1].isNotNull() & (ends[0] != ends[1]))
        .distinct(), "links")
    while not _only_stars(links):
        links = stored(_hang_smaller(_hang_larger(links)), "links")
    roots = links.select(F.col("low").alias("id"), F.col("low").alias("component_id")).distinct()
    return links.select(F.col("high").alias("id"), F.col("low").alias("component_id")).unionByName(roots)


def _only_stars(links: DataFrame) -> bool:
    """Whether every node either has one smaller neighbour and no larger one, or only larger ones."""
    ends = links.select(F.inline(F.array(
        F.struct(F.col("high").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")),
        F.struct(F.col("low").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger")))))
    nodes = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return nodes.where("smaller + larger > 1 and smaller > 0").count() == 0


def _hang_larger(stars: DataFrame) -> DataFrame:
    both = stars.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        stars.select(F.col("low").alias("node"), F.col("high").alias("other")))
    lowest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("lowest"))
    return (both.where("other > node").join(lowest, "node")
            .select(F.col("other").alias("high"), F.col("lowest").alias("low")).distinct())


def _hang_smaller(stars: DataFrame) -> DataFrame:
    lowest = stars.groupBy("high").agg(F.min("low").alias("lowest"))
    moved = stars.join(lowest, "high").where("low != lowest").select(
        F.col("low").alias("high"), F.col("lowest").alias("low"))
    return moved.unionByName(lowest.withColumnRenamed("lowest", "low")).distinct()
