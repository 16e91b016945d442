"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optiledger.sources.storage import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (``a``, ``b``): ``node``, ``component``.

    Nodes that reach no smaller one are left out.

    Alternates two steps until only stars are left: every node hands its
    larger neighbours, then its smaller ones, to the smallest. The graph
    never grows and ends as one star per component, in a number of rounds
    that follows the logarithm of its size.
    """
    edges = cut_lineage(edges.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct())
    while not only_stars(edges):
        ends = edges.select(F.explode(F.array(
            F.struct(F.col("node").alias("_of"), F.col("to").alias("_min")),
            F.struct(F.col("to").alias("_of"), F.col("to").alias("_min")),
        )).alias("_end")).select("_end.*")
        least = ends.groupBy("_of").agg(F.min("_min").alias("_min"))
        large = edges.join(least, F.col("to") == F.col("_of")).select("node", F.col("_min").alias("to"))
        least = large.groupBy(F.col("node").alias("_of")).agg(F.min("to").alias("_min"))
        small = large.join(least, F.col("node") == F.col("_of"))
        edges = cut_lineage(small.select(F.explode(F.array("node", "to")).alias("node"), F.col("_min").alias("to")).where(
            "node <> to").distinct())
    return edges.select("node", F.col("to").alias("component"))


def only_stars(edges: DataFrame) -> bool:
    """Whether each node has one edge to a smaller one, which has none itself."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("node").alias("end"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("to").alias("end"), F.lit(0).alias("up"), F.lit(1).alias("down")),
    )).alias("_end")).select("_end.*")
    roles = ends.groupBy("end").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not roles.agg(F.max(F.col("up") + F.col("down") > 1)).first()[0]
