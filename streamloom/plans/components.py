"""Connected components with the alternating large-star / small-star rounds.

Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
each round is a grouped minimum plus a join, and the number of rounds grows
with the logarithm of the component size rather than with its diameter.  The
loop on the driver only decides whether to run another round; the edges
never leave the cluster.  Each round's edges are checkpointed into the
shared checkpoint folder (written once as a table and read back) so the
lineage stays short.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamloom.config import materialize, work_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v")))


def _large_star(edges: DataFrame, folder: str) -> DataFrame:
    nb = _both_ways(edges)
    # A stored table on this side lets adaptive execution split a hub's edges over several tasks.
    m = materialize(nb.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")), f"{folder}-large")
    return (nb.where(F.col("v") > F.col("u")).join(m, on="u")
            .select(F.col("v").alias("src"), F.col("m").alias("dst")).distinct())


def _small_star(edges: DataFrame, folder: str) -> DataFrame:
    oriented = materialize(edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")),
                           f"{folder}-oriented")
    m = materialize(oriented.groupBy("u").agg(F.min("v").alias("m")), f"{folder}-small")
    out = (oriented.join(m, on="u").select(F.col("v").alias("src"), F.col("m").alias("dst"))
           .unionByName(m.select(F.col("u").alias("src"), F.col("m").alias("dst"))))
    return out.where(F.col("src") != F.col("dst")).distinct()


def _finished(edges: DataFrame) -> bool:
    """Whether each component is a star around one node: no edge starts where one ends, and no two start together."""
    if not edges.groupBy("src").count().where("count > 1").isEmpty():
        return False
    return edges.select(F.col("dst").alias("src")).join(edges.select("src"), "src", "left_semi").isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node ``id`` with ``component`` = the smallest id in its component.

    ``edges`` has columns ``src``, ``dst`` (undirected, no self loops needed);
    nodes without edges form components of their own.  Rounds go on until every
    component is a star around its smallest id.
    """
    work = work_dir(edges.sparkSession, "connected_components")
    current = materialize(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct(), f"{work}/round-0")
    for i in count(1):
        folder = f"{work}/round-{i}"
        current = materialize(_small_star(_large_star(current, folder), folder), folder)
        if _finished(current):
            break
    return (nodes.join(current.select(F.col("src").alias("id"), F.col("dst").alias("m")), "id", "left")
            .select("id", F.coalesce(F.col("m"), F.col("id")).alias("component")))
