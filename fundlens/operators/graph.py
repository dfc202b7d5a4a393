"""Connected components of an undirected graph held as an edge DataFrame.

Alternates two steps until the edges stop changing: every vertex first hangs
its larger neighbours, then its smaller ones, under the smallest neighbour.
That ends in one star per component after a number of rounds that grows with
the logarithm of its size, whatever its shape.  The minimum per vertex is
combined before the shuffle, and joins with a vertex of very many edges are
split by Spark's skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.session import RoundTables


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Edges from each vertex's larger neighbours to its smallest neighbour or itself."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("least"))
    return both.where("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Edges from each vertex and its smaller neighbours to the smallest of them; every edge points down."""
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    others = edges.join(least, "src").where("dst <> least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return others.unionByName(least.select("src", F.col("least").alias("dst")))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex id of its component.

    ``vertices`` has a column ``id``; ``edges`` has ``src`` and ``dst``
    (either direction).  Returns ``id, component``.  Only a checksum of each
    round's edges reaches the driver.
    """
    rounds = RoundTables(vertices.sparkSession, "components")
    down = edges.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    current, seen = rounds.replace(down.distinct()), None
    while (now := _checksum(current)) != seen:
        seen = now
        if not now[0]:
            break
        current = rounds.replace(_hang_smaller(_hang_larger(current)).distinct())
    roots = current.select(F.col("src").alias("id"), F.col("dst").alias("component"))
    return vertices.select("id").distinct().join(roots, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def _checksum(edges: DataFrame) -> tuple:
    """Row count and an order-free hash of the edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())
