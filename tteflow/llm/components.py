"""Connected components of a link table, in a few joins per round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tteflow.session import write_stage


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest one around that node."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    others = down.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.union(least.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``links`` has two columns of one orderable type.  Returns ``node`` and
    ``root``, smallest nodes included.  Links are rewired towards ever smaller
    neighbours until nothing changes, which takes a number of rounds that grows
    with the logarithm of the component's size; each round is written to the
    checkpoint folder.  Nodes without links do not appear.
    """
    edges = write_stage(links.toDF("a", "b").where("a <> b").distinct(), "component_links")
    seen = None
    while True:
        edges = write_stage(_small_star(_large_star(edges)).where("a <> b").distinct(), "component_links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.toDF("node", "root").union(roots)
