"""Connected components of a large graph, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.sources.workspace import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """Node and smallest node reachable, for every node with a smaller one; links are (a, b).

    Each round points every node at the smallest neighbour of its neighbours, which turns each
    component into a star in about as many rounds as the logarithm of its width. Every round is
    checkpointed, so a lost executor costs one round at most. Links with a null end are passed over.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        # Larger neighbours of a node move to its smallest neighbour.
        wide = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # Then a node and its smaller neighbours do.
        least = wide.groupBy("a").agg(F.min("b").alias("low"))
        deep = wide.join(least, "a")
        edges = (deep.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                               F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                 .select("e.*").where("a <> b").distinct().checkpoint())
        parents = edges.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
        if (parents.where("n > 1").isEmpty()
                and edges.join(edges.select(F.col("a").alias("b")), "b", "left_semi").isEmpty()):
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
