"""Connected groups of a link table, found in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.common import stored


def connected(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``links`` (a, b); root is the smallest node it reaches.

    Large-star and small-star steps alternate: each hangs a node's larger or smaller neighbours on
    its smallest one, and the last is the one after which all links point at roots. The number of
    steps grows with the logarithm of the largest group's diameter. No step gathers a node's
    neighbours in one place. A link may come up several times in later steps, which changes nothing
    and saves the shuffles that would remove it.
    """
    edges = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    large = True
    while True:
        nodes = stored(_smallest(edges), "links")
        if nodes.where("loose").isEmpty():
            return nodes.select("node", "root")
        if large:
            hung = edges.join(nodes, F.col("v") == F.col("node")).select("u", F.col("root").alias("v"))
        else:
            others = edges.join(nodes, F.col("u") == F.col("node")).where("v != root").select(F.col("v").alias("u"), F.col("root").alias("v"))
            hung = others.unionByName(nodes.where("node != root").select(F.col("node").alias("u"), F.col("root").alias("v")))
        edges, large = stored(hung, "links"), not large


def _smallest(edges: DataFrame) -> DataFrame:
    """(node, root, loose) with the smallest of each node and its neighbours as root.

    A node is loose if it hangs on several others, or on one while others hang on it.
    """
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("u").alias("node"), F.col("v").alias("below"), F.lit(False).alias("holds")),
        F.struct(F.col("v").alias("node"), F.lit(None).cast("bigint").alias("below"), F.lit(True).alias("holds")))).alias("end")).select("end.*")
    seen = ends.groupBy("node").agg(F.min("below").alias("least"), F.max("below").alias("most"), F.max("holds").alias("holds"))
    return seen.select("node", F.coalesce("least", "node").alias("root"),
                       (F.col("most").isNotNull() & (F.col("holds") | (F.col("least") != F.col("most")))).alias("loose"))
