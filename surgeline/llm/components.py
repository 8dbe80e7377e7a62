"""Connected components of a graph given as links, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgeline.plans.io import write_and_read


def _contract(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them.

    With ``smaller_only`` a node moves its smaller neighbours and itself,
    else its larger neighbours.  Both keep every component connected.
    """
    if smaller_only:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        joined = links.join(least, "a")
        return (joined.filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                .unionByName(least.select("a", F.col("least").alias("b"))))
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of every node in ``links`` (a, b); the root is the component's smallest node.

    Each pass writes the shrunken links to the shared folder.  The number of
    passes grows with the logarithm of a component's width.  Links of a node
    with itself and repeated links do no harm.
    """
    spark = links.sparkSession
    ordered = (links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
               .distinct())
    links, before = write_and_read(spark, ordered, "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        links = write_and_read(spark, _contract(_contract(links, False), True).distinct(), "links")
