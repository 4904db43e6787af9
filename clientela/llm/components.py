"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.workspace import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Each round points every node at its smallest neighbour, follows the pointers to their ends and
    contracts the links, so a long chain takes few rounds.  Each round is written to shared storage.
    """
    links = saved(links.where("a <> b").select("a", "b").distinct())
    labels = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("b"))
        pointers = saved(nearest.select(F.col("a").alias("node"), F.least("a", "b").alias("to")))
        while True:
            ends = pointers.select(F.col("node").alias("to"), F.col("to").alias("end"))
            jumped = saved(
                pointers.join(ends, "to").select("node", F.col("end").alias("to"), (F.col("end") != F.col("to")).alias("moved"))
            )
            pointers = jumped.select("node", "to")
            if jumped.where("moved").isEmpty():
                break
        if labels is None:
            labels = pointers.withColumnRenamed("to", "component")
        else:
            step = pointers.select(F.col("node").alias("component"), "to")
            labels = saved(
                labels.join(step, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
            )
        a, b = (pointers.select(F.col("node").alias(c), F.col("to").alias(f"to_{c}")) for c in ("a", "b"))
        links = saved(
            links.join(a, "a").join(b, "b").where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct()
        )
    return labels if labels is not None else links.select(F.col("a").alias("node"), F.col("b").alias("component"))
