"""Connected components of a link table by repeated random contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.lineage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(node, root)`` for every end of ``links(a, b)``; linked nodes share a root.

    Each pass lets every node point at the neighbour, itself included, with the smallest
    hash, and replaces the links by links between those targets. The hash changes with the
    pass, so chains and stars alike shrink by a constant factor and the number of passes
    grows with the logarithm of the longest chain. Neighbours are reduced by a partial
    aggregate, so a node with very many links is never gathered in one task.

    The targets are then followed from the last pass back to the first, one stored join for
    each, so no query joins more than two tables however many passes it took.

    The root is some node of the component, not a particular one. Self links are allowed.
    An empty table gives no rows.
    """
    current = stored(links.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL").distinct(), "links")
    hops: list[DataFrame] = []
    while not current.where("a <> b").isEmpty():
        turn = F.lit(len(hops))
        near = current.select("a", "b").union(current.select("b", "a")).union(current.select("a", "a"))
        near = near.union(current.select("b", "b")).toDF("a", "b")
        hop = stored(near.groupBy("a").agg(F.min_by("b", F.struct(F.xxhash64("b", turn), "b")).alias("to")), "targets")
        hops.append(hop)
        from_a, from_b = hop.toDF("a", "to_a"), hop.toDF("b", "to_b")
        current = stored(
            current.join(from_a, "a").join(from_b, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
            .where("a <> b").distinct(),
            "links",
        )
    if not hops:
        return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    labels = hops.pop().toDF("node", "root")
    while hops:
        hop = hops.pop().toDF("first", "to")
        labels = stored(
            hop.join(labels, hop["to"] == labels["node"], "left").select(
                F.col("first").alias("node"), F.coalesce("root", "to").alias("root")
            ),
            "roots",
        )
    return labels
