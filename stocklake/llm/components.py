"""Connected components of a graph of links, computed with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklake.session import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for each node of ``links`` (columns a, b).

    The component is the smallest node that links reach.  Each round lets
    every node point to its smallest neighbour, follows the pointers to their
    ends, and contracts the links to what they point to.  So a chain shortens
    by half or more each round, and no task ever holds a whole group: a node
    with very many links only takes part in partial minima.  Links with a
    null end are left out; without links the result is empty.
    """
    work_root(links.sparkSession)
    links = links.select("a", "b").where("a <> b").distinct().checkpoint()
    labels = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parents = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        parents = parents.select("node", F.least("node", "low").alias("component")).checkpoint()
        while True:
            further = parents.select(F.col("node").alias("component"), F.col("component").alias("next")).where("component <> next")
            jumped = parents.join(further, "component", "left")
            parents = jumped.select("node", F.coalesce("next", "component").alias("component"), F.col("next").isNotNull().alias("moved")).checkpoint()
            if parents.where("moved").isEmpty():
                break
        parents = parents.select("node", "component")
        if labels is None:
            labels = parents
        else:
            onward = parents.select(F.col("node").alias("component"), F.col("component").alias("next"))
            labels = labels.join(onward, "component", "left").select("node", F.coalesce("next", "component").alias("component")).checkpoint()
        at = lambda end: parents.select(F.col("node").alias(end), F.col("component").alias(f"{end}_low"))
        links = (
            links.join(at("a"), "a").join(at("b"), "b").select(F.col("a_low").alias("a"), F.col("b_low").alias("b"))
            .where("a <> b").distinct().checkpoint()
        )
    if labels is None:
        labels = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
