"""Connected components of a link table that stays distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node of the component of every linked node.

    ``links`` has integer columns ``a`` and ``b`` without nulls.  Every round
    hangs each node on its smallest neighbour and merges the hung nodes, so
    chains and stars shrink fast and no list of a component's nodes is built.
    Returns ``node, root``; a node without links is not listed.
    """
    links = written(links.filter("a != b").select("a", "b").distinct(), "links")
    roots = None
    while not links.isEmpty():
        both = links.select(F.explode(F.array(
            F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
            F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("e"))
        parent = written(both.select("e.*").groupBy("node")
                         .agg(F.min("other").alias("least"))
                         .select("node", F.least("node", "least").alias("up")), "parents")
        above = parent.select(F.col("node").alias("up"), F.col("up").alias("top"))
        parent = written(parent.join(above, "up").select("node", F.col("top").alias("root")),
                         "parents")
        if roots is None:
            roots = parent
        else:
            next_root = parent.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = written(roots.join(next_root, "root", "left")
                            .select("node", F.coalesce("next", "root").alias("root")), "roots")
        for end in ("a", "b"):
            links = (links.join(parent.withColumnRenamed("node", end), end)
                     .drop(end).withColumnRenamed("root", end))
        links = written(links.filter("a != b").distinct(), "links")
    return roots if roots is not None else links.select(F.col("a").alias("node"),
                                                        F.col("b").alias("root"))
