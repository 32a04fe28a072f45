"""Connected groups of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import saved


def connected(links: DataFrame) -> DataFrame:
    """Name every linked node's group by its smallest node: ``node``, ``group``.

    ``links`` has columns ``a`` and ``b``. Rounds of linking each node's larger neighbours,
    then its smaller ones, to its smallest neighbour turn every group into a star; the loop
    ends when a round changes nothing. A node with very many links is never gathered: its
    smallest neighbour is a partial aggregate, and the join that follows can be split.
    """
    pair = lambda a, b: links_of(F.greatest(a, b), F.least(a, b))
    links_of = lambda u, v: [u.alias("u"), v.alias("v")]
    edges = saved(links.where("a != b").select(*pair(F.col("a"), F.col("b"))).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where("v > u").join(low, "u").where("v != m")
                 .select(*links_of(F.col("v"), F.col("m"))).distinct())
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(low, "u")
                 .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                           F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
                         .alias("e")).select("e.*").where("u != v").distinct())
        edges = saved(small, "links")
        now = edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("group"))
        state = now
