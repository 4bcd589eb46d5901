"""Connected components of a link table that may be far larger than a machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchup_features.session import freeze


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id that links reach, of every id in ``links`` (``a``, ``b``).

    Alternates between hanging each node's larger neighbours on its smallest
    neighbour and hanging its smaller ones there, until nothing changes. Both
    steps are aggregates and joins, so that no task needs all links of a node.
    """
    edges = freeze(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        edges = freeze(large.join(lowest, "a")
                       .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                       .select("e.a", "e.b").where("a <> b").distinct())
        now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component_id")) \
                .unionAll(edges.select("b", "b").distinct())
        state = now
