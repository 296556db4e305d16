"""Connected components of a link table, by alternating star rewrites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.tables import keep


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for
    every node of ``links`` (``a``, ``b``) that is not itself the smallest.

    Each pass links the larger neighbours of a node to its smallest neighbour,
    then the smaller ones, until every component is a star.  Only two numbers
    per pass reach the driver.
    """
    edges = keep(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct(),
        "links",
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = state
        both = edges.select(
            F.explode(
                F.array(
                    F.struct(F.col("high").alias("u"), F.col("low").alias("v")),
                    F.struct(F.col("low").alias("u"), F.col("high").alias("v")),
                )
            ).alias("e")
        ).select("e.*")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (
            both.where("v > u").join(least, "u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()
        )
        least = large.groupBy("high").agg(F.min("low").alias("m"))
        small = large.join(least, "high").select(
            F.explode(
                F.array(
                    F.struct("high", F.col("m").alias("low")),
                    F.struct(F.col("low").alias("high"), F.col("m").alias("low")),
                )
            ).alias("e")
        )
        edges = keep(small.select("e.*").where("high <> low").distinct(), "links")
