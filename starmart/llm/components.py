"""Connected components of a large graph by alternating large-star and small-star steps.

Each step replaces a node's links by links to its smallest neighbour.  Smallest neighbours come
from an aggregate, so a node with very many links is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.texts import staged


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for each node with a link.

    ``edges`` has long columns ``a`` and ``b``; repeated links, either direction and self-links
    are fine.  A node with no link to another one is left out.
    """
    edges = staged(edges.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    before, state = None, _state(edges)
    while state != before:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                            F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = staged(small.where("a != b").union(least).distinct(), "links")
        before, state = state, _state(edges)
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
