"""Connected components of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """For every id in ``links`` (columns ``a`` and ``b``), the smallest id it is linked to over any number of links.

    Returns ``id`` and ``component``. In turn, all larger neighbours of an id, then all smaller ones, are linked to
    the smallest of them instead; this ends, after about the logarithm of the longest chain, in one star for
    each component. A link with a NULL end is ignored. Minima are combined before they are shuffled, and joins on a
    much-linked id can be split, so a large component needs no large task.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = saved(larger.where("a <> b").distinct(), "links")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        after = saved(smaller.union(least).distinct(), "links")
        if after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty():
            break
        edges = after
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
