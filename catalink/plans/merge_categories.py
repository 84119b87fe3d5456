"""Merging categories that carry the same name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.functions.contracts import (
    CATEGORIES_LABEL,
    CATEGORY_COLUMNS,
    CATEGORY_ID,
    CATEGORY_NAME,
    LINK_COLUMNS,
    LINKS_LABEL,
    PRODUCT_ID,
    check_columns,
    project,
)
from catalink.functions.titles import plain_title
from catalink.operators.joins import broadcast_if_small, keyed, unkeyed
from catalink.sources.storage import read_written, write_table


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy("id").agg(F.min("to").alias("least"))


def _closer(edges: DataFrame) -> DataFrame:
    """The same groups, with every id linked to a smaller one nearer to the smallest of its group."""
    on = _least(edges).select(F.col("id").alias("to"), "least")
    jumped = edges.join(on, "to", "left").select("id", F.coalesce("least", "to").alias("to")).distinct()
    both = jumped.join(_least(jumped), "id")
    turned = both.select(F.inline(F.array(F.struct("id", F.col("least").alias("to")), F.struct(F.col("to").alias("id"), F.col("least").alias("to")))))
    return turned.where("id > to").distinct()


def merged_ids(categories: DataFrame, path: str) -> DataFrame:
    """``category_id`` and ``merged_into``, the smallest id of its group, for every id that is merged into another.

    Ids are in one group if they share a name, as :func:`catalink.functions.titles.plain_title` compares names, over any number
    of steps. Ids that share a name are first linked to the smallest of them. Each further pass, written under ``path``, links
    every id to a smaller one until all point at the smallest; the number of passes grows with the logarithm of the longest chain.
    """
    spark = categories.sparkSession
    title = F.nullif(plain_title(F.col(CATEGORY_NAME)), F.lit(""))
    titles = keyed(project(categories, CATEGORY_COLUMNS), CATEGORY_ID).select(F.col(CATEGORY_ID).alias("id"), title.alias("title"))
    titles = titles.where("title IS NOT NULL").distinct()
    edges = titles.join(titles.groupBy("title").agg(F.min("id").alias("to")), "title").where("id > to").select("id", "to").distinct()
    step = 0
    while True:
        write_table(edges, f"{path}/pass-{step}")
        edges = read_written(spark, f"{path}/pass-{step}", edges.schema)
        chained = edges.join(edges.select(F.col("to").alias("id")), "id", "left_semi")
        forked = edges.groupBy("id").count().where("count > 1")
        if chained.isEmpty() and forked.isEmpty():
            return edges.select(F.col("id").alias(CATEGORY_ID), F.col("to").alias("merged_into"))
        edges, step = _closer(edges), step + 1


def merge_duplicate_categories(categories: DataFrame, links: DataFrame, path: str) -> DataFrame:
    """Merge categories of the same name into the one with the smallest id, and return the links to the surviving ones.

    Three tables are written under ``path``: ``merged`` says which id went into which, ``categories`` has one row for each surviving
    id (with the smallest of its names as stored), and ``product_categories`` each distinct link once. Categories without an id are
    left out. Links to unlisted ids stay as they are, and so do NULLs.
    """
    check_columns((CATEGORIES_LABEL, categories, CATEGORY_COLUMNS), (LINKS_LABEL, links, LINK_COLUMNS))
    spark = categories.sparkSession
    write_table(merged_ids(categories, f"{path}/passes"), f"{path}/merged")
    merged = broadcast_if_small(spark.read.parquet(f"{path}/merged"))

    surviving = keyed(project(categories, CATEGORY_COLUMNS), CATEGORY_ID).join(merged, CATEGORY_ID, "left_anti")
    write_table(surviving.groupBy(CATEGORY_ID).agg(F.min(CATEGORY_NAME).alias(CATEGORY_NAME)), f"{path}/categories")

    links = project(links, LINK_COLUMNS)
    moved = keyed(links, CATEGORY_ID).join(merged, CATEGORY_ID, "left")
    moved = moved.select(PRODUCT_ID, F.coalesce("merged_into", CATEGORY_ID).alias(CATEGORY_ID))
    write_table(moved.unionByName(unkeyed(links, CATEGORY_ID)).distinct(), f"{path}/product_categories")
    return read_written(spark, f"{path}/product_categories", links.schema)
