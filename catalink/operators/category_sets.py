"""Sets of categories that many products have in common."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.functions.contracts import CATEGORY_ID, PRODUCT_ID
from catalink.operators.joins import broadcast_if_small
from catalink.operators.related import memberships, shared_products
from catalink.sources.storage import read_written, run_folder, write_table

LEAST_PRODUCTS = 20
LEAST_SHARE = 10_000  # a set is frequent from one in this many products on


def _candidates(sets: DataFrame) -> DataFrame:
    """Sets with one category more: ``items``, and the two of ``sets`` that it is made of as ``rare`` and ``other``.

    The two differ in their last category only. What is left without the first category must be one of ``sets`` too.
    """
    start = F.slice("items", 1, F.size("items") - 1)
    a, b = sets.withColumn("start", start).alias("a"), sets.withColumn("start", start).alias("b")
    joined = a.join(b, F.expr("a.start = b.start AND element_at(a.items, -1) < element_at(b.items, -1)"))
    rare_first = F.col("a.n") <= F.col("b.n")
    longer = joined.select(
        F.concat("a.items", F.slice("b.items", -1, 1)).alias("items"),
        F.when(rare_first, F.col("a.items")).otherwise(F.col("b.items")).alias("rare"),
        F.when(rare_first, F.col("b.items")).otherwise(F.col("a.items")).alias("other"),
    )
    known = sets.select(F.col("items").alias("end"))
    return longer.join(known, F.slice("items", 2, F.size("items") - 1) == F.col("end"), "left_semi")


def _holders(candidates: DataFrame, held: DataFrame) -> DataFrame:
    """``items`` and product_id for each product in all categories of a candidate, by way of the rarer set it is made of."""
    in_rare = held.withColumnRenamed("items", "rare").join(broadcast_if_small(candidates.select("items", "rare", "other")), "rare")
    return in_rare.join(held.withColumnRenamed("items", "other"), ["other", PRODUCT_ID], "left_semi").select("items", PRODUCT_ID)


def frequent_category_sets(
    products: DataFrame, categories: DataFrame, links: DataFrame, least: int = LEAST_PRODUCTS, share: int = LEAST_SHARE
) -> DataFrame:
    """All sets of two or more categories with at least ``least`` products in all of them: category_ids (ascending), n_products.

    The products must also be at least one in ``share`` of those that are in any category. Products and categories are told
    apart by id; repeated rows count once, and rows with a NULL id or an unlisted one count for nothing.

    Pairs are counted first. Larger sets are then grown by one category at a time from frequent sets alone, since every part of a
    frequent set is frequent. The products that hold each frequent set are written to a new run folder, so each size starts from
    storage, and no task holds more than its share of them.
    """
    spark = products.sparkSession
    path = run_folder(spark, "frequent_category_sets")
    write_table(memberships(products, categories, links).select(F.col(PRODUCT_ID), F.col(CATEGORY_ID).cast("bigint")), f"{path}/members")
    members = spark.read.parquet(f"{path}/members")
    needed = max(least, -(-members.select(PRODUCT_ID).distinct().count() // share))

    def stored(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{path}/{name}")
        return read_written(spark, f"{path}/{name}", df.schema)

    pairs = stored(shared_products(members).where(F.col("shared") >= needed), "pairs")
    sizes = members.groupBy(CATEGORY_ID).agg(F.count("*").alias("size"))
    found = [pairs.select(F.array(CATEGORY_ID, "other_id").alias("items"), F.col("shared").alias("n"))]
    of = lambda column: sizes.select(F.col(CATEGORY_ID).alias(column), F.col("size").alias(f"{column}_size"))
    sized = pairs.join(of(CATEGORY_ID), CATEGORY_ID).join(of("other_id"), "other_id")
    one, two = F.array(CATEGORY_ID), F.array("other_id")
    rare_first = F.col(f"{CATEGORY_ID}_size") <= F.col("other_id_size")
    candidates = sized.select(
        F.array(CATEGORY_ID, "other_id").alias("items"),
        F.when(rare_first, one).otherwise(two).alias("rare"),
        F.when(rare_first, two).otherwise(one).alias("other"),
    )
    held = members.select(one.alias("items"), PRODUCT_ID)
    while True:
        size = len(found) + 2
        longer = stored(_candidates(found[-1]), f"candidates-{size}")
        if longer.isEmpty():
            break
        held = stored(_holders(candidates, held).join(found[-1], "items", "left_semi"), f"held-{size - 1}")
        counted = _holders(longer, held).groupBy("items").agg(F.count("*").alias("n"))
        found.append(stored(counted.where(F.col("n") >= needed), f"sets-{size}"))
        candidates = longer
    return reduce(DataFrame.unionByName, found).select(F.col("items").alias("category_ids"), F.col("n").alias("n_products"))
