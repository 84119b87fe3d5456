"""Replacing stored products by newly sent ones, and keeping the written listing up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.functions.contracts import (
    CATEGORY_COLUMNS,
    CATEGORY_ID,
    CATEGORY_NAME,
    LINK_COLUMNS,
    NEW_PRODUCTS_LABEL,
    PRODUCT_COLUMNS,
    PRODUCT_ID,
    PRODUCT_NAME,
    check_catalog,
    check_columns,
    project,
)
from catalink.operators.joins import ProbedTable, broadcast_if_small, distinct_keys, keyed, unkeyed
from catalink.sources.storage import read_written, write_table

PAIR = (PRODUCT_NAME, CATEGORY_NAME)
CHANGES_SCHEMA = "product_name STRING, category_name STRING, change BIGINT"

LISTING_CHANGES_SQL = """
WITH replaced AS (SELECT product_id FROM new_products WHERE product_id IS NOT NULL),
signed AS (
    SELECT *, -1 AS sign FROM products WHERE product_id IN (FROM replaced)
    UNION ALL
    SELECT *, 1 FROM new_products
)
SELECT product_name, category_name, CAST(sum(sign) AS BIGINT) AS change
FROM signed LEFT JOIN product_categories USING (product_id) LEFT JOIN categories USING (category_id)
GROUP BY ALL
HAVING sum(sign) <> 0
"""


def _category_names(categories: DataFrame, links: DataFrame) -> DataFrame:
    """product_id, category_name and ``times``: how often the listing shows the name for one row of the product."""
    listed = ProbedTable.probe(project(categories, CATEGORY_COLUMNS))
    names = keyed(listed.df, CATEGORY_ID).groupBy(*CATEGORY_COLUMNS).agg(F.count("*").alias("names"))
    counted = keyed(project(links, LINK_COLUMNS), PRODUCT_ID).groupBy(*LINK_COLUMNS).agg(F.count("*").alias("links"))
    named = counted.join(listed.side(names), CATEGORY_ID, "left")
    times = F.sum(F.col("links") * F.coalesce("names", F.lit(1)))
    return named.groupBy(PRODUCT_ID, CATEGORY_NAME).agg(times.alias("times"))


def _signed_listing(products: DataFrame, names: DataFrame) -> DataFrame:
    """The listing of ``products``, each row of which counts ``sign`` times, as one row for each pair of names that is left."""
    products = products.groupBy(*PRODUCT_COLUMNS).agg(F.sum("sign").alias("sign")).where("sign <> 0")
    without_id = unkeyed(products, PRODUCT_ID).select(PRODUCT_NAME, F.lit(None).cast("string").alias(CATEGORY_NAME), "sign")
    shown = keyed(products, PRODUCT_ID).join(names, PRODUCT_ID, "left")
    shown = shown.select(*PAIR, (F.col("sign") * F.coalesce("times", F.lit(1))).alias("sign")).unionByName(without_id)
    return shown.groupBy(*PAIR).agg(F.sum("sign").alias("change")).where("change <> 0")


def current_listing(spark: SparkSession, path: str) -> DataFrame:
    """The listing written under ``path`` as it is now: product_name, category_name and ``times``, how often it has the pair."""
    parts = read_written(spark, f"{path}/*", CHANGES_SCHEMA)
    return parts.groupBy(*PAIR).agg(F.sum("change").alias("times")).where("times <> 0")


def replace_products(products: DataFrame, new_products: DataFrame, categories: DataFrame, links: DataFrame, path: str) -> DataFrame:
    """Replace the products that ``new_products`` holds by id, and return what this changes in the listing.

    Columns: product_name, category_name and ``change``, the times that the new listing has the pair less those of the old one,
    never 0. All rows of ``new_products`` are taken, repeats included. Stored rows stay if their id is NULL or was not sent.

    Under ``path``, ``products`` is the new product table. ``listing`` holds the old listing in its part ``0-stored`` and the changes
    in ``1-replaced``; :func:`current_listing` adds them up. Removed pairs are negative changes, so nothing written is rewritten, and
    only products with a sent id are listed again.
    """
    check_catalog(products, categories, links)
    check_columns((NEW_PRODUCTS_LABEL, new_products, PRODUCT_COLUMNS))
    spark = products.sparkSession
    products, new_products = project(products, PRODUCT_COLUMNS), project(new_products, PRODUCT_COLUMNS)
    names = _category_names(categories, links)
    write_table(_signed_listing(products.withColumn("sign", F.lit(1)), names), f"{path}/listing/0-stored")

    sent = broadcast_if_small(distinct_keys(new_products, PRODUCT_ID))
    replaced = keyed(products, PRODUCT_ID).join(sent, PRODUCT_ID, "left_semi")
    signed = replaced.withColumn("sign", F.lit(-1)).unionByName(new_products.withColumn("sign", F.lit(1)))
    touched = _category_names(categories, links.join(sent, PRODUCT_ID, "left_semi"))
    write_table(_signed_listing(signed, touched), f"{path}/listing/1-replaced")

    kept = keyed(products, PRODUCT_ID).join(sent, PRODUCT_ID, "left_anti").unionByName(unkeyed(products, PRODUCT_ID))
    write_table(kept.unionByName(new_products), f"{path}/products")
    return read_written(spark, f"{path}/listing/1-replaced", CHANGES_SCHEMA)
