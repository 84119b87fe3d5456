"""Catalog profiles: the category side of the relation and the health of product ids and names.

These answer the questions that come up when a catalog is cleaned or grown:
how many products each category holds, which names are shared by several
product ids, and which incoming listings reuse an id that is already listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.functions.contracts import (
    CATEGORIES_LABEL,
    CATEGORY_COLUMNS,
    CATEGORY_ID,
    CATEGORY_NAME,
    LINK_COLUMNS,
    NEW_PRODUCTS_LABEL,
    PRODUCT_COLUMNS,
    PRODUCT_ID,
    PRODUCT_NAME,
    PRODUCTS_LABEL,
    check_catalog,
    check_columns,
    project,
)
from catalink.operators.joins import distinct_keys, keyed, unkeyed
from catalink.operators.listing import probe_categories

# Reference SQL (DuckDB dialect) over views named like the tables.
DUPLICATE_PRODUCT_NAMES_SQL = """
SELECT product_name, count(DISTINCT product_id) AS id_count
FROM products
WHERE product_id IS NOT NULL
GROUP BY product_name
HAVING count(DISTINCT product_id) > 1
ORDER BY id_count DESC, product_name NULLS FIRST
"""

CATEGORY_NAME_VARIANTS_SQL = """
WITH keyed AS (
  SELECT category_id, category_name,
         lower(trim(regexp_replace(category_name, '\\s+', ' ', 'g'))) AS name_key
  FROM categories
  WHERE category_name IS NOT NULL
),
shared AS (
  SELECT name_key FROM keyed GROUP BY name_key HAVING count(DISTINCT category_name) > 1
)
SELECT k.category_id, k.category_name, k.name_key
FROM keyed k JOIN shared s ON k.name_key = s.name_key
ORDER BY k.name_key, k.category_name, k.category_id NULLS FIRST
"""


def category_product_counts(products: DataFrame, categories: DataFrame, links: DataFrame) -> DataFrame:
    """Per category, the number of product rows linked to it, largest first.

    One row per distinct (category_id, category_name) of categories; the id is
    not returned. A product row counts once for a category it is linked to,
    however often the link or the category row repeats; links to unlisted
    products and NULL keys count nothing, and an unused category gets 0.

    Links are first reduced to the listed categories and to one row per (product,
    category), and products to one row per id with a row count, so the category
    that holds a tenth of all links is combined map-side before its shuffle.
    What is joined back is then no larger than the category table.
    """
    check_catalog(products, categories, links)
    probed = probe_categories(categories)
    links = project(links, LINK_COLUMNS)
    product_rows = keyed(project(products, PRODUCT_COLUMNS), PRODUCT_ID).groupBy(PRODUCT_ID).agg(
        F.count(F.lit(1)).alias("product_rows")
    )
    link_pairs = (
        keyed(keyed(links, PRODUCT_ID), CATEGORY_ID)
        .join(probed.side(distinct_keys(probed.df, CATEGORY_ID)), CATEGORY_ID, "left_semi")
        .select(PRODUCT_ID, CATEGORY_ID)
        .distinct()
    )
    per_category = (
        link_pairs.join(product_rows, PRODUCT_ID, "inner")
        .groupBy(CATEGORY_ID)
        .agg(F.sum("product_rows").alias("linked"))
    )
    present = (
        keyed(probed.df, CATEGORY_ID)
        .distinct()
        .join(probed.side(per_category), CATEGORY_ID, "left")
        .select(
            CATEGORY_ID,
            CATEGORY_NAME,
            F.coalesce(F.col("linked"), F.lit(0)).cast("bigint").alias("product_count"),
        )
    )
    absent = unkeyed(probed.df, CATEGORY_ID).select(
        CATEGORY_ID, CATEGORY_NAME, F.lit(0).cast("bigint").alias("product_count")
    ).distinct()
    return (
        present.unionByName(absent)
        .orderBy(
            F.col("product_count").desc(),
            F.col(CATEGORY_NAME).asc_nulls_first(),
            F.col(CATEGORY_ID).asc_nulls_first(),
        )
        .select(CATEGORY_NAME, "product_count")
    )


def duplicate_product_names(products: DataFrame) -> DataFrame:
    """Product names shared by more than one distinct product id, most shared first.

    NULL ids are ignored; a NULL name is one name. Distinct (name, id) pairs are
    combined map-side, so a title used by a large share of the catalog leaves
    each task as one row per id it saw.
    """
    check_columns((PRODUCTS_LABEL, products, PRODUCT_COLUMNS))
    pairs = keyed(project(products, PRODUCT_COLUMNS), PRODUCT_ID).select(PRODUCT_NAME, PRODUCT_ID).distinct()
    return (
        pairs.groupBy(PRODUCT_NAME)
        .agg(F.count(F.lit(1)).alias("id_count"))
        .where(F.col("id_count") > 1)
        .orderBy(F.col("id_count").desc(), F.col(PRODUCT_NAME).asc_nulls_first())
    )


def name_key(name):
    """A category name folded for comparison: blank runs collapsed, trimmed, lower-cased."""
    return F.lower(F.trim(F.regexp_replace(name, r"\s+", " ")))


def category_name_variants(categories: DataFrame) -> DataFrame:
    """Category rows whose name differs from another category name only in case or blanks.

    Rows are grouped by the folded name; every row of a group that holds more
    than one distinct stored name is returned with its folded key, sorted by
    key, name and id. NULL names are skipped. The category table is the small
    reference table, so this is two aggregates over it and a join.
    """
    check_columns((CATEGORIES_LABEL, categories, CATEGORY_COLUMNS))
    keyed_names = project(categories, CATEGORY_COLUMNS).where(F.col(CATEGORY_NAME).isNotNull())
    keyed_names = keyed_names.withColumn("name_key", name_key(F.col(CATEGORY_NAME)))
    shared = (
        keyed_names.groupBy("name_key")
        .agg(F.count_distinct(CATEGORY_NAME).alias("variants"))
        .where(F.col("variants") > 1)
        .select("name_key")
    )
    return (
        keyed_names.join(shared, "name_key", "left_semi")
        .orderBy("name_key", CATEGORY_NAME, F.col(CATEGORY_ID).asc_nulls_first())
        .select(CATEGORY_ID, CATEGORY_NAME, "name_key")
    )


def known_id_listings(products: DataFrame, new_products: DataFrame) -> DataFrame:
    """Incoming listings whose id is already listed, flagged ``renamed`` when no
    listed row carries the same id and name (order open).

    Every matching incoming row is returned as it comes; a NULL name equals a NULL
    name. Products are first reduced to the incoming ids, which are few, so their
    names are only compared for those; no listing fans out.
    """
    check_columns(
        (PRODUCTS_LABEL, products, PRODUCT_COLUMNS),
        (NEW_PRODUCTS_LABEL, new_products, PRODUCT_COLUMNS),
    )
    incoming = keyed(project(new_products, PRODUCT_COLUMNS), PRODUCT_ID)
    listed = (
        keyed(project(products, PRODUCT_COLUMNS), PRODUCT_ID)
        .join(distinct_keys(incoming, PRODUCT_ID), PRODUCT_ID, "left_semi")
        .groupBy(PRODUCT_ID)
        .agg(F.collect_set(PRODUCT_NAME).alias("names"), F.max(F.col(PRODUCT_NAME).isNull()).alias("unnamed"))
    )
    known = F.when(F.col(PRODUCT_NAME).isNull(), F.col("unnamed")).otherwise(F.array_contains("names", F.col(PRODUCT_NAME)))
    return incoming.join(listed, PRODUCT_ID).select(PRODUCT_ID, PRODUCT_NAME, (~known).alias("renamed"))
