"""A published catalog that grows with arriving listings.

Listings arrive in an append log, each exactly once. Publishing merges the log into the product table, one row per id, and writes it as a
new version together with the catalog made from it and the rows that were turned away. Only when all three are complete is the version
entered in a list; a run that was stopped before leaves nothing that is ever read. The next one starts from the last version entered.

A product keeps its greatest name, so merging a listing twice, or in another order, changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.functions.contracts import (
    CATEGORY_ID,
    LINK_COLUMNS,
    PRODUCT_COLUMNS,
    PRODUCT_ID,
    PRODUCT_NAME,
    check_catalog,
    project,
)
from catalink.operators.joins import distinct_keys, keyed
from catalink.sources.storage import read_written, write_table
from catalink.streaming.append import appended_listings

VERSIONS_SCHEMA = "version BIGINT, path STRING"
MERGED_SCHEMA = "product_id BIGINT, stored_name STRING, new_name STRING"
CATALOG_SCHEMA = "product_id BIGINT, product_name STRING, category_ids ARRAY<BIGINT>"
REJECTED_SCHEMA = "source STRING, product_id BIGINT, category_id BIGINT, name STRING, reason STRING"


def last_version(spark: SparkSession, out: str) -> tuple[int, str] | None:
    """Number and folder of the last complete version under ``out``, if there is one."""
    try:
        row = read_written(spark, f"{out}/versions", VERSIONS_SCHEMA).orderBy(F.desc("version"), "path").first()
    except AnalysisException:  # nothing was published yet
        return None
    return row and (row["version"], row["path"])


def merged_products(merged: DataFrame | None, products: DataFrame, arrived: DataFrame) -> DataFrame:
    """One row per product id: its greatest stored name and its greatest new one. ``merged``: the same of the version before, which holds
    the stored products already."""
    none = F.lit(None).cast("string")
    rows = merged or keyed(products, PRODUCT_ID).select(PRODUCT_ID, F.col(PRODUCT_NAME).alias("stored_name"), none.alias("new_name"))
    rows = rows.unionByName(keyed(arrived, PRODUCT_ID).select(PRODUCT_ID, none.alias("stored_name"), F.col(PRODUCT_NAME).alias("new_name")))
    return rows.groupBy(PRODUCT_ID).agg(F.max("stored_name").alias("stored_name"), F.max("new_name").alias("new_name"))


def judged_links(merged: DataFrame, categories: DataFrame, links: DataFrame) -> DataFrame:
    """Every distinct link with its number of ``rows`` and the ``reason`` to reject it, NULL if it is valid."""
    counted = links.groupBy(*LINK_COLUMNS).agg(F.count("*").alias("rows"))
    reason = F.when(F.col(PRODUCT_ID).isNull(), "no product id").when(F.col(CATEGORY_ID).isNull(), "no category id")
    whole = counted.where(F.col(PRODUCT_ID).isNotNull() & F.col(CATEGORY_ID).isNotNull())
    known_products = merged.select(PRODUCT_ID, F.lit(True).alias("product"))
    known_categories = distinct_keys(categories, CATEGORY_ID).withColumn("category", F.lit(True))
    checked = whole.join(known_categories, CATEGORY_ID, "left").join(known_products, PRODUCT_ID, "left")
    unlisted = F.when(F.col("product").isNull(), "unlisted product").when(F.col("category").isNull(), "unlisted category")
    broken = counted.where(F.col(PRODUCT_ID).isNull() | F.col(CATEGORY_ID).isNull())
    return checked.select(*LINK_COLUMNS, "rows", unlisted.alias("reason")).unionByName(broken.select(*LINK_COLUMNS, "rows", reason.alias("reason")))


def publish_catalog(products: DataFrame, categories: DataFrame, links: DataFrame, log_path: str, out: str) -> DataFrame:
    """Merge the listings in the append log at ``log_path`` into the product table under ``out``, publish the catalog and return it.

    Each version has three tables. ``products`` is the merged product table. ``catalog`` has one row per product id: its greatest new name or
    else its greatest stored one, and the ids of its listed categories, ascending. ``rejected`` has every row without an id and every link to an
    unlisted product or category, with its ``source`` and ``reason``; a link whose product arrives later is valid from then on.
    """
    check_catalog(products, categories, links)
    spark = products.sparkSession
    arrived = appended_listings(spark, log_path)
    before = last_version(spark, out)
    version, folder = (before[0] + 1 if before else 0), f"{out}/{uuid.uuid4().hex}"
    merged = read_written(spark, f"{before[1]}/products", MERGED_SCHEMA) if before else None
    write_table(merged_products(merged, products, arrived), f"{folder}/products")
    merged = read_written(spark, f"{folder}/products", MERGED_SCHEMA)

    write_table(judged_links(merged, categories, project(links, LINK_COLUMNS)), f"{folder}/links")
    judged = read_written(spark, f"{folder}/links", "product_id BIGINT, category_id BIGINT, rows BIGINT, reason STRING")
    lists = judged.where("reason IS NULL").groupBy(PRODUCT_ID).agg(F.sort_array(F.collect_list(CATEGORY_ID)).alias("category_ids"))
    ids = F.coalesce("category_ids", F.array().cast("array<bigint>")).alias("category_ids")
    write_table(merged.join(lists, PRODUCT_ID, "left").select(PRODUCT_ID, F.coalesce("new_name", "stored_name").alias(PRODUCT_NAME), ids), f"{folder}/catalog")

    none = F.lit(None).cast("bigint")
    rejected = judged.where("reason IS NOT NULL").withColumn("_row", F.explode(F.sequence(F.lit(1), "rows")))
    rejected = rejected.select(F.lit("product_categories").alias("source"), *LINK_COLUMNS, F.lit(None).cast("string").alias("name"), "reason")
    for source, rows, (id, name) in (
        ("products", project(products, PRODUCT_COLUMNS), PRODUCT_COLUMNS),
        ("new_products", arrived, PRODUCT_COLUMNS),
        ("categories", categories, (CATEGORY_ID, "category_name")),
    ):
        without = rows.where(F.col(id).isNull()).select(F.lit(source), none, none, F.col(name), F.lit(f"no {id.replace('_', ' ')}"))
        rejected = rejected.union(without)
    write_table(rejected, f"{folder}/rejected")
    spark.createDataFrame([(version, folder)], VERSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{out}/versions")
    return read_written(spark, f"{folder}/catalog", CATALOG_SCHEMA)
