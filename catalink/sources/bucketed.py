"""Storing a catalog bucketed by product id.

Almost every catalog query joins or groups products and links on
``product_id``. Stored as tables bucketed (and sorted) by that key with the
same bucket count, both sides arrive already partitioned alike, and Spark
plans those joins and aggregates without a shuffle. A catalog that is queried
again and again is worth storing this way once.

Tables are created in a database the caller names (its location decides where
the files live, which on a cluster must be shared storage). Existing tables are
never replaced: saving into a name that is taken fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalink.functions.contracts import PRODUCT_ID
from catalink.sources.catalog import CATEGORIES_TABLE, LINKS_TABLE, PRODUCTS_TABLE, Catalog


def _save(df: DataFrame, name: str, buckets: int | None) -> None:
    writer = df.write.mode("errorifexists").format("parquet")
    if buckets is not None:
        writer = writer.bucketBy(buckets, PRODUCT_ID).sortBy(PRODUCT_ID)
    writer.saveAsTable(name)


def store_bucketed(catalog: Catalog, database: str, buckets: int) -> Catalog:
    """Save the catalog as tables of ``database``; products and links bucketed by product id.

    Categories, the small reference table, are saved as a plain table. Returns
    the catalog read back from the saved tables.
    """
    _save(catalog.products, f"{database}.{PRODUCTS_TABLE}", buckets)
    _save(catalog.links, f"{database}.{LINKS_TABLE}", buckets)
    _save(catalog.categories, f"{database}.{CATEGORIES_TABLE}", None)
    return load_bucketed(catalog.products.sparkSession, database)


def load_bucketed(spark: SparkSession, database: str) -> Catalog:
    """The catalog stored in ``database`` by :func:`store_bucketed`."""
    return Catalog.of(
        spark.table(f"{database}.{PRODUCTS_TABLE}"),
        spark.table(f"{database}.{CATEGORIES_TABLE}"),
        spark.table(f"{database}.{LINKS_TABLE}"),
    )
