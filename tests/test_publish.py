"""The published catalog: stops, restarts, repeats and the order of arrival change nothing. All rows are made up for the tests."""

from __future__ import annotations

import pytest

from catalink.plans import entrypoints
from catalink.sources.catalog import CATEGORIES_SCHEMA, LINKS_SCHEMA, PRODUCTS_SCHEMA
from catalink.streaming import publish
from catalink.streaming.append import start_product_append
from helpers import as_bag, catalog, rows

PRODUCTS = [(1, "anvil"), (1, "bolt"), (2, None), (3, "cup"), (3, "cup"), (None, "lost")]
ARRIVING = [[(1, "Anvil"), (4, "drum")], [(1, "ANVIL"), (3, None), (None, "stray")], [(5, None), (4, "drum"), (4, "duck")]]
CATEGORIES = [(10, "x"), (11, None), (11, "y"), (None, "z")]
LINKS = [(1, 11), (1, 10), (1, 11), (2, 99), (4, 10), (5, 11), (6, 10), (None, 10), (3, None), (6, 10), (None, None)]
CATALOG = [(1, "Anvil", (10, 11)), (2, None, ()), (3, "cup", ()), (4, "duck", (10,)), (5, None, (11,))]
REJECTED = [
    ("product_categories", 2, 99, None, "unlisted category"), ("product_categories", 6, 10, None, "unlisted product"),
    ("product_categories", 6, 10, None, "unlisted product"), ("product_categories", None, 10, None, "no product id"),
    ("product_categories", 3, None, None, "no category id"), ("product_categories", None, None, None, "no product id"),
    ("products", None, None, "lost", "no product id"), ("new_products", None, None, "stray", "no product id"),
    ("categories", None, None, "z", "no category id"),
]


def rejected(spark, out):
    return as_bag(rows(spark.read.schema(publish.REJECTED_SCHEMA).parquet(f"{publish.last_version(spark, out)[1]}/rejected")))


def test_query_publishes_a_stored_catalog(spark, scratch):
    new = [row for part in ARRIVING for row in part]
    for table, data, schema in (("products", PRODUCTS, PRODUCTS_SCHEMA), ("new_products", new, PRODUCTS_SCHEMA), ("categories", CATEGORIES, CATEGORIES_SCHEMA), ("product_categories", LINKS, LINKS_SCHEMA)):
        spark.createDataFrame(data, schema).write.parquet(f"{scratch}/{table}.parquet")
    for _ in range(2):
        assert as_bag(rows(entrypoints.stream_publish_catalog(spark, scratch, f"{scratch}/work"))) == as_bag(CATALOG)
