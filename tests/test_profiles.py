"""Catalog profiles on the dirty hand-built catalog."""

from __future__ import annotations

import pytest

from catalink.operators import profiles
from catalink.sources.catalog import PRODUCTS_SCHEMA
from helpers import as_bag, catalog, rows
from test_listing import DIRTY_CATEGORIES, DIRTY_LINKS, DIRTY_PRODUCTS


@pytest.fixture
def dirty(spark):
    return catalog(spark, DIRTY_PRODUCTS, DIRTY_CATEGORIES, DIRTY_LINKS)


def test_category_product_counts(dirty):
    # metal: products 1 (its link repeats) and 2, and both rows of product 10.
    assert rows(profiles.category_product_counts(*dirty)) == [("metal", 4), ("tools", 2), (None, 1), ("unused", 0)]


def test_repeated_category_rows_count_products_once(spark):
    tables = catalog(spark, [(1, "a")], [(5, "x"), (5, "x"), (5, "y")], [(1, 5), (1, 5)])
    assert rows(profiles.category_product_counts(*tables)) == [("x", 1), ("y", 1)]


def test_a_missing_name_is_not_a_new_name(spark):
    listed = spark.createDataFrame([(1, None), (2, "b")], PRODUCTS_SCHEMA)
    new = spark.createDataFrame([(1, None), (1, "a"), (2, None)], PRODUCTS_SCHEMA)
    assert as_bag(rows(profiles.known_id_listings(listed, new))) == as_bag([(1, None, False), (1, "a", True), (2, None, True)])


def test_duplicate_product_names(dirty):
    assert rows(profiles.duplicate_product_names(dirty[0])) == [("bolt", 2), ("file", 2)]


def test_known_id_listings(spark, dirty):
    new = spark.createDataFrame(
        [(9, "yarrow"), (10, "Hinge"), (10, "hinge"), (None, "gauge"), (2, "bolt"), (99, "x")],
        PRODUCTS_SCHEMA,
    )
    got = rows(profiles.known_id_listings(dirty[0], new))
    assert as_bag(got) == as_bag(
        [(9, "yarrow", True), (10, "Hinge", False), (10, "hinge", True), (2, "bolt", False)]
    )


def test_empty_profiles(spark):
    products, categories, links = catalog(spark, [], [], [])
    assert rows(profiles.category_product_counts(products, categories, links)) == []
    assert rows(profiles.duplicate_product_names(products)) == []
    assert rows(profiles.known_id_listings(products, products)) == []


def test_category_name_variants(spark):
    categories = spark.createDataFrame(
        [(1, "Toys"), (2, "toys "), (3, "Toys"), (4, "Garden  Tools"), (5, "garden tools"), (6, "Books"), (7, None)],
        "category_id BIGINT, category_name STRING",
    )
    assert rows(profiles.category_name_variants(categories)) == [
        (4, "Garden  Tools", "garden tools"), (5, "garden tools", "garden tools"),
        (1, "Toys", "toys"), (3, "Toys", "toys"), (2, "toys ", "toys"),
    ]
