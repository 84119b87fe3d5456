"""Exact, ordered results of the listing operators on small hand-built catalogs."""

from __future__ import annotations

import pytest

from catalink.operators import listing
from helpers import catalog, rows

# A clean catalog: every plant has exactly two categories, and all names differ.
SAMPLE_PRODUCTS = [(11, "fern"), (12, "moss"), (13, "oak")]
SAMPLE_CATEGORIES = [(1, "shade"), (2, "bog"), (3, "tree")]
SAMPLE_LINKS = [(11, 1), (11, 2), (12, 2), (12, 1), (13, 3), (13, 1)]

# A dirty catalog: repeated rows, NULL keys and names, dangling references,
# unused categories, a name both linked and unlinked, and mixed case.
DIRTY_PRODUCTS = [
    (1, "anvil"), (2, "bolt"), (3, "bolt"), (4, "clamp"), (5, "drill"), (6, "epoxy"),
    (7, "file"), (8, "file"), (None, "gauge"), (9, None), (10, "Hinge"), (10, "Hinge"),
]
DIRTY_CATEGORIES = [(1, "metal"), (2, "tools"), (3, None), (4, "unused")]
DIRTY_LINKS = [
    (1, 1), (1, 1), (1, 2), (1, 99), (2, 1), (4, 99), (5, None), (6, 3),
    (None, 1), (77, 2), (9, 2), (10, 1),
]
DIRTY_PAIRS = [
    (None, "tools"), ("Hinge", "metal"), ("Hinge", "metal"), ("anvil", None), ("anvil", "metal"),
    ("anvil", "metal"), ("anvil", "tools"), ("bolt", None), ("bolt", "metal"), ("clamp", None),
    ("drill", None), ("epoxy", None), ("file", None), ("file", None), ("gauge", None),
]


@pytest.fixture
def sample(spark):
    return catalog(spark, SAMPLE_PRODUCTS, SAMPLE_CATEGORIES, SAMPLE_LINKS)


@pytest.fixture
def dirty(spark):
    return catalog(spark, DIRTY_PRODUCTS, DIRTY_CATEGORIES, DIRTY_LINKS)


def test_sample_pairs_are_sorted_and_complete(sample):
    result = listing.product_category_pairs(*sample)
    assert result.columns == ["product_name", "category_name"]
    assert rows(result) == [
        ("fern", "bog"), ("fern", "shade"), ("moss", "bog"), ("moss", "shade"), ("oak", "shade"), ("oak", "tree"),
    ]


def test_sample_has_no_uncategorized_products(sample):
    products, _, links = sample
    assert rows(listing.uncategorized_products(products, links)) == []


def test_full_listing_equals_pairs(sample, dirty):
    for tables in (sample, dirty):
        assert rows(listing.full_listing(*tables)) == rows(listing.product_category_pairs(*tables))


def test_a_link_to_nowhere_still_counts_as_a_link(spark):
    products, categories, links = catalog(spark, [(1, "kite"), (2, "yoyo"), (3, "yoyo")], [(5, "air")], [(1, 8), (2, 5), (2, None)])
    assert rows(listing.uncategorized_products(products, links)) == [("yoyo",)]  # id 3; the kite has a link
    assert rows(listing.product_category_pairs(products, categories, links)) == [
        ("kite", None), ("yoyo", None), ("yoyo", None), ("yoyo", "air"),
    ]


def test_repeated_links_and_categories_multiply(spark):
    tables = catalog(spark, [(4, "drum")], [(1, "loud"), (1, "LOUD"), (2, "round")], [(4, 1), (4, 2), (4, 1)])
    assert rows(listing.product_category_pairs(*tables)) == [
        ("drum", "LOUD"), ("drum", "LOUD"), ("drum", "loud"), ("drum", "loud"), ("drum", "round"),
    ]


def test_empty_tables_give_empty_results(spark):
    products, categories, links = catalog(spark, [], [], [])
    assert rows(listing.product_category_pairs(products, categories, links)) == []
    assert rows(listing.uncategorized_products(products, links)) == []
    assert rows(listing.categorized_pairs(products, categories, links)) == []
    assert rows(listing.unresolved_pairs(products, categories, links)) == []


def test_dirty_pairs_keep_every_row_in_order(dirty):
    assert rows(listing.product_category_pairs(*dirty)) == DIRTY_PAIRS


def test_dirty_uncategorized_names(dirty):
    products, _, links = dirty
    assert rows(listing.uncategorized_products(products, links)) == [("bolt",), ("file",), ("gauge",)]


def test_dirty_categorized_and_unresolved_split_the_listing(dirty):
    named = rows(listing.categorized_pairs(*dirty))
    unresolved = rows(listing.unresolved_pairs(*dirty))
    assert named == [p for p in DIRTY_PAIRS if p[1] is not None]
    assert unresolved == [p for p in DIRTY_PAIRS if p[1] is None]


def test_dirty_categorized_names(dirty):
    names = sorted(rows(listing.categorized_products(*dirty)), key=lambda r: (r[0] is not None, r[0]))
    assert names == [(None,), ("Hinge",), ("anvil",), ("bolt",)]


def test_previews_are_prefixes(dirty):
    products, _, links = dirty
    assert rows(listing.pairs_preview(*dirty, rows=4)) == DIRTY_PAIRS[:4]
    assert rows(listing.uncategorized_preview(products, links, rows=2)) == [("bolt",), ("file",)]


def test_extra_columns_do_not_confuse_joins(spark, dirty):
    from pyspark.sql import functions as F

    products, categories, links = dirty
    links = links.withColumn("category_name", F.lit("stray")).withColumn("product_name", F.lit("stray"))
    products = products.withColumn("category_id", F.lit(1))
    assert rows(listing.product_category_pairs(products, categories, links)) == DIRTY_PAIRS


def test_new_listing_names_come_through_unchanged(spark):
    # Made-up names with blanks, tabs, case and Unicode forms that must not be normalized.
    names = ["  Lamp", "Lamp", "lamp", "Lamp\t", "Caf\u00e9", "Cafe\u0301", "\u041b\u0430\u043c\u043f\u0430"]
    tables = catalog(spark, [(i, n) for i, n in enumerate(names)], [], [])
    got = [r[0] for r in rows(listing.product_category_pairs(*tables))]
    assert got == sorted(names)


def test_ids_may_be_strings(spark):
    products = spark.createDataFrame([("p-1", "rake"), ("p-2", "spade")], "product_id STRING, product_name STRING")
    categories = spark.createDataFrame([("c-1", "garden")], "category_id STRING, category_name STRING")
    links = spark.createDataFrame([("p-1", "c-1")], "product_id STRING, category_id STRING")
    assert rows(listing.product_category_pairs(products, categories, links)) == [("rake", "garden"), ("spade", None)]
    assert rows(listing.unresolved_pairs(products, categories, links)) == [("spade", None)]
