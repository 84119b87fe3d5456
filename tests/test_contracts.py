"""Column contracts: errors name the first bad table and all its missing columns."""

from __future__ import annotations

import pytest

from catalink.functions.contracts import column_report
from catalink.operators import listing, summaries
from helpers import catalog, rows


@pytest.fixture
def tables(spark):
    return catalog(spark, [(1, "a")], [(1, "x")], [(1, 1)])


def test_missing_product_columns(spark, tables):
    _, categories, links = tables
    bad = spark.createDataFrame([("a",)], "name STRING")
    with pytest.raises(ValueError, match=r"products_df.*\['product_id', 'product_name'\]"):
        listing.product_category_pairs(bad, categories, links)
    with pytest.raises(ValueError, match="products_df"):
        listing.uncategorized_products(bad, links)


def test_missing_category_columns(spark, tables):
    products, _, links = tables
    bad = spark.createDataFrame([("a",)], "name STRING")
    with pytest.raises(ValueError, match=r"categories_df.*\['category_id', 'category_name'\]"):
        listing.product_category_pairs(products, bad, links)


def test_missing_link_columns(spark, tables):
    products, categories, _ = tables
    bad = spark.createDataFrame([(1, "a")], "product_id BIGINT, category_name STRING")
    with pytest.raises(ValueError, match=r"product_categories_df.*\['category_id'\]"):
        listing.product_category_pairs(products, categories, bad)
    with pytest.raises(ValueError, match="product_categories_df"):
        listing.uncategorized_products(products, bad)


def test_first_bad_table_wins(spark):
    bad = spark.createDataFrame([("a",)], "name STRING")
    with pytest.raises(ValueError, match="products_df"):
        summaries.category_counts(bad, bad, bad)


def test_names_are_case_sensitive(spark, tables):
    _, categories, links = tables
    upper = spark.createDataFrame([(1, "a")], "PRODUCT_ID BIGINT, product_name STRING")
    with pytest.raises(ValueError, match=r"\['product_id'\]"):
        listing.product_category_pairs(upper, categories, links)


def test_column_report(spark, tables):
    products, categories, links = tables
    report = column_report(spark, products, categories, links)
    assert rows(report) == [
        ("products_df", []), ("categories_df", []), ("product_categories_df", []),
    ]
    bad_links = spark.createDataFrame([(1,)], "product_id BIGINT")
    report = column_report(spark, products, categories, bad_links)
    assert rows(report)[2] == ("product_categories_df", ["category_id"])
    with pytest.raises(ValueError, match="product_categories_df"):
        column_report(spark, products, categories, bad_links, strict=True)


def test_checks_start_no_job(spark, tables):
    bad = spark.createDataFrame([("a",)], "name STRING")
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup())
    with pytest.raises(ValueError):
        listing.uncategorized_products(bad, tables[2])
    assert len(tracker.getJobIdsForGroup()) == before
