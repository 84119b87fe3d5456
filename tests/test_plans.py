"""Plan shape: pruned scans, anti joins, map-side combining, no Python in tasks, no side effects."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from catalink.operators import listing, summaries
from catalink.sources.catalog import load_catalog


@pytest.fixture(scope="module")
def store(spark, data_dir):
    catalog = load_catalog(spark, str(data_dir / "sf0.01"))
    return catalog.products, catalog.categories, catalog.links


def formatted(df) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_uncategorized_uses_an_anti_join_on_distinct_ids(store):
    products, _, links = store
    text = formatted(listing.uncategorized_products(products, links))
    assert "LeftAnti" in text
    assert "HashAggregate" in text


def test_scans_read_only_contract_columns(spark, tmp_path, store):
    wide = tmp_path / "wide"
    products, categories, links = store
    products.selectExpr("*", "'x' AS extra", "1L AS category_id").write.parquet(str(wide / "products"))
    extra = spark.read.parquet(str(wide / "products"))
    text = formatted(listing.product_category_pairs(extra, categories, links))
    for line in text.splitlines():
        if line.startswith("ReadSchema") and "product_name" in line:
            assert "extra" not in line


def test_null_key_filters_reach_the_scan(store):
    text = formatted(listing.product_category_pairs(*store))
    assert "PushedFilters: [IsNotNull(product_id)]" in text
    assert "PushedFilters: [IsNull(product_id)]" in text


@pytest.mark.parametrize(
    "operator",
    [
        listing.product_category_pairs,
        listing.categorized_products,
        summaries.category_counts,
        summaries.category_lists,
        summaries.coverage_stats,
        summaries.link_quality_counts,
        summaries.approx_coverage_stats,
    ],
)
def test_no_python_evaluation(store, operator):
    text = formatted(operator(*store))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_small_category_table_is_broadcast(store):
    text = formatted(summaries.category_counts(*store))
    assert "BroadcastExchange" in text


def test_counts_combine_before_shuffling(store):
    text = formatted(summaries.category_counts(*store))
    # Partial aggregates appear below each exchange of the link and product sides.
    assert text.count("HashAggregate") >= 4


def test_approximate_coverage_does_not_group_names(store):
    text = formatted(summaries.approx_coverage_stats(*store))
    assert "hashpartitioning(product_name" not in text


def test_previews_are_top_k(store):
    products, _, links = store
    assert "TakeOrderedAndProject" in formatted(listing.pairs_preview(*store))
    assert "TakeOrderedAndProject" in formatted(listing.uncategorized_preview(products, links))
    assert "TakeOrderedAndProject" in formatted(summaries.top_products_by_category_count(*store))


def test_operators_register_no_views(spark, store):
    before = {t.name for t in spark.catalog.listTables()}
    listing.product_category_pairs(*store)
    summaries.category_lists(*store)
    assert {t.name for t in spark.catalog.listTables()} == before
