"""Per-product summaries and catalog statistics on hand-built catalogs."""

from __future__ import annotations

import pytest

from catalink.operators import summaries
from helpers import catalog, rows
from test_listing import (
    DIRTY_CATEGORIES,
    DIRTY_LINKS,
    DIRTY_PRODUCTS,
    SAMPLE_CATEGORIES,
    SAMPLE_LINKS,
    SAMPLE_PRODUCTS,
)

DIRTY_LISTS = [
    ("anvil", 3, ["metal", "metal", "tools"]), ("Hinge", 2, ["metal", "metal"]),
    (None, 1, ["tools"]), ("bolt", 1, ["metal"]), ("bolt", 0, []), ("clamp", 0, []),
    ("drill", 0, []), ("epoxy", 0, []), ("file", 0, []), ("file", 0, []), ("gauge", 0, []),
]


@pytest.fixture
def dirty(spark):
    return catalog(spark, DIRTY_PRODUCTS, DIRTY_CATEGORIES, DIRTY_LINKS)


@pytest.fixture
def sample(spark):
    return catalog(spark, SAMPLE_PRODUCTS, SAMPLE_CATEGORIES, SAMPLE_LINKS)


def test_dirty_category_lists_in_order(dirty):
    got = rows(summaries.category_lists(*dirty))
    assert got == DIRTY_LISTS


def test_dirty_category_counts(dirty):
    got = rows(summaries.category_counts(*dirty))
    counts = [c for _, c in got]
    assert counts == sorted(counts, reverse=True)
    assert sorted(got, key=str) == sorted([(n, c) for n, c, _ in DIRTY_LISTS], key=str)


def test_counts_sum_to_named_pairs(dirty):
    from catalink.operators import listing

    total = sum(c for _, c in rows(summaries.category_counts(*dirty)))
    assert total == listing.categorized_pairs(*dirty).count()


def test_sample_counts_are_all_two(sample):
    assert {c for _, c in rows(summaries.category_counts(*sample))} == {2}


def test_two_one_and_zero_categories(spark):
    tables = catalog(
        spark,
        [(5, "quill"), (6, "raft"), (7, "sail")],
        [(40, "boats"), (41, "paper")],
        [(6, 40), (5, 41), (6, 41)],
    )
    assert rows(summaries.category_counts(*tables)) == [
        ("raft", 2), ("quill", 1), ("sail", 0),
    ]


def test_top_products_and_zero_categories(dirty):
    top = rows(summaries.top_products_by_category_count(*dirty, rows=3))
    assert top == [("anvil", 3), ("Hinge", 2), (None, 1)]
    zero = rows(summaries.products_with_zero_categories(*dirty))
    assert zero == [("bolt", 0), ("clamp", 0), ("drill", 0), ("epoxy", 0), ("file", 0), ("file", 0), ("gauge", 0)]


def test_lists_preview_is_a_prefix(dirty):
    assert rows(summaries.category_lists_preview(*dirty, rows=4)) == DIRTY_LISTS[:4]
    assert rows(summaries.category_lists_preview(*dirty)) == DIRTY_LISTS


def test_list_length_equals_count(dirty):
    for _, count, names in rows(summaries.category_lists(*dirty)):
        assert len(names) == count


def test_dirty_coverage(dirty):
    assert rows(summaries.coverage_stats(*dirty)) == [(12, 4, 3, pytest.approx(100 * 4 / 12))]


def test_sample_coverage(sample):
    assert rows(summaries.coverage_stats(*sample)) == [(3, 3, 0, 100.0)]


def test_empty_coverage_has_null_percent(spark):
    tables = catalog(spark, [], [], [])
    assert rows(summaries.coverage_stats(*tables)) == [(0, 0, 0, None)]
    assert rows(summaries.approx_coverage_stats(*tables)) == [(0, 0, 0, None)]
    assert rows(summaries.categorized_product_count(*tables)) == [(0,)]


def test_categorized_product_count_counts_null_name(dirty):
    assert rows(summaries.categorized_product_count(*dirty)) == [(4,)]


def test_table_counts(dirty):
    assert rows(summaries.table_counts(*dirty)) == [(12, 4, 12)]


def test_link_quality_counts(dirty):
    # 12 rows, one repeat of (1, 1); NULL product id once, NULL category id once;
    # product 77 is unknown; category 99 is unknown twice.
    assert rows(summaries.link_quality_counts(*dirty)) == [(12, 1, 1, 1, 1, 2)]


def test_link_quality_counts_null_pairs_repeat(spark):
    tables = catalog(spark, [(1, "a")], [(1, "x")], [(None, None), (None, None), (1, None), (1, 1)])
    assert rows(summaries.link_quality_counts(*tables)) == [(4, 1, 2, 3, 0, 0)]


def test_repeated_category_ids_fan_out(spark):
    tables = catalog(spark, [(1, "a"), (1, "a")], [(5, "x"), (5, "y"), (5, None)], [(1, 5), (1, 5)])
    # Two product rows x two links x two named category rows.
    assert rows(summaries.category_lists(*tables)) == [("a", 8, ["x"] * 4 + ["y"] * 4)]
