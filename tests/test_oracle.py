"""Every query with reference SQL matches DuckDB on the stored catalogs.

The ``odd`` store carries NULLs, repeated rows and repeated keys; sf0.01 is a
larger clean-ish store. Sorted queries are compared row for row, the others
as bags.
"""

from __future__ import annotations

import pytest
from catalink.operators import summaries
from catalink.plans import entrypoints as q
from conftest import duck_store
from expected import Expected
from helpers import as_bag, canon, catalog, rows

# Queries over the grown product table, or over the new listings alone: the
# same SQL with ``products`` bound to that table.
GROWN = (
    "SELECT product_id, product_name FROM stored_products "
    "UNION ALL SELECT product_id, product_name FROM stored_new_products"
)
REBOUND = [
    (q.coverage_after_append, summaries.COVERAGE_STATS_SQL, GROWN, True),
    (q.catalog_demo_report, summaries.COVERAGE_STATS_SQL, GROWN, True),
]

# query, its answer worked out in Python, the product tables it reads, whether the order is fixed
GROWN_TABLES = ("products", "new_products")
LISTED = [
    (q.product_category_pairs, Expected.pairs, (), True),
    (q.full_listing, Expected.pairs, (), True),
    (q.uncategorized_products, Expected.uncategorized_products, (), True),
    (q.categorized_pairs, Expected.categorized_pairs, (), True),
    (q.categorized_products, Expected.categorized_products, (), False),
    (q.unresolved_pairs, Expected.unresolved_pairs, (), True),
    (q.pairs_preview, lambda e: e.pairs()[:20], (), True),
    (q.uncategorized_preview, lambda e: e.uncategorized_products()[:20], (), True),
    (q.category_counts, Expected.counts, (), False),
    (q.sql_over_views, Expected.counts, (), False),
    (q.category_lists, Expected.lists, (), False),
    (q.top_products_by_category_count, lambda e: e.counts()[:20], (), True),
    (q.products_with_zero_categories, lambda e: [r for r in e.counts() if not r[1]], (), False),
    (q.category_product_counts, Expected.category_product_counts, (), False),
    (q.pairs_after_append, Expected.pairs, GROWN_TABLES, True),
    (q.uncategorized_after_append, Expected.uncategorized_products, GROWN_TABLES, True),
    (q.category_lists_after_append, Expected.lists, GROWN_TABLES, False),
    (q.category_counts_after_append, Expected.counts, GROWN_TABLES, False),
    (q.new_product_pairs, Expected.pairs, ("new_products",), True),
    (q.uncategorized_new_products, Expected.uncategorized_products, ("new_products",), True),
]

STORES = ["odd", "sf0.01"]


def _compare(got, expected, ordered):
    if ordered:
        assert canon(got) == canon(expected)
    else:
        assert as_bag(got) == as_bag(expected)


def _check_count_order(got, count_at=1):
    counts = [r[count_at] for r in got]
    assert counts == sorted(counts, reverse=True)


@pytest.mark.parametrize("store", STORES)
@pytest.mark.parametrize("query,answer,tables,ordered", LISTED, ids=[c[0].__name__ for c in LISTED])
def test_matches_answers_worked_out_by_row(spark, data_dir, store, query, answer, tables, ordered):
    got = rows(query(spark, str(data_dir / store)))
    _compare(got, answer(Expected(data_dir / store, *tables)), ordered)
    if answer in (Expected.counts, Expected.lists):
        _check_count_order(got)


@pytest.mark.parametrize("store", STORES)
@pytest.mark.parametrize("query,sql,table,ordered", REBOUND, ids=[c[0].__name__ for c in REBOUND])
def test_rebound_matches_reference_sql(spark, data_dir, store, query, sql, table, ordered):
    root = data_dir / store
    got = rows(query(spark, str(root)))
    expected = duck_store(root, products=table).execute(sql).fetchall()
    _compare(got, expected, ordered)


def test_category_lists_order_on_ties(spark, data_dir):
    got = rows(q.category_lists(spark, str(data_dir / "odd")))
    keys = [(-c, n is not None, n) for n, c, _ in got]
    assert keys == sorted(keys)


def test_lists_preview_fixed_part(spark, data_dir):
    root = data_dir / "odd"
    got = rows(q.category_lists_preview(spark, str(root)))
    assert [(n, c) for n, c, _ in got] == Expected(root).counts()[:20]
    for _, count, names in got:
        assert len(names) == count


def test_column_contract_check(spark, data_dir):
    got = rows(q.column_contract_check(spark, str(data_dir / "odd")))
    assert got == [("products_df", []), ("categories_df", []), ("product_categories_df", [])]


CHECKED = [
    (q.column_contract_check, "products", "products_df"),
    (q.product_category_pairs, "categories", "categories_df"),
    (q.uncategorized_products, "product_categories", "product_categories_df"),
    (q.catalog_load, "products", "products_df"),
    (q.full_listing, "product_categories", "product_categories_df"),
    (q.category_counts, "categories", "categories_df"),
    (q.new_product_pairs, "new_products", "new_products_df"),
    (q.uncategorized_new_products, "new_products", "new_products_df"),
    (q.append_products, "new_products", "new_products_df"),
    (q.stream_append_products, "products", "products_df"),
]


@pytest.mark.parametrize("query,table,label", CHECKED, ids=[c[0].__name__ for c in CHECKED])
def test_a_stored_table_without_its_columns_is_an_error(spark, tmp_path, query, table, label):
    tables = dict(zip(("products", "categories", "product_categories"), catalog(spark, [(1, "a")], [(2, "x")], [(1, 2)])))
    tables["new_products"] = tables["products"]
    for name, df in tables.items():
        stored = df.toDF(*[c.upper() for c in df.columns]) if name == table else df
        stored.write.parquet(f"{tmp_path}/{name}.parquet")
    first, second = tables[table].columns
    with pytest.raises(ValueError, match=rf"{label} .*\['{first}', '{second}'\]"):
        query(spark, str(tmp_path))


def test_a_catalog_under_other_names_is_imported(spark, tmp_path):
    spark.createDataFrame([("p1", "rake"), ("p2", "spade")], "code STRING, title STRING").write.parquet(f"{tmp_path}/goods.parquet")
    spark.createDataFrame([("c1", "garden")], "shelf STRING, label STRING").write.parquet(f"{tmp_path}/shelves.parquet")
    spark.createDataFrame([("p1", "c1"), ("p1", "c1"), ("p9", "c1")], "code STRING, shelf STRING").write.parquet(f"{tmp_path}/places.parquet")
    mapping = {
        "products": ("goods", {"product_id": "code", "product_name": "title"}),
        "categories": ("shelves", {"category_id": "shelf", "category_name": "label"}),
        "product_categories": ("places", {"product_id": "code", "category_id": "shelf"}),
    }
    got = rows(q.import_mapped_catalog(spark, str(tmp_path), mapping))
    assert got == [("rake", "garden"), ("rake", "garden"), ("spade", None)]
    mapping["categories"] = ("shelves", {"category_id": "id", "category_name": "name"})
    with pytest.raises(ValueError, match=r"categories_df .*\['id', 'name'\]"):
        q.import_mapped_catalog(spark, str(tmp_path), mapping)


@pytest.mark.parametrize("store", STORES)
def test_approximate_counts_within_five_percent(spark, data_dir, store):
    root = str(data_dir / store)
    exact = rows(q.coverage_stats(spark, root))[0]
    approx = rows(q.approx_coverage_stats(spark, root))[0]
    assert approx[0] == exact[0]
    for got, want in zip(approx[1:], exact[1:]):
        assert abs(got - want) <= 0.05 * want + 1
    count = rows(q.approx_categorized_product_count(spark, root))[0][0]
    want = rows(q.categorized_product_count(spark, root))[0][0]
    assert abs(count - want) <= 0.05 * want + 1


# Streams run to completion over the stored tables and must equal the batch answers.
STREAMS = [
    (q.stream_append_products, q.append_products),
    (q.stream_new_product_pairs, q.new_product_pairs),
    (q.stream_uncategorized_arrivals, q.uncategorized_new_products),
    (q.stream_category_counts, q.category_counts),
    (q.stream_coverage_stats, q.coverage_stats),
    (q.stream_link_quality_counts, q.link_quality_counts),
]


@pytest.mark.parametrize("stream,batch", STREAMS, ids=[s.__name__ for s, _ in STREAMS])
def test_streams_equal_batch_answers(spark, data_dir, stream, batch):
    root = str(data_dir / "odd")
    assert as_bag(rows(stream(spark, root))) == as_bag(rows(batch(spark, root)))
