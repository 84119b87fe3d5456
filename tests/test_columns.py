"""Missing columns are found where rows enter, and only in the tables that a query uses."""

from __future__ import annotations

import pytest

from catalink.plans import entrypoints
from catalink.sources.catalog import LINKS_SCHEMA, PRODUCTS_SCHEMA, load_products
from helpers import rows


def test_queries_need_only_the_tables_they_use(spark, scratch):
    for table, schema in (("products", PRODUCTS_SCHEMA), ("new_products", PRODUCTS_SCHEMA), ("product_categories", LINKS_SCHEMA)):
        data = [(1, 1)] if schema == LINKS_SCHEMA else [(1, "bell"), (2, "horn"), (3, "horn")]
        spark.createDataFrame(data, schema).write.parquet(f"{scratch}/{table}.parquet")
    spark.createDataFrame([(1,)], "other INT").write.parquet(f"{scratch}/categories.parquet")
    for query in (entrypoints.uncategorized_products, entrypoints.uncategorized_new_products, entrypoints.stream_uncategorized_arrivals):
        assert rows(query(spark, scratch)) == [("horn",)]
    assert rows(entrypoints.duplicate_product_names(spark, scratch)) == [("horn", 2)]
    with pytest.raises(ValueError, match="categories_df"):
        entrypoints.full_listing(spark, scratch)


def test_tables_are_read_with_their_declared_schema(spark, scratch):
    spark.createDataFrame([("x", 1, "bell")], "extra STRING, product_id INT, product_name STRING").write.parquet(f"{scratch}/products.parquet")
    products = load_products(spark, scratch)
    assert dict(products.dtypes) == {"product_id": "bigint", "product_name": "string"} and rows(products) == [(1, "bell")]
