"""The size check behind every broadcast, and the shuffle path beyond it."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from catalink.operators import listing
from catalink.operators.joins import ProbedTable, broadcast_if_small, fits_broadcast
from catalink.sources.catalog import CATEGORIES_SCHEMA
from helpers import catalog, rows
from test_listing import DIRTY_CATEGORIES, DIRTY_LINKS, DIRTY_PAIRS, DIRTY_PRODUCTS


def _plan(df) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


def test_row_and_byte_bounds(spark):
    df = spark.createDataFrame([(1, "abc"), (2, "defg"), (3, None)], CATEGORIES_SCHEMA)
    assert fits_broadcast(df)
    assert fits_broadcast(df, max_rows=3)
    assert not fits_broadcast(df, max_rows=2)
    # 3 ids of 8 bytes plus 7 bytes of names.
    assert fits_broadcast(df, max_bytes=31)
    assert not fits_broadcast(df, max_bytes=30)


def test_hint_only_when_small(spark):
    small = spark.createDataFrame([(1, "a")], CATEGORIES_SCHEMA)
    big = spark.range(10).selectExpr("id AS category_id", "'x' AS category_name")
    left = spark.range(10).withColumnRenamed("id", "category_id")
    assert "BroadcastHashJoin" in _plan(left.join(broadcast_if_small(small), "category_id"))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(left.join(broadcast_if_small(big, max_rows=5), "category_id"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" not in plan


def test_listing_is_exact_without_broadcast(spark):
    products, categories, links = catalog(spark, DIRTY_PRODUCTS, DIRTY_CATEGORIES, DIRTY_LINKS)
    too_big = ProbedTable(categories, small=False)
    index = listing.link_index(links, too_big)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows_df = listing.listing_rows(products, categories, links, index)
        plan = _plan(rows_df)
        got = sorted(rows(rows_df.select("product_name", "category_name")), key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastExchange" not in plan
    assert got == sorted(DIRTY_PAIRS, key=str)
