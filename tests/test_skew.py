"""Hot keys: one product id holds a third of all links, and a third of the
products have a NULL id. Results stay exact, and adaptive execution splits the
hot partition of the listing's join."""

from __future__ import annotations

import io
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql import functions as F

from catalink.operators import listing, summaries
from helpers import as_bag, rows

ROWS = 20_000
HOT_ID = 7

SHUFFLE_ONLY = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark, values):
    old = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in old.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@pytest.fixture
def skewed(spark):
    ids = spark.range(0, ROWS)
    products = ids.select(
        F.when(F.col("id") % 3 == 0, None).otherwise(F.col("id")).alias("product_id"),
        F.concat(F.lit("p"), (F.col("id") % 97).cast("string")).alias("product_name"),
    )
    links = spark.range(0, 3 * ROWS).select(
        F.when(F.col("id") % 3 == 0, F.lit(HOT_ID)).otherwise(F.col("id") % ROWS).alias("product_id"),
        (F.col("id") % 5).alias("category_id"),
    )
    categories = spark.range(0, 4).select(
        F.col("id").alias("category_id"), F.concat(F.lit("c"), F.col("id").cast("string")).alias("category_name")
    )
    return products, categories, links


def _final_plan(df) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


def test_hot_link_key_is_split_and_exact(spark, skewed):
    products, categories, links = skewed
    with settings(spark, SHUFFLE_ONLY):
        listed = listing.listing_rows(products, categories, links).select("product_name", "category_name")
        got = rows(listed)
        plan = _final_plan(listed)
        reference = products.join(links, "product_id", "left").join(categories, "category_id", "left")
        expected = rows(reference.select("product_name", "category_name"))
    assert as_bag(got) == as_bag(expected)
    inner = [line for line in plan.splitlines() if "SortMergeJoin" in line and "Inner" in line]
    assert any("skew=true" in line for line in inner)


def test_hot_keys_in_summaries_are_exact(spark, skewed):
    products, categories, links = skewed
    with settings(spark, SHUFFLE_ONLY):
        counts = rows(summaries.category_counts(products, categories, links))
        lists = rows(summaries.category_lists(products, categories, links))
        reference = (
            products.join(links, "product_id", "left")
            .join(categories, "category_id", "left")
            .groupBy("product_id", "product_name")
            .agg(F.count("category_name").alias("n"))
        )
        expected = rows(reference.select("product_name", "n"))
    assert as_bag(counts) == as_bag(expected)
    assert as_bag([(n, c) for n, c, _ in lists]) == as_bag(expected)
    hot = [names for name, count, names in lists if count == max(c for _, c, _ in lists)]
    assert len(hot[0]) == max(c for _, c, _ in lists)
