"""A catalog stored bucketed by product id gives the same answers without shuffling on that key."""

from __future__ import annotations

import io
import uuid
from contextlib import redirect_stdout

import pytest
from pyspark.errors import AnalysisException

from catalink.operators import listing, summaries
from catalink.sources.bucketed import load_bucketed, store_bucketed
from catalink.sources.catalog import load_catalog
from helpers import as_bag, rows


def _plan(df) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


@pytest.fixture(scope="module")
def stores(spark, data_dir, tmp_path_factory):
    database = f"catalog_{uuid.uuid4().hex[:8]}"
    location = tmp_path_factory.mktemp("bucketed")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{location}/db'")
    plain = load_catalog(spark, str(data_dir / "odd"))
    return plain, store_bucketed(plain, database, 8), database


def _tables(catalog):
    return catalog.products, catalog.categories, catalog.links


@pytest.mark.parametrize(
    "operator",
    [listing.product_category_pairs, summaries.category_lists, summaries.coverage_stats, summaries.link_quality_counts],
)
def test_same_answers(stores, operator):
    plain, bucketed, _ = stores
    assert as_bag(rows(operator(*_tables(bucketed)))) == as_bag(rows(operator(*_tables(plain))))


def test_no_shuffle_on_product_id(spark, stores):
    _, bucketed, _ = stores
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = [
            _plan(listing.listing_rows(*_tables(bucketed))),
            _plan(summaries.category_count_rows(*_tables(bucketed))),
            _plan(listing.uncategorized_names(bucketed.products, bucketed.links)),
        ]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    for plan in plans:
        assert "hashpartitioning(product_id" not in plan


def test_reload_and_never_replace(spark, stores):
    plain, bucketed, database = stores
    again = load_bucketed(spark, database)
    assert again.products.count() == plain.products.count()
    with pytest.raises(AnalysisException):
        store_bucketed(plain, database, 8)
