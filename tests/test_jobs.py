"""Jobs that write tables: appends, reruns and the catalog report."""

from __future__ import annotations

import pytest

from catalink.operators import listing
from pyspark.errors import AnalysisException

from catalink.sources.storage import read_written, write_table
from catalink.sources.catalog import PRODUCTS_SCHEMA
from helpers import catalog, rows
from test_listing import (
    SAMPLE_CATEGORIES,
    SAMPLE_LINKS,
    SAMPLE_PRODUCTS,
)

NEW_ITEMS = [(21, "yarrow"), (22, "zinnia")]


@pytest.fixture
def sample(spark):
    return catalog(spark, SAMPLE_PRODUCTS, SAMPLE_CATEGORIES, SAMPLE_LINKS)


def test_a_written_table_is_never_replaced(spark, scratch):
    path = f"{scratch}/table"
    write_table(spark.createDataFrame([(1, "x")], PRODUCTS_SCHEMA), path)
    with pytest.raises(AnalysisException):
        write_table(spark.createDataFrame([(2, "y")], PRODUCTS_SCHEMA), path)
    assert rows(read_written(spark, path, PRODUCTS_SCHEMA)) == [(1, "x")]
