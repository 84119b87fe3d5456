"""Helpers for building small catalogs and comparing results."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

PRODUCTS = "product_id BIGINT, product_name STRING"
CATEGORIES = "category_id BIGINT, category_name STRING"
LINKS = "product_id BIGINT, category_id BIGINT"


def catalog(spark: SparkSession, products, categories, links):
    return (
        spark.createDataFrame(products, PRODUCTS),
        spark.createDataFrame(categories, CATEGORIES),
        spark.createDataFrame(links, LINKS),
    )


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(sorted(value, key=lambda x: (x is not None, x)))
    return value


def canon(records) -> list[tuple]:
    """Rows with floats rounded and lists sorted, so they compare by value."""
    return [tuple(_norm(v) for v in r) for r in records]


def _key(row):
    return tuple((v is not None, str(v)) for v in row)


def as_bag(records) -> list[tuple]:
    return sorted(canon(records), key=_key)
