"""Appending product listings to the product table.

The product table is the stored products plus an append log: a folder that
Spark's file sink fills with the listings that arrived since. Appending never
rewrites the stored products (at catalog scale that would copy the whole table
to add a few rows), and the sink's commit log adds each arriving row exactly
once, however often the job is stopped and restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from catalink.functions.contracts import NEW_PRODUCTS_LABEL, PRODUCT_COLUMNS, PRODUCTS_LABEL, check_columns, project
from catalink.operators.append import append_products
from catalink.sources.catalog import PRODUCTS_SCHEMA
from catalink.sources.storage import read_written
from catalink.streaming.sources import start_file_sink


def start_product_append(
    arrivals: DataFrame,
    log_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append every arriving listing to the product table's append log.

    Rows are kept as they come (known ids, repeats and NULL ids included).
    """
    check_columns((NEW_PRODUCTS_LABEL, arrivals, PRODUCT_COLUMNS))
    return start_file_sink(project(arrivals, PRODUCT_COLUMNS), log_path, checkpoint, available_now, processing_time)


def start_product_table(
    stored: DataFrame,
    arrivals: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Write one product table that grows: first the rows of the stream ``stored``, then all that arrive.

    Both are streams of files, so each row is in the table exactly once, however often the job stops
    and is started again with the same ``checkpoint``.
    """
    check_columns((PRODUCTS_LABEL, stored, PRODUCT_COLUMNS), (NEW_PRODUCTS_LABEL, arrivals, PRODUCT_COLUMNS))
    return start_file_sink(append_products(stored, arrivals), table_path, checkpoint, available_now, processing_time)


def appended_listings(spark: SparkSession, log_path: str) -> DataFrame:
    """The listings committed to an append log so far."""
    return read_written(spark, log_path, PRODUCTS_SCHEMA)


def grown_products(products: DataFrame, log_path: str) -> DataFrame:
    """The product table: the stored products followed by every appended listing."""
    check_columns((PRODUCTS_LABEL, products, PRODUCT_COLUMNS))
    return append_products(products, appended_listings(products.sparkSession, log_path))
