"""Listings of arriving products, computed as they arrive.

``start_pairs_stream`` emits the product-category pairs of each arriving
listing against the current links and categories. ``start_uncategorized_stream``
reports, once each, the names of arriving listings that have no link row. Both
are stream-static plans written to a Parquet file sink, so output rows are
neither lost nor repeated across stops and restarts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from catalink.functions.contracts import (
    CATEGORY_NAME,
    LINK_COLUMNS,
    PRODUCT_COLUMNS,
    PRODUCT_ID,
    PRODUCT_NAME,
    check_catalog,
    check_products_and_links,
    project,
)
from catalink.operators.joins import distinct_keys
from catalink.operators.listing import LinkIndex, link_index, listing_rows, probe_categories
from catalink.sources.storage import work_root
from catalink.streaming.sources import start_file_sink


def stored_link_index(categories: DataFrame, links: DataFrame, database: str | None = None) -> LinkIndex:
    """The link side of the listing, computed once and stored.

    A stream-static join plans its static side again for every micro-batch.
    Storing the resolved links and the distinct linked ids once turns that side
    into a scan of prepared files, so the link table is never aggregated again.
    With ``database`` they are saved there as new tables bucketed by product id
    with the session's shuffle partition count: each batch then reads them in
    place and shuffles only its own rows. Without it they are checkpointed into
    the session's checkpoint folder.
    """
    index = link_index(project(links, LINK_COLUMNS), probe_categories(categories))
    if database is None:
        return LinkIndex(_checkpointed(index.resolved), _checkpointed(index.linked_ids))
    suffix = uuid.uuid4().hex[:12]
    return LinkIndex(
        _bucketed(index.resolved, f"{database}.listing_links_{suffix}"),
        _bucketed(index.linked_ids, f"{database}.listing_linked_ids_{suffix}"),
    )


def _checkpointed(df: DataFrame) -> DataFrame:
    """``df`` checkpointed into the work root, which also cuts its lineage."""
    work_root(df.sparkSession)
    return df.checkpoint()


def _bucketed(df: DataFrame, table: str) -> DataFrame:
    """``df`` saved as a new table bucketed by product id, read back."""
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        df.write.mode("errorifexists")
        .format("parquet")
        .bucketBy(buckets, PRODUCT_ID)
        .sortBy(PRODUCT_ID)
        .saveAsTable(table)
    )
    return spark.table(table)


def start_pairs_stream(
    arrivals: DataFrame,
    categories: DataFrame,
    links: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    index_database: str | None = None,
) -> StreamingQuery:
    """Write the product-category pairs of every arriving listing, once each.

    Each micro-batch runs the same skew-safe listing plan as the batch
    operator (inner join, anti join and NULL-id branch) against the link side
    prepared once by :func:`stored_link_index`; the output order is open, so
    nothing is sorted.
    """
    check_catalog(arrivals, categories, links)
    pairs = listing_rows(arrivals, categories, links, stored_link_index(categories, links, index_database))
    return start_file_sink(
        pairs.select(PRODUCT_NAME, CATEGORY_NAME), out_path, checkpoint, available_now, processing_time
    )


def start_uncategorized_stream(
    arrivals: DataFrame,
    links: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    index_database: str | None = None,
) -> StreamingQuery:
    """Report each distinct name of an arriving listing without a link row once.

    A stream-static anti join against the distinct linked ids (stored once,
    as :func:`stored_link_index` stores them) drops listings whose id has a link (a NULL id
    never matches), and streaming deduplication keeps the names already
    reported in the checkpointed state store, so a name is reported once even
    across stops and restarts. The state holds one entry per reported name.
    """
    check_products_and_links(arrivals, links)
    linked_ids = distinct_keys(project(links, LINK_COLUMNS), PRODUCT_ID)
    if index_database is None:
        linked = _checkpointed(linked_ids)
    else:
        linked = _bucketed(linked_ids, f"{index_database}.listing_linked_ids_{uuid.uuid4().hex[:12]}")
    names = (
        project(arrivals, PRODUCT_COLUMNS)
        .join(linked, PRODUCT_ID, "left_anti")
        .select(PRODUCT_NAME)
        .dropDuplicates([PRODUCT_NAME])
    )
    return start_file_sink(names, out_path, checkpoint, available_now, processing_time)
