"""Ready-to-run catalog queries over a catalog store.

Every function takes a session and the root folder of a catalog store (one
Parquet table per relation, see :mod:`catalink.sources.catalog`) and returns the
query's result as a DataFrame. Queries that write tables or run streams put
their files in a new folder under the session's work root
(:func:`catalink.sources.storage.work_root`).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from catalink.functions.contracts import column_report
from catalink.operators import append as append_ops
from catalink.operators import category_sets, listing, matching, misspelt, periods, profiles, related, summaries
from catalink.plans import category_pages as pages
from catalink.plans import jobs
from catalink.plans import listing_changes as changes
from catalink.plans import merge_categories as merging
from catalink.plans.report import catalog_report
from catalink.sources.sessions import short_task_session
from catalink.sources.storage import read_written, run_folder, write_table
from catalink.sources.catalog import (
    CATEGORIES_TABLE,
    LINKS_SCHEMA,
    LINKS_TABLE,
    NEW_PRODUCTS_TABLE,
    PRODUCTS_SCHEMA,
    PRODUCTS_TABLE,
    load_catalog,
    load_categories,
    load_links,
    load_mapped_catalog,
    load_new_products,
    load_products,
    read_table,
    table_path,
)
from catalink.sources.views import category_counts_sql
from catalink.streaming import append as stream_append
from catalink.streaming import link_tally, listings, publish
from catalink.streaming.sources import read_stream, stream_source_path


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    catalog = load_catalog(spark, root)
    return catalog.products, catalog.categories, catalog.links


def _grown(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return _grown_products(spark, root), load_categories(spark, root), load_links(spark, root)


def _grown_products(spark: SparkSession, root: str) -> DataFrame:
    return append_ops.append_products(load_products(spark, root), load_new_products(spark, root))


def _arrivals(spark: SparkSession, root: str, schema: str, table: str) -> DataFrame:
    return read_stream(spark, stream_source_path(table_path(root, table)), schema, label=f"{table}_df")


# Listings -------------------------------------------------------------------


def catalog_load(spark: SparkSession, root: str) -> DataFrame:
    """The link table as read, after all three tables passed the column check."""
    return load_catalog(spark, root).links


def column_contract_check(spark: SparkSession, root: str) -> DataFrame:
    """Per input table, the required columns it lacks; fails on the first bad table."""
    stored = [spark.read.parquet(table_path(root, table)) for table in (PRODUCTS_TABLE, CATEGORIES_TABLE, LINKS_TABLE)]
    return column_report(spark, *stored, strict=True)


def product_category_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The sorted product-category listing, written as a table and read back in order."""
    out = run_folder(spark, "product_category_pairs")
    jobs.write_pairs(*_tables(spark, root), out)
    return jobs.read_sorted_pairs(spark, out)


def full_listing(spark: SparkSession, root: str) -> DataFrame:
    """The catalog's full listing: the product-category pairs."""
    return listing.full_listing(*_tables(spark, root))


def uncategorized_products(spark: SparkSession, root: str) -> DataFrame:
    """Sorted names of products without links, written as a table and read back in order."""
    out = run_folder(spark, "uncategorized_products")
    jobs.write_uncategorized(load_products(spark, root), load_links(spark, root), out)
    return jobs.read_sorted_names(spark, out)


def categorized_pairs(spark: SparkSession, root: str) -> DataFrame:
    return listing.categorized_pairs(*_tables(spark, root))


def categorized_products(spark: SparkSession, root: str) -> DataFrame:
    return listing.categorized_products(*_tables(spark, root))


def unresolved_pairs(spark: SparkSession, root: str) -> DataFrame:
    return listing.unresolved_pairs(*_tables(spark, root))


def pairs_preview(spark: SparkSession, root: str) -> DataFrame:
    return listing.pairs_preview(*_tables(spark, root))


def uncategorized_preview(spark: SparkSession, root: str) -> DataFrame:
    return listing.uncategorized_preview(load_products(spark, root), load_links(spark, root))


def new_product_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The listing of the new listings alone, before they are appended."""
    return listing.product_category_pairs(load_new_products(spark, root), load_categories(spark, root), load_links(spark, root))


def uncategorized_new_products(spark: SparkSession, root: str) -> DataFrame:
    return listing.uncategorized_products(load_new_products(spark, root), load_links(spark, root))


#: A parts database read as a catalog: parts are products, suppliers categories, and line items links.
PARTS_AS_CATALOG = {
    "products": ("part", {"product_id": "p_partkey", "product_name": "p_name"}),
    "categories": ("supplier", {"category_id": "s_suppkey", "category_name": "s_name"}),
    "product_categories": ("lineitem", {"product_id": "l_partkey", "category_id": "l_suppkey"}),
}


def import_mapped_catalog(
    spark: SparkSession, root: str, mapping: Mapping[str, tuple[str, Mapping[str, str]]] = PARTS_AS_CATALOG
) -> DataFrame:
    """Write a catalog stored under other names as a catalog store, and return its product-category listing."""
    out = run_folder(spark, "import_catalog")
    imported = load_mapped_catalog(spark, root, mapping)
    written = []
    for table, df in ((PRODUCTS_TABLE, imported.products), (CATEGORIES_TABLE, imported.categories), (LINKS_TABLE, imported.links)):
        write_table(df, table_path(out, table))
        written.append(read_written(spark, table_path(out, table), df.schema))
    return listing.full_listing(*written)


# Summaries ------------------------------------------------------------------


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    return summaries.category_counts(*_tables(spark, root))


def sql_over_views(spark: SparkSession, root: str) -> DataFrame:
    """Categories per product, answered with SQL text over registered views."""
    return category_counts_sql(spark, load_catalog(spark, root))


def category_lists(spark: SparkSession, root: str) -> DataFrame:
    return summaries.category_lists(*_tables(spark, root))


def top_products_by_category_count(spark: SparkSession, root: str) -> DataFrame:
    return summaries.top_products_by_category_count(*_tables(spark, root))


def category_lists_preview(spark: SparkSession, root: str) -> DataFrame:
    return summaries.category_lists_preview(*_tables(spark, root))


def products_with_zero_categories(spark: SparkSession, root: str) -> DataFrame:
    return summaries.products_with_zero_categories(*_tables(spark, root))


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    return summaries.table_counts(*_tables(spark, root))


def coverage_stats(spark: SparkSession, root: str) -> DataFrame:
    return summaries.coverage_stats(*_tables(spark, root))


def approx_coverage_stats(spark: SparkSession, root: str) -> DataFrame:
    return summaries.approx_coverage_stats(*_tables(spark, root))


def categorized_product_count(spark: SparkSession, root: str) -> DataFrame:
    return summaries.categorized_product_count(*_tables(spark, root))


def approx_categorized_product_count(spark: SparkSession, root: str) -> DataFrame:
    return summaries.approx_categorized_product_count(*_tables(spark, root))


def link_quality_counts(spark: SparkSession, root: str) -> DataFrame:
    return summaries.link_quality_counts(*_tables(spark, root))


# Profiles -------------------------------------------------------------------


def category_product_counts(spark: SparkSession, root: str) -> DataFrame:
    """Product rows per category, largest first."""
    return profiles.category_product_counts(*_tables(spark, root))


def duplicate_product_names(spark: SparkSession, root: str) -> DataFrame:
    """Names shared by several product ids."""
    return profiles.duplicate_product_names(load_products(spark, root))


def category_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Category rows whose name differs from another only in case or blanks."""
    return profiles.category_name_variants(load_categories(spark, root))


def known_id_listings(spark: SparkSession, root: str) -> DataFrame:
    """New listings whose id is already listed, flagged when renamed."""
    return profiles.known_id_listings(load_products(spark, root), load_new_products(spark, root))


def related_categories(spark: SparkSession, root: str) -> DataFrame:
    """For each category, the twenty others that share most of its products."""
    return related.related_categories(*_tables(spark, root))


def suggest_categories(spark: SparkSession, root: str) -> DataFrame:
    """For each product without a link, the category that most products of the same title are in."""
    found = related.suggest_categories(*_tables(short_task_session(spark, root), root))
    write_table(found, out := run_folder(spark, "suggest_categories"))
    return read_written(spark, out, found.schema)


def match_new_listings(spark: SparkSession, root: str) -> DataFrame:
    """For each new listing, the stored product with the most similar title under another id."""
    return matching.match_new_listings(load_products(spark, root), load_new_products(spark, root))


def similar_titles(spark: SparkSession, root: str) -> DataFrame:
    """Product titles one or two typing errors apart, with the number of products under each."""
    return misspelt.similar_titles(load_products(spark, root))


def frequent_category_sets(spark: SparkSession, root: str) -> DataFrame:
    """The sets of categories that many products have in common."""
    return category_sets.frequent_category_sets(*_tables(spark, root))


#: Line items read as dated links of parts to suppliers.
DATED_LINKS_SCHEMA = "product_id BIGINT, category_id BIGINT, linked_on TIMESTAMP_NTZ"
SHIPPED_LINKS = ("lineitem", {"product_id": "l_partkey", "category_id": "l_suppkey", "linked_on": "l_shipdate"})


def link_periods(spark: SparkSession, root: str, mapping: tuple[str, Mapping[str, str]] = SHIPPED_LINKS) -> DataFrame:
    """The periods in which each product stayed in one category, from a stored table of dated links."""
    table, stored_as = mapping
    return periods.link_periods(read_table(spark, table_path(root, table), periods.DATED_LINKS_LABEL, DATED_LINKS_SCHEMA, stored_as))


# Upkeep ---------------------------------------------------------------------


def merge_duplicate_categories(spark: SparkSession, root: str) -> DataFrame:
    """Merge categories of the same name and return the links to the surviving ones."""
    out, session = run_folder(spark, "merge_duplicate_categories"), short_task_session(spark, root)
    links = merging.merge_duplicate_categories(load_categories(session, root), load_links(session, root), out)
    return read_written(spark, f"{out}/product_categories", links.schema)


def category_pages(spark: SparkSession, root: str) -> DataFrame:
    """Each category's products as written pages of twenty."""
    return pages.publish_category_pages(*_tables(spark, root), run_folder(spark, "category_pages"))


def listing_changes(spark: SparkSession, root: str) -> DataFrame:
    """What changes in the listing when the new listings replace stored products of the same id."""
    out, session = run_folder(spark, "listing_changes"), short_task_session(spark, root)
    catalog, new = load_catalog(session, root), load_new_products(session, root)
    changes.replace_products(catalog.products, new, catalog.categories, catalog.links, out)
    return read_written(spark, f"{out}/listing/1-replaced", changes.CHANGES_SCHEMA)


# Appends --------------------------------------------------------------------


def append_products(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Write one product table of the stored products and the new listings, and return it.

    Given the ``work`` folder of an earlier run, it resumes there.
    """
    work = work or run_folder(spark, "append_products")
    stored, new = (stream_source_path(table_path(root, table)) for table in (PRODUCTS_TABLE, NEW_PRODUCTS_TABLE))
    return jobs.append_new_listings(spark, stored, new, f"{work}/products", f"{work}/checkpoint")


def pairs_after_append(spark: SparkSession, root: str) -> DataFrame:
    """The listing over the grown product table, written as a table and read back in order."""
    rows = listing.listing_rows(*_grown(short_task_session(spark, root), root))
    write_table(rows.select(*listing.PAIR_COLUMNS), out := run_folder(spark, "pairs_after_append"))
    return jobs.read_sorted_pairs(spark, out)


def uncategorized_after_append(spark: SparkSession, root: str) -> DataFrame:
    """Names in the grown product table without links, written as a table and read back in order."""
    out, session = run_folder(spark, "uncategorized_after_append"), short_task_session(spark, root)
    jobs.write_uncategorized(_grown_products(session, root), load_links(session, root), out)
    return jobs.read_sorted_names(spark, out)


def category_lists_after_append(spark: SparkSession, root: str) -> DataFrame:
    return summaries.category_lists(*_grown(spark, root))


def category_counts_after_append(spark: SparkSession, root: str) -> DataFrame:
    return summaries.category_counts(*_grown(spark, root))


def coverage_after_append(spark: SparkSession, root: str) -> DataFrame:
    return summaries.coverage_stats(*_grown(spark, root))


def catalog_demo_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the full catalog report into a new folder and return its final coverage row."""
    catalog = load_catalog(spark, root)
    return catalog_report(catalog, load_new_products(spark, root), run_folder(spark, "catalog_report"))


# Streams --------------------------------------------------------------------
# Each takes the ``work`` folder of an earlier run to resume it; without one it starts afresh.


def stream_append_products(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream products and new listings into one growing product table and return it."""
    return append_products(spark, root, work or run_folder(spark, "stream_append_products"))


def stream_publish_catalog(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the new listings into the product table and return the catalog published from it."""
    tables = _tables(spark, root)
    work = work or run_folder(spark, "stream_publish_catalog")
    arrivals = _arrivals(spark, root, PRODUCTS_SCHEMA, NEW_PRODUCTS_TABLE)
    stream_append.start_product_append(arrivals, f"{work}/arrived", f"{work}/checkpoint").awaitTermination()
    return publish.publish_catalog(*tables, f"{work}/arrived", work)


def stream_new_product_pairs(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the new listings through the listing and return every emitted pair."""
    categories, links = load_categories(spark, root), load_links(spark, root)
    work = work or run_folder(spark, "stream_new_product_pairs")
    arrivals = _arrivals(spark, root, PRODUCTS_SCHEMA, NEW_PRODUCTS_TABLE)
    query = listings.start_pairs_stream(arrivals, categories, links, f"{work}/pairs", f"{work}/checkpoint")
    query.awaitTermination()
    return read_written(spark, f"{work}/pairs", jobs.PAIRS_SCHEMA)


def stream_uncategorized_arrivals(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the new listings and return the names reported as uncategorized."""
    links = load_links(spark, root)
    work = work or run_folder(spark, "stream_uncategorized_arrivals")
    arrivals = _arrivals(spark, root, PRODUCTS_SCHEMA, NEW_PRODUCTS_TABLE)
    query = listings.start_uncategorized_stream(arrivals, links, f"{work}/names", f"{work}/checkpoint")
    query.awaitTermination()
    return read_written(spark, f"{work}/names", jobs.NAMES_SCHEMA)


def _tally_links(spark: SparkSession, root: str, work: str | None = None) -> tuple[DataFrame, DataFrame]:
    products, categories = load_products(spark, root), load_categories(spark, root)
    work = work or run_folder(spark, "link_tally")
    arrivals = _arrivals(spark, root, LINKS_SCHEMA, LINKS_TABLE)
    link_tally.start_link_tally(arrivals, categories, f"{work}/tally", f"{work}/checkpoint").awaitTermination()
    return products, link_tally.current_tally(spark, f"{work}/tally")


def stream_category_counts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the links through the tally and return the current per-product counts."""
    return link_tally.tallied_category_counts(*_tally_links(spark, root, work))


def stream_link_quality_counts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the links through the pair tally and return the current link-table profile."""
    products, categories = load_products(spark, root), load_categories(spark, root)
    work = work or run_folder(spark, "pair_tally")
    arrivals = _arrivals(spark, root, LINKS_SCHEMA, LINKS_TABLE)
    link_tally.start_pair_tally(arrivals, f"{work}/tally", f"{work}/checkpoint").awaitTermination()
    return link_tally.tallied_link_quality(products, categories, link_tally.current_pair_tally(spark, f"{work}/tally"))


def stream_coverage_stats(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the links through the tally and return the current coverage."""
    return link_tally.tallied_coverage(*_tally_links(spark, root, work))
