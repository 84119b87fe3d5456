"""Product-category listings and the name lists derived from them.

The listing answers "which categories does each product have": one row per
product row, fanned out over its link rows and then over the category rows of
each link, with a NULL category for a product without links, for a link whose
category is NULL or unknown, and for a category without a name. Nothing is
deduplicated, links to unlisted products never appear, and names are returned
exactly as stored.

Plan shape. The left outer join ``products -> links -> categories`` is
re-associated and split into three branches that are unioned:

* matched rows: products with an id, inner-joined to links that were first
  resolved against the (size-checked, broadcast) category table. Both sides of
  an inner sort-merge join can be split by adaptive execution when one product
  id is hot, which a left outer join does not allow for its right side.
* unlinked products: an anti join against the distinct linked ids, which are
  combined map-side so a hot id costs one row per map task.
* products with a NULL id, which match nothing and skip the shuffle entirely.

Sorted results add the ids as trailing sort keys: ties on the names are then
split across range partitions instead of landing in one task, and the order on
the names is unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.functions.contracts import (
    CATEGORY_COLUMNS,
    CATEGORY_ID,
    CATEGORY_NAME,
    LINK_COLUMNS,
    PRODUCT_COLUMNS,
    PRODUCT_ID,
    PRODUCT_NAME,
    check_catalog,
    check_products_and_links,
    project,
)
from catalink.operators.joins import ProbedTable, distinct_keys, keyed, unkeyed

PREVIEW_ROWS = 20

PAIR_COLUMNS = (PRODUCT_NAME, CATEGORY_NAME)
LISTING_COLUMNS = (PRODUCT_ID, PRODUCT_NAME, CATEGORY_ID, CATEGORY_NAME)

_probed_categories: WeakKeyDictionary[DataFrame, ProbedTable] = WeakKeyDictionary()


def probe_categories(categories: DataFrame) -> ProbedTable:
    """The category table, projected and probed once for broadcast.

    A DataFrame always reads the files it listed when it was created, so the
    probe is remembered for as long as the caller keeps the same DataFrame:
    operators applied to one catalog probe its categories once.
    """
    probed = _probed_categories.get(categories)
    if probed is None:
        probed = ProbedTable.probe(project(categories, CATEGORY_COLUMNS))
        _probed_categories[categories] = probed
    return probed


def resolved_links(links: DataFrame, categories: ProbedTable) -> DataFrame:
    """Links with a product id, fanned out over the category rows of their id.

    A link whose category id is NULL or unknown keeps one row with a NULL name.
    Columns: product_id, category_id, category_name.
    """
    lookup = categories.side(keyed(categories.df, CATEGORY_ID))
    return keyed(links, PRODUCT_ID).join(lookup, CATEGORY_ID, "left").select(
        PRODUCT_ID, CATEGORY_ID, CATEGORY_NAME
    )


def named_links(links: DataFrame, categories: ProbedTable) -> DataFrame:
    """Links resolved to a named category: one row per (link row, named category row)."""
    named = keyed(categories.df, CATEGORY_ID).where(F.col(CATEGORY_NAME).isNotNull())
    return (
        keyed(links, PRODUCT_ID)
        .join(categories.side(named), CATEGORY_ID, "inner")
        .select(PRODUCT_ID, CATEGORY_ID, CATEGORY_NAME)
    )


def named_product_ids(links: DataFrame, categories: ProbedTable) -> DataFrame:
    """Distinct product ids with at least one link to a named category.

    A semi join against the named category ids: links are only tested, never
    fanned out over category rows, and repeats combine map-side in the
    distinct.
    """
    named_ids = keyed(categories.df, CATEGORY_ID).where(F.col(CATEGORY_NAME).isNotNull()).select(CATEGORY_ID)
    return (
        keyed(links, PRODUCT_ID)
        .join(categories.side(named_ids), CATEGORY_ID, "left_semi")
        .select(PRODUCT_ID)
        .distinct()
    )


@dataclass(frozen=True)
class LinkIndex:
    """The link side of the listing: links resolved to category names, and the
    distinct linked product ids. Many product tables (or stream batches) can be
    listed against one index."""

    resolved: DataFrame
    linked_ids: DataFrame


def link_index(links: DataFrame, categories: ProbedTable) -> LinkIndex:
    """The link side of the listing for ``links`` (contract columns) and the probed categories."""
    return LinkIndex(resolved_links(links, categories), distinct_keys(links, PRODUCT_ID))


def _unlinked_rows(products: DataFrame, linked_ids: DataFrame) -> DataFrame:
    """Product rows without any link row: an anti join plus the NULL-id rows."""
    present = keyed(products, PRODUCT_ID)
    unlinked = present.join(linked_ids, PRODUCT_ID, "left_anti")
    return unlinked.unionByName(unkeyed(products, PRODUCT_ID))


def listing_rows(
    products: DataFrame,
    categories: DataFrame,
    links: DataFrame,
    index: LinkIndex | None = None,
) -> DataFrame:
    """The unsorted listing with ids kept: product_id, product_name, category_id, category_name.

    ``index`` may carry the link side already prepared (see :class:`LinkIndex`),
    so a caller that lists many batches against the same links builds it once.
    """
    check_catalog(products, categories, links)
    products = project(products, PRODUCT_COLUMNS)
    index = index or link_index(project(links, LINK_COLUMNS), probe_categories(categories))

    matched = keyed(products, PRODUCT_ID).join(index.resolved, PRODUCT_ID, "inner")
    unmatched = _unlinked_rows(products, index.linked_ids).select(
        PRODUCT_ID, PRODUCT_NAME, *[F.lit(None).cast(matched.schema[c].dataType).alias(c) for c in (CATEGORY_ID, CATEGORY_NAME)]
    )
    return matched.select(*LISTING_COLUMNS).unionByName(unmatched)


def _sorted_pairs(rows: DataFrame) -> DataFrame:
    return rows.orderBy(
        F.col(PRODUCT_NAME).asc_nulls_first(),
        F.col(CATEGORY_NAME).asc_nulls_first(),
        F.col(PRODUCT_ID).asc_nulls_first(),
        F.col(CATEGORY_ID).asc_nulls_first(),
    ).select(*PAIR_COLUMNS)


def product_category_pairs(products: DataFrame, categories: DataFrame, links: DataFrame) -> DataFrame:
    """Every product name with each of its category names, sorted by both names.

    One NULL-category row stands for each product without a resolvable
    category; repeated rows on any side multiply rows.
    """
    return _sorted_pairs(listing_rows(products, categories, links))


def full_listing(products: DataFrame, categories: DataFrame, links: DataFrame) -> DataFrame:
    """The catalog's full listing: the same result as :func:`product_category_pairs`.

    Despite the name it is not a full outer join: unused categories and links
    to unlisted products never appear.
    """
    return product_category_pairs(products, categories, links)


def categorized_pairs(products: DataFrame, categories: DataFrame, links: DataFrame) -> DataFrame:
    """The rows of the listing that carry a category name, sorted by both names.

    Only the matched branch can produce them, so the plan is two inner joins
    with the name filter pushed into the category side.
    """
    check_catalog(products, categories, links)
    products = project(products, PRODUCT_COLUMNS)
    rows = keyed(products, PRODUCT_ID).join(
        named_links(project(links, LINK_COLUMNS), probe_categories(categories)),
        PRODUCT_ID,
        "inner",
    )
    return _sorted_pairs(rows.select(*LISTING_COLUMNS))


def unresolved_pairs(products: DataFrame, categories: DataFrame, links: DataFrame) -> DataFrame:
    """The rows of the listing that show no category name, sorted by product name.

    They come from products without links, from links whose category is NULL or
    unknown, and from categories without a name; a product can have both such
    rows and named ones, so this is a superset of the uncategorized names.
    """
    rows = listing_rows(products, categories, links).where(F.col(CATEGORY_NAME).isNull())
    return rows.orderBy(
        F.col(PRODUCT_NAME).asc_nulls_first(),
        F.col(PRODUCT_ID).asc_nulls_first(),
        F.col(CATEGORY_ID).asc_nulls_first(),
    ).select(*PAIR_COLUMNS)


def uncategorized_names(products: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct names of products without any link row, unsorted.

    Categories are never read: a product whose links all lead to unknown or
    NULL categories still counts as linked. Names compare exactly and NULL is
    one value.
    """
    check_products_and_links(products, links)
    products = project(products, PRODUCT_COLUMNS)
    links = project(links, LINK_COLUMNS)
    return _unlinked_rows(products, distinct_keys(links, PRODUCT_ID)).select(PRODUCT_NAME).distinct()


def uncategorized_products(products: DataFrame, links: DataFrame) -> DataFrame:
    """Sorted distinct names of products that have no link row at all."""
    return uncategorized_names(products, links).orderBy(F.col(PRODUCT_NAME).asc_nulls_first())


def categorized_products(products: DataFrame, categories: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct names of products with at least one named category (order open).

    A semi join against the distinct ids of named links: no fan-out, and a
    product with many links is tested once.
    """
    check_catalog(products, categories, links)
    products = project(products, PRODUCT_COLUMNS)
    ids = named_product_ids(project(links, LINK_COLUMNS), probe_categories(categories))
    return keyed(products, PRODUCT_ID).join(ids, PRODUCT_ID, "left_semi").select(PRODUCT_NAME).distinct()


def pairs_preview(products: DataFrame, categories: DataFrame, links: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The first rows of the sorted listing, planned as a top-k without a global sort."""
    return product_category_pairs(products, categories, links).limit(rows)


def uncategorized_preview(products: DataFrame, links: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The first names of the sorted uncategorized list."""
    return uncategorized_products(products, links).limit(rows)
