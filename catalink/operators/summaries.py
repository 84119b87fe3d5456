"""Per-product summaries and catalog statistics.

Every summary is planned so that repeated keys are combined before they are
shuffled:

* the link side is reduced to one row per product id (a count, or a short list
  of ``(category name, multiplicity)`` entries whose length is bounded by the
  category reference table, never by the number of links);
* the product side is reduced to one row per distinct ``(product_id,
  product_name)`` with its row count, since an exactly repeated product row
  multiplies its group's count;
* products with a NULL id match no link and are handled without a join.

The product groups then meet at most one link row per id, so no join fans out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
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
    project,
)
from catalink.functions.scalars import percent
from catalink.operators.joins import ProbedTable, distinct_keys, keyed, unkeyed
from catalink.operators.listing import (
    PREVIEW_ROWS,
    categorized_products,
    named_product_ids,
    probe_categories,
)

CATEGORY_COUNT = "category_count"
CATEGORIES = "categories"

# Relative standard deviation of the distinct-count sketches. At 1.25% the
# estimates stay well inside a 5% relative error.
APPROX_RSD = 0.0125

# Reference SQL (DuckDB dialect) over views named like the tables.
TABLE_COUNTS_SQL = """
SELECT (SELECT count(*) FROM products) AS n_products,
       (SELECT count(*) FROM categories) AS n_categories,
       (SELECT count(*) FROM product_categories) AS n_links
"""

COVERAGE_STATS_SQL = """
WITH tagged AS (
  SELECT DISTINCT p.product_name
  FROM products p
  JOIN product_categories pc ON p.product_id = pc.product_id
  JOIN categories c ON pc.category_id = c.category_id
  WHERE c.category_name IS NOT NULL
),
lone AS (
  SELECT DISTINCT p.product_name
  FROM products p
  WHERE NOT EXISTS (
    SELECT 1 FROM product_categories pc WHERE pc.product_id = p.product_id)
),
counts AS (
  SELECT (SELECT count(*) FROM products) AS total_products,
         (SELECT count(*) FROM tagged) AS with_categories,
         (SELECT count(*) FROM lone) AS without_categories
)
SELECT total_products, with_categories, without_categories,
       CAST(with_categories AS DOUBLE) / nullif(total_products, 0) * 100 AS coverage_pct
FROM counts
"""

CATEGORIZED_PRODUCT_COUNT_SQL = """
SELECT count(*) AS with_categories FROM (
  SELECT DISTINCT p.product_name
  FROM products p
  JOIN product_categories pc ON p.product_id = pc.product_id
  JOIN categories c ON pc.category_id = c.category_id
  WHERE c.category_name IS NOT NULL
)
"""

LINK_QUALITY_COUNTS_SQL = """
SELECT count(*) AS n_links,
       count(*) - (SELECT count(*) FROM (
           SELECT DISTINCT product_id, category_id FROM product_categories)) AS repeated_links,
       count(*) FILTER (WHERE pc.product_id IS NULL) AS null_product_id,
       count(*) FILTER (WHERE pc.category_id IS NULL) AS null_category_id,
       count(*) FILTER (WHERE pc.product_id IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM products p WHERE p.product_id = pc.product_id)) AS unknown_product_links,
       count(*) FILTER (WHERE pc.category_id IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM categories c WHERE c.category_id = pc.category_id)) AS unknown_category_links
FROM product_categories pc
"""


def _checked(products: DataFrame, categories: DataFrame, links: DataFrame):
    """Check and project the inputs; the categories come back probed for broadcast."""
    check_catalog(products, categories, links)
    return (
        project(products, PRODUCT_COLUMNS),
        probe_categories(categories),
        project(links, LINK_COLUMNS),
    )


def _product_groups(products: DataFrame) -> DataFrame:
    """One row per distinct (product_id, product_name) with a non-NULL id and its row count."""
    return keyed(products, PRODUCT_ID).groupBy(PRODUCT_ID, PRODUCT_NAME).agg(
        F.count(F.lit(1)).alias("product_rows")
    )


def _unlinkable_groups(products: DataFrame) -> DataFrame:
    """Distinct (NULL id, product_name) groups, which never match a link."""
    return unkeyed(products, PRODUCT_ID).select(PRODUCT_ID, PRODUCT_NAME).distinct()


def named_link_counts(links: DataFrame, categories: ProbedTable) -> DataFrame:
    """Per product id, the number of (link row, named category row) combinations.

    Categories are first reduced to a named-row count per id, so the links are
    joined against one row per category id and nothing fans out.
    """
    per_category = (
        keyed(categories.df, CATEGORY_ID)
        .groupBy(CATEGORY_ID)
        .agg(F.count(CATEGORY_NAME).alias("named_rows"))
        .where(F.col("named_rows") > 0)
    )
    return (
        keyed(links, PRODUCT_ID)
        .join(categories.side(per_category), CATEGORY_ID, "inner")
        .groupBy(PRODUCT_ID)
        .agg(F.sum("named_rows").alias("named_links"))
    )


def counts_for_products(products: DataFrame, named_counts: DataFrame) -> DataFrame:
    """Per-product counts from per-id named-link counts, with the id and group size kept.

    ``products`` has the product contract columns; ``named_counts`` has one row
    per product id with its ``named_links``. Columns: product_id, product_name,
    product_rows, category_count.
    """
    present = _product_groups(products).join(named_counts, PRODUCT_ID, "left").select(
        PRODUCT_ID,
        PRODUCT_NAME,
        "product_rows",
        (F.col("product_rows") * F.coalesce(F.col("named_links"), F.lit(0))).cast("bigint").alias(CATEGORY_COUNT),
    )
    absent = _unlinkable_groups(products).select(
        PRODUCT_ID,
        PRODUCT_NAME,
        F.lit(None).cast("bigint").alias("product_rows"),
        F.lit(0).cast("bigint").alias(CATEGORY_COUNT),
    )
    return present.unionByName(absent)


def _count_rows(products: DataFrame, categories: DataFrame, links: DataFrame) -> DataFrame:
    products, categories, links = _checked(products, categories, links)
    return counts_for_products(products, named_link_counts(links, categories))


def category_count_rows(products: DataFrame, categories: DataFrame, links: DataFrame) -> DataFrame:
    """Unsorted per-product counts with the id kept: product_id, product_name, category_count."""
    return _count_rows(products, categories, links).drop("product_rows")


def _by_count(rows: DataFrame) -> DataFrame:
    return rows.orderBy(
        F.col(CATEGORY_COUNT).desc(),
        F.col(PRODUCT_NAME).asc_nulls_first(),
        F.col(PRODUCT_ID).asc_nulls_first(),
    )


def category_counts(products: DataFrame, categories: DataFrame, links: DataFrame) -> DataFrame:
    """Number of named categories per product, largest first.

    One row per distinct (product_id, product_name); the id is not returned, so
    two rows may share a name. Repeated links count each time and an exactly
    repeated product row doubles its count; no named category gives 0.
    """
    return _by_count(category_count_rows(products, categories, links)).select(PRODUCT_NAME, CATEGORY_COUNT)


def top_products_by_category_count(
    products: DataFrame, categories: DataFrame, links: DataFrame, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """The products with the most named categories, ties broken by name (a top-k)."""
    return _by_count(category_count_rows(products, categories, links)).limit(rows).select(
        PRODUCT_NAME, CATEGORY_COUNT
    )


def products_with_zero_categories(products: DataFrame, categories: DataFrame, links: DataFrame) -> DataFrame:
    """Product groups whose category count is zero, sorted by name.

    A count is zero exactly when no link of the id reaches a named category, so
    the plan is an anti join against the distinct ids of named links.
    """
    products, categories, links = _checked(products, categories, links)
    named_ids = named_product_ids(links, categories)
    zero = (
        _product_groups(products)
        .join(named_ids, PRODUCT_ID, "left_anti")
        .select(PRODUCT_ID, PRODUCT_NAME)
        .unionByName(_unlinkable_groups(products))
    )
    return (
        zero.orderBy(F.col(PRODUCT_NAME).asc_nulls_first(), F.col(PRODUCT_ID).asc_nulls_first())
        .select(PRODUCT_NAME, F.lit(0).cast("bigint").alias(CATEGORY_COUNT))
    )


def _category_entries(links: DataFrame, categories: ProbedTable) -> DataFrame:
    """Per product id: the named-link count and ``(category_name, times)`` entries.

    Links are first combined map-side into one row per (product id, category
    id) with a multiplicity; only those pairs meet the (broadcast) category
    names. A hot product is spread over its category ids in that shuffle, and
    the list kept per product is bounded by the number of category rows, not by
    the number of its links.
    """
    pairs = (
        keyed(keyed(links, PRODUCT_ID), CATEGORY_ID)
        .groupBy(PRODUCT_ID, CATEGORY_ID)
        .agg(F.count(F.lit(1)).alias("times"))
    )
    named = keyed(categories.df, CATEGORY_ID).where(F.col(CATEGORY_NAME).isNotNull())
    return (
        pairs.join(categories.side(named), CATEGORY_ID, "inner")
        .groupBy(PRODUCT_ID)
        .agg(
            F.sum("times").alias("named_links"),
            F.collect_list(F.struct(CATEGORY_NAME, "times")).alias("entries"),
        )
    )


def _expand_entries(product_rows: Column) -> Column:
    """The category names of one product group, each repeated as often as it was joined."""
    expanded = F.flatten(
        F.transform(
            F.array_sort(F.col("entries")),
            lambda e: F.array_repeat(e[CATEGORY_NAME], (e["times"] * product_rows).cast("int")),
        )
    )
    return F.coalesce(expanded, F.array().cast("array<string>")).alias(CATEGORIES)


def _list_rows(groups: DataFrame, entries: DataFrame) -> DataFrame:
    rows = F.col("product_rows")
    return groups.join(entries, PRODUCT_ID, "left").select(
        PRODUCT_ID,
        PRODUCT_NAME,
        (rows * F.coalesce(F.col("named_links"), F.lit(0))).cast("bigint").alias(CATEGORY_COUNT),
        _expand_entries(rows),
    )


def category_list_rows(products: DataFrame, categories: DataFrame, links: DataFrame) -> DataFrame:
    """Unsorted per-product counts and name lists with the id kept."""
    products, categories, links = _checked(products, categories, links)
    entries = _category_entries(links, categories)
    present = _list_rows(_product_groups(products), entries)
    absent = _unlinkable_groups(products).select(
        PRODUCT_ID,
        PRODUCT_NAME,
        F.lit(0).cast("bigint").alias(CATEGORY_COUNT),
        F.array().cast("array<string>").alias(CATEGORIES),
    )
    return present.unionByName(absent)


def category_lists(products: DataFrame, categories: DataFrame, links: DataFrame) -> DataFrame:
    """Per product, the number and list of its category names.

    The list holds one element per counted row (its length equals the count),
    sorted by name; no categories gives 0 and an empty list. Rows are sorted by
    count descending, then name.
    """
    return _by_count(category_list_rows(products, categories, links)).select(
        PRODUCT_NAME, CATEGORY_COUNT, CATEGORIES
    )


def category_lists_preview(
    products: DataFrame, categories: DataFrame, links: DataFrame, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """The first rows of :func:`category_lists`.

    The top rows are chosen from the counts alone; name lists are then built
    only for those few products, whose links are picked out with a broadcast
    semi join (the top-k has at most ``rows`` rows, so both broadcasts are
    bounded).
    """
    products, categories, links = _checked(products, categories, links)
    top = _by_count(counts_for_products(products, named_link_counts(links, categories))).limit(rows)
    wanted = F.broadcast(keyed(top.select(PRODUCT_ID), PRODUCT_ID))
    entries = _category_entries(links.join(wanted, PRODUCT_ID, "left_semi"), categories)
    listed = top.join(F.broadcast(entries), PRODUCT_ID, "left").select(
        PRODUCT_ID,
        PRODUCT_NAME,
        CATEGORY_COUNT,
        _expand_entries(F.col("product_rows")),
    )
    return _by_count(listed).select(PRODUCT_NAME, CATEGORY_COUNT, CATEGORIES)


def table_counts(products: DataFrame, categories: DataFrame, links: DataFrame) -> DataFrame:
    """Stored row counts of the three tables, as one row.

    The two other counts are scalar subqueries, so the row is built without a
    join and each table is counted by its own map-side aggregate.
    """
    check_catalog(products, categories, links)
    products = project(products, PRODUCT_COLUMNS)
    categories = project(categories, CATEGORY_COLUMNS)
    links = project(links, LINK_COLUMNS)
    return products.agg(F.count(F.lit(1)).alias("n_products")).select(
        "n_products",
        categories.agg(F.count(F.lit(1))).scalar().alias("n_categories"),
        links.agg(F.count(F.lit(1))).scalar().alias("n_links"),
    )


def _link_flags(links: DataFrame, categories: ProbedTable) -> DataFrame:
    """Per linked product id: whether any of its links reaches a named category."""
    has_name = (
        keyed(categories.df, CATEGORY_ID)
        .groupBy(CATEGORY_ID)
        .agg(F.bool_or(F.col(CATEGORY_NAME).isNotNull()).alias("has_name"))
    )
    return (
        keyed(links, PRODUCT_ID)
        .join(categories.side(has_name), CATEGORY_ID, "left")
        .groupBy(PRODUCT_ID)
        .agg(F.bool_or(F.coalesce(F.col("has_name"), F.lit(False))).alias("named"))
    )


def flag_products(products: DataFrame, flags: DataFrame) -> DataFrame:
    """Every product row with two flags, from per-id link flags.

    ``flags`` has one row per linked product id with a boolean ``named``.
    ``named`` marks a product linked to a named category, ``unlinked`` one whose
    id matches no link row. Columns: product_name, named, unlinked.
    """
    present = keyed(products, PRODUCT_ID).join(flags.select(PRODUCT_ID, "named"), PRODUCT_ID, "left").select(
        PRODUCT_NAME,
        F.coalesce(F.col("named"), F.lit(False)).alias("named"),
        F.col("named").isNull().alias("unlinked"),
    )
    absent = unkeyed(products, PRODUCT_ID).select(
        PRODUCT_NAME, F.lit(False).alias("named"), F.lit(True).alias("unlinked")
    )
    return present.unionByName(absent)


def flagged_products(products: DataFrame, categories: DataFrame, links: DataFrame) -> DataFrame:
    """Every product row with its ``named`` and ``unlinked`` flags."""
    products, categories, links = _checked(products, categories, links)
    return flag_products(products, _link_flags(links, categories))


def _with_percent(stats: DataFrame) -> DataFrame:
    return stats.select(
        "total_products",
        "with_categories",
        "without_categories",
        percent(F.col("with_categories"), F.col("total_products")).alias("coverage_pct"),
    )


def coverage_from_flags(flagged: DataFrame) -> DataFrame:
    """Coverage statistics from flagged product rows (see :func:`flag_products`)."""
    names = flagged.groupBy(PRODUCT_NAME).agg(
        F.count(F.lit(1)).alias("rows"),
        F.bool_or("named").alias("named"),
        F.bool_or("unlinked").alias("unlinked"),
    )
    stats = names.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_products"),
        F.count_if(F.col("named")).alias("with_categories"),
        F.count_if(F.col("unlinked")).alias("without_categories"),
    )
    return _with_percent(stats)


def coverage_stats(products: DataFrame, categories: DataFrame, links: DataFrame) -> DataFrame:
    """Catalog coverage as one row.

    ``total_products`` counts product rows; ``with_categories`` and
    ``without_categories`` count distinct names (NULL is one name), so the three
    need not add up and names shared by many products understate coverage.
    ``coverage_pct`` is ``with_categories / total_products * 100``, unrounded,
    NULL for an empty catalog.

    One pass: links are reduced to a flag per product id, products are joined
    to it once, and only then are names grouped.
    """
    return coverage_from_flags(flagged_products(products, categories, links))


def approx_coverage_stats(
    products: DataFrame, categories: DataFrame, links: DataFrame, rsd: float = APPROX_RSD
) -> DataFrame:
    """:func:`coverage_stats` with sketch-based distinct name counts.

    The names are never shuffled: each task builds HyperLogLog sketches that
    are merged into the single result row. The total stays exact.
    """
    stats = flagged_products(products, categories, links).agg(
        F.count(F.lit(1)).alias("total_products"),
        F.approx_count_distinct(F.when(F.col("named"), F.col(PRODUCT_NAME)), rsd).alias("with_categories"),
        F.approx_count_distinct(F.when(F.col("unlinked"), F.col(PRODUCT_NAME)), rsd).alias(
            "without_categories"
        ),
    )
    return _with_percent(stats)


def categorized_product_count(products: DataFrame, categories: DataFrame, links: DataFrame) -> DataFrame:
    """The number of distinct product names with a named category (NULL is one name)."""
    return categorized_products(products, categories, links).agg(
        F.count(F.lit(1)).alias("with_categories")
    )


def approx_categorized_product_count(
    products: DataFrame, categories: DataFrame, links: DataFrame, rsd: float = APPROX_RSD
) -> DataFrame:
    """Estimate of :func:`categorized_product_count` without shuffling names."""
    products, categories, links = _checked(products, categories, links)
    ids = named_product_ids(links, categories)
    return (
        keyed(products, PRODUCT_ID)
        .join(ids, PRODUCT_ID, "left_semi")
        .agg(F.approx_count_distinct(PRODUCT_NAME, rsd).alias("with_categories"))
    )


def link_quality_counts(products: DataFrame, categories: DataFrame, links: DataFrame) -> DataFrame:
    """Profile of the link table as one row.

    Links are first reduced to distinct (product_id, category_id) pairs with a
    multiplicity, which gives the repeat count and makes the reference checks
    run once per pair instead of once per row.
    """
    products, categories, links = _checked(products, categories, links)
    pairs = links.groupBy(PRODUCT_ID, CATEGORY_ID).agg(F.count(F.lit(1)).alias("rows"))
    return link_quality_from_pairs(pairs, products, categories)


def link_quality_from_pairs(pairs: DataFrame, products: DataFrame, categories: ProbedTable) -> DataFrame:
    """The link profile from distinct (product_id, category_id) pairs and their row counts ``rows``."""
    known_products = distinct_keys(products, PRODUCT_ID).withColumn("known_product", F.lit(True))
    known_categories = distinct_keys(categories.df, CATEGORY_ID).withColumn("known_category", F.lit(True))
    checked = (
        keyed(pairs, PRODUCT_ID)
        .join(known_products, PRODUCT_ID, "left")
        .unionByName(unkeyed(pairs, PRODUCT_ID).withColumn("known_product", F.lit(None).cast("boolean")))
        .join(categories.side(known_categories), CATEGORY_ID, "left")
    )
    rows = F.col("rows")

    def total(condition: Column | None = None) -> Column:
        value = rows if condition is None else F.when(condition, rows)
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")

    pid, cid = F.col(PRODUCT_ID), F.col(CATEGORY_ID)
    return checked.agg(
        total().alias("n_links"),
        (total() - F.count(F.lit(1))).alias("repeated_links"),
        total(pid.isNull()).alias("null_product_id"),
        total(cid.isNull()).alias("null_category_id"),
        total(pid.isNotNull() & F.col("known_product").isNull()).alias("unknown_product_links"),
        total(cid.isNotNull() & F.col("known_category").isNull()).alias("unknown_category_links"),
    )
