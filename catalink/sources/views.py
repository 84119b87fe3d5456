"""Named views for ad-hoc SQL over a catalog.

Operators never register views on their own (that would clobber a caller's
views and race between threads); this module does it on request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalink.sources.catalog import CATEGORIES_TABLE, LINKS_TABLE, PRODUCTS_TABLE, Catalog

# Spark SQL over the three views: named categories per product, largest first.
# Links are reduced to one count per product and categories to one named-row
# count per id before the joins, so repeated keys are combined map-side and the
# product side is joined against at most one row per id. Products with a NULL id
# match nothing and bypass the join.
CATEGORY_COUNTS_SPARK_SQL = """
WITH named_rows AS (
  SELECT category_id, count(category_name) AS named_rows
  FROM categories
  WHERE category_id IS NOT NULL
  GROUP BY category_id
),
link_counts AS (
  SELECT pc.product_id, sum(n.named_rows) AS named_links
  FROM product_categories pc
  JOIN named_rows n ON pc.category_id = n.category_id
  WHERE pc.product_id IS NOT NULL
  GROUP BY pc.product_id
),
product_groups AS (
  SELECT product_id, product_name, count(*) AS product_rows
  FROM products
  GROUP BY product_id, product_name
)
SELECT product_name, category_count FROM (
  SELECT g.product_id, g.product_name,
         g.product_rows * coalesce(lc.named_links, 0) AS category_count
  FROM product_groups g
  LEFT JOIN link_counts lc ON g.product_id = lc.product_id
  WHERE g.product_id IS NOT NULL
  UNION ALL
  SELECT product_id, product_name, CAST(0 AS BIGINT) AS category_count
  FROM product_groups
  WHERE product_id IS NULL
)
ORDER BY category_count DESC, product_name, product_id
"""


def register_views(catalog: Catalog) -> None:
    """Expose the catalog as temp views ``products``, ``categories`` and ``product_categories``."""
    catalog.products.createOrReplaceTempView(PRODUCTS_TABLE)
    catalog.categories.createOrReplaceTempView(CATEGORIES_TABLE)
    catalog.links.createOrReplaceTempView(LINKS_TABLE)


def category_counts_sql(spark: SparkSession, catalog: Catalog) -> DataFrame:
    """Register the catalog views and answer categories-per-product with SQL text."""
    register_views(catalog)
    return spark.sql(CATEGORY_COUNTS_SPARK_SQL)
