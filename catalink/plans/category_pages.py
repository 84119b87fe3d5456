"""Publishing each category's products as numbered pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalink.functions.contracts import CATEGORY_ID, PRODUCT_COLUMNS, PRODUCT_ID, PRODUCT_NAME, check_catalog, project
from catalink.operators.joins import broadcast_if_small, keyed
from catalink.operators.related import listed_links
from catalink.sources.storage import read_written, write_table

PAGE_SIZE = 20
MOST_SHIFTS = 2_500_000  # short rows, about one for each category, that every task may get
PAGES_SCHEMA = "category_id BIGINT, page BIGINT, position BIGINT, product_id BIGINT, product_name STRING"

CATEGORY_PAGES_SQL = """
WITH named AS (SELECT product_id, max(product_name) AS product_name FROM products WHERE product_id IS NOT NULL GROUP BY 1),
placed AS (
    SELECT category_id, product_id, product_name,
        row_number() OVER (PARTITION BY category_id ORDER BY product_name NULLS FIRST, product_id) AS position
    FROM (SELECT DISTINCT product_id, category_id FROM product_categories) JOIN named USING (product_id)
    WHERE category_id IN (SELECT category_id FROM categories)
)
SELECT category_id, (position - 1) // 20 + 1 AS page, position, product_id, product_name FROM placed
"""


def publish_category_pages(products: DataFrame, categories: DataFrame, links: DataFrame, path: str) -> DataFrame:
    """Write the products of each category, in title order, as pages of twenty under ``path``, and return them.

    Columns: category_id, page and position (both from 1), product_id, product_name. A product with several names goes by the
    greatest, one without a name comes first, and equal names are ordered by product id. Repeated rows count once; rows with a
    NULL id and links to unlisted ids have no place. The table has one folder for each category, so that reading a category reads
    no other.

    A category may hold a third of all products, so none is numbered by a single task: all rows are sorted into ranges and
    numbered where they are, and the rows of a category in earlier ranges are added.
    """
    check_catalog(products, categories, links)
    names = keyed(project(products, PRODUCT_COLUMNS), PRODUCT_ID).groupBy(PRODUCT_ID).agg(F.max(PRODUCT_NAME).alias(PRODUCT_NAME))
    members = listed_links(categories, links).join(names, PRODUCT_ID)
    ordered = members.orderBy(CATEGORY_ID, F.col(PRODUCT_NAME).asc_nulls_first(), PRODUCT_ID)
    numbered = ordered.withColumns({"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    write_table(numbered, f"{path}/ranges")  # rows are numbered from a new start in each range

    ranges = read_written(products.sparkSession, f"{path}/ranges", "product_id BIGINT, category_id BIGINT, product_name STRING, _range INT, _row BIGINT")
    earlier = Window.partitionBy(CATEGORY_ID).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy(CATEGORY_ID, "_range").agg(F.count("*").alias("_rows"), F.min("_row").alias("_first"))
    shift = (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift")
    write_table(sizes.select(CATEGORY_ID, "_range", shift), f"{path}/shifts")  # so that looking at its size does not count all rows again

    shifts = read_written(products.sparkSession, f"{path}/shifts", "category_id BIGINT, _range INT, _shift BIGINT")
    shifts = broadcast_if_small(shifts, max_rows=MOST_SHIFTS)
    placed = ranges.join(shifts, [CATEGORY_ID, "_range"]).withColumn("position", F.col("_row") + F.col("_shift"))
    pages = placed.select(CATEGORY_ID, F.expr(f"(position - 1) div {PAGE_SIZE} + 1").alias("page"), "position", PRODUCT_ID, PRODUCT_NAME)
    pages.write.mode("errorifexists").partitionBy(CATEGORY_ID).parquet(f"{path}/pages")
    return read_written(products.sparkSession, f"{path}/pages", PAGES_SCHEMA).select(*pages.columns)
