"""Which category a product was in on any day, from links that carry a date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalink.functions.contracts import CATEGORY_ID, PRODUCT_ID, check_columns

LINK_DAY = "linked_on"
DATED_LINK_COLUMNS = (PRODUCT_ID, CATEGORY_ID, LINK_DAY)
DATED_LINKS_LABEL = "dated_links_df"

LINK_PERIODS_SQL = """
WITH days AS (
    SELECT l_partkey AS product_id, min(l_suppkey) AS category_id, CAST(l_shipdate AS DATE) AS day
    FROM lineitem
    WHERE l_partkey IS NOT NULL AND l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *, lag(category_id) OVER (PARTITION BY product_id ORDER BY day) AS before FROM days
)
SELECT product_id, category_id, day AS valid_from, lead(day) OVER (PARTITION BY product_id ORDER BY day) AS valid_to
FROM steps
WHERE before IS DISTINCT FROM category_id
"""


def link_periods(dated_links: DataFrame) -> DataFrame:
    """One row for each period in which a product stayed in one category: product_id, category_id, valid_from, valid_to.

    ``dated_links`` has the columns product_id, category_id and linked_on (a date or a time, of which the day counts). A link
    holds until the product's next one, and successive links to the same category make one period. ``valid_to`` is the first day
    of the next period, or NULL for the product's last. Of several categories on one day the smallest id counts. Rows with a NULL
    are ignored, and repeated rows change nothing.

    Links are reduced to one row for each product and day before they are shuffled, so the rows that a window holds for one
    product are bounded by the days of the calendar, not by its links.
    """
    check_columns((DATED_LINKS_LABEL, dated_links, DATED_LINK_COLUMNS))
    links = dated_links.select(PRODUCT_ID, CATEGORY_ID, F.col(LINK_DAY).cast("date").alias("valid_from")).dropna()
    days = links.groupBy(PRODUCT_ID, "valid_from").agg(F.min(CATEGORY_ID).alias(CATEGORY_ID))
    in_time = Window.partitionBy(PRODUCT_ID).orderBy("valid_from")
    starts = days.withColumn("_before", F.lag(CATEGORY_ID).over(in_time)).where(~F.col("_before").eqNullSafe(F.col(CATEGORY_ID)))
    return starts.select(PRODUCT_ID, CATEGORY_ID, "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"))
