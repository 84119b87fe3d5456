"""Column contracts and scalar expressions."""

from catalink.functions.contracts import (
    CATEGORY_COLUMNS,
    CATEGORY_ID,
    CATEGORY_NAME,
    LINK_COLUMNS,
    PRODUCT_COLUMNS,
    PRODUCT_ID,
    PRODUCT_NAME,
    check_catalog,
    check_columns,
    check_products_and_links,
    column_report,
    missing_columns,
)
from catalink.functions.scalars import percent

__all__ = [
    "CATEGORY_COLUMNS",
    "CATEGORY_ID",
    "CATEGORY_NAME",
    "LINK_COLUMNS",
    "PRODUCT_COLUMNS",
    "PRODUCT_ID",
    "PRODUCT_NAME",
    "check_catalog",
    "check_columns",
    "check_products_and_links",
    "column_report",
    "missing_columns",
    "percent",
]
