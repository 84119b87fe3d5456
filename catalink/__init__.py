"""catalink: a PySpark library for many-to-many product catalogs.

Given products, categories and the links between them, it lists every product
with its categories, finds uncategorized products, counts and collects
categories per product, appends new listings, reports coverage and link
quality, and keeps those answers current while listings or links arrive as a
stream. Every operator is a lazy DataFrame transformation with checked input
columns; Catalyst plans and optimizes it.
"""

from catalink.sources.catalog import Catalog, load_catalog, load_new_products

__all__ = ["Catalog", "load_catalog", "load_new_products"]
