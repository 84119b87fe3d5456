"""Catalog sources: Parquet tables with declared schemas, and SQL views."""

from catalink.sources.catalog import (
    CATEGORIES_SCHEMA,
    LINKS_SCHEMA,
    PRODUCTS_SCHEMA,
    Catalog,
    load_catalog,
    load_categories,
    load_links,
    load_new_products,
    load_products,
    load_mapped_catalog,
    read_table,
    table_path,
)
from catalink.sources.storage import read_written, run_folder, work_root, write_table
from catalink.sources.views import category_counts_sql, register_views

__all__ = [
    "CATEGORIES_SCHEMA",
    "LINKS_SCHEMA",
    "PRODUCTS_SCHEMA",
    "Catalog",
    "category_counts_sql",
    "load_catalog",
    "load_categories",
    "load_links",
    "load_new_products",
    "load_products",
    "load_mapped_catalog",
    "read_table",
    "read_written",
    "register_views",
    "run_folder",
    "table_path",
    "work_root",
    "write_table",
]
