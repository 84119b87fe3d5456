"""Reading the catalog tables.

A catalog store is a folder with one Parquet table per relation:
``products``, ``categories``, ``product_categories`` and, for appends,
``new_products``. The columns a table must have are looked up in the stored
files before anything is read, so a missing one is an error and never a column of
NULLs. The table is then read with its declared schema, ids BIGINT and names STRING,
so only these columns reach the scan. Tables stored under other names are read
with a mapping. Each table can be loaded alone, so a query needs no table it does not use.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from catalink.functions.contracts import (
    CATEGORIES_LABEL,
    CATEGORY_COLUMNS,
    LINK_COLUMNS,
    LINKS_LABEL,
    NEW_PRODUCTS_LABEL,
    PRODUCT_COLUMNS,
    PRODUCTS_LABEL,
    check_catalog,
    check_names,
    project,
)

PRODUCTS_SCHEMA = "product_id BIGINT, product_name STRING"
CATEGORIES_SCHEMA = "category_id BIGINT, category_name STRING"
LINKS_SCHEMA = "product_id BIGINT, category_id BIGINT"

PRODUCTS_TABLE = "products"
CATEGORIES_TABLE = "categories"
LINKS_TABLE = "product_categories"
NEW_PRODUCTS_TABLE = "new_products"


@dataclass(frozen=True)
class Catalog:
    """The three relations of a product catalog, already projected and checked."""

    products: DataFrame
    categories: DataFrame
    links: DataFrame

    @classmethod
    def of(cls, products: DataFrame, categories: DataFrame, links: DataFrame) -> Catalog:
        """Check the column contract, then keep only the contract columns."""
        check_catalog(products, categories, links)
        return cls(
            project(products, PRODUCT_COLUMNS),
            project(categories, CATEGORY_COLUMNS),
            project(links, LINK_COLUMNS),
        )

    def with_products(self, products: DataFrame) -> Catalog:
        """The same catalog over another product table (for example a grown one)."""
        return Catalog.of(products, self.categories, self.links)


def table_path(root: str, table: str) -> str:
    """Location of one table in a catalog store."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(
    spark: SparkSession, path: str, label: str, schema: str, stored_as: Mapping[str, str] | None = None, keep_types: bool = False
) -> DataFrame:
    """A stored Parquet table, read with the declared ``schema``.

    ``stored_as`` gives the stored name of each column that is stored under another one. Raises
    ``ValueError`` with ``label`` and all missing stored columns; names match case-sensitively. With ``keep_types``
    the columns keep the types that they are stored in.
    """
    declared = T.StructType.fromDDL(schema)
    names = {field.name: (stored_as or {}).get(field.name, field.name) for field in declared}
    found = spark.read.parquet(path).schema
    check_names(label, found.names, names.values())
    stored = T.StructType([T.StructField(n := names[field.name], found[n].dataType if keep_types else field.dataType) for field in declared])
    return spark.read.schema(stored).parquet(path).toDF(*declared.names)


def load_products(spark: SparkSession, root: str) -> DataFrame:
    """The stored products of a catalog store."""
    return read_table(spark, table_path(root, PRODUCTS_TABLE), PRODUCTS_LABEL, PRODUCTS_SCHEMA)


def load_categories(spark: SparkSession, root: str) -> DataFrame:
    """The categories of a catalog store."""
    return read_table(spark, table_path(root, CATEGORIES_TABLE), CATEGORIES_LABEL, CATEGORIES_SCHEMA)


def load_links(spark: SparkSession, root: str) -> DataFrame:
    """The product-category links of a catalog store."""
    return read_table(spark, table_path(root, LINKS_TABLE), LINKS_LABEL, LINKS_SCHEMA)


def load_new_products(spark: SparkSession, root: str) -> DataFrame:
    """The batch of incoming product listings of a catalog store."""
    return read_table(spark, table_path(root, NEW_PRODUCTS_TABLE), NEW_PRODUCTS_LABEL, PRODUCTS_SCHEMA)


def load_catalog(spark: SparkSession, root: str) -> Catalog:
    """Read products, categories and links from a catalog store and check them, in this order."""
    return Catalog(load_products(spark, root), load_categories(spark, root), load_links(spark, root))


def load_mapped_catalog(spark: SparkSession, root: str, mapping: Mapping[str, tuple[str, Mapping[str, str]]]) -> Catalog:
    """A catalog stored under other names.

    ``mapping`` gives, for ``products``, ``categories`` and ``product_categories``, the stored table and the
    stored name of each required column. Ids of any type are read as they are.
    """
    declared = (
        (PRODUCTS_TABLE, PRODUCTS_LABEL, PRODUCTS_SCHEMA),
        (CATEGORIES_TABLE, CATEGORIES_LABEL, CATEGORIES_SCHEMA),
        (LINKS_TABLE, LINKS_LABEL, LINKS_SCHEMA),
    )
    return Catalog(
        *[read_table(spark, table_path(root, mapping[t][0]), label, schema, mapping[t][1], keep_types=True) for t, label, schema in declared]
    )
