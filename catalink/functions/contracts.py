"""Column contracts of the catalog inputs.

Every operator checks its inputs before it builds a plan: the checks look at
schemas only, so they start no Spark job. Names match case-sensitively and extra
columns are allowed; operators then project each input to exactly its contract
columns, so a stray column that shares a name with another table's column can
never make a join ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRODUCT_ID = "product_id"
PRODUCT_NAME = "product_name"
CATEGORY_ID = "category_id"
CATEGORY_NAME = "category_name"

# Required columns of each input, in the order the checks report them.
PRODUCT_COLUMNS = (PRODUCT_ID, PRODUCT_NAME)
CATEGORY_COLUMNS = (CATEGORY_ID, CATEGORY_NAME)
LINK_COLUMNS = (PRODUCT_ID, CATEGORY_ID)

# Labels used in error messages and in the column report.
PRODUCTS_LABEL = "products_df"
CATEGORIES_LABEL = "categories_df"
LINKS_LABEL = "product_categories_df"
NEW_PRODUCTS_LABEL = "new_products_df"

CATALOG_CONTRACT = (
    (PRODUCTS_LABEL, PRODUCT_COLUMNS),
    (CATEGORIES_LABEL, CATEGORY_COLUMNS),
    (LINKS_LABEL, LINK_COLUMNS),
)

COLUMN_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_label", T.StringType(), False),
        T.StructField("missing_columns", T.ArrayType(T.StringType(), False), False),
    ]
)


def missing_columns(df: DataFrame, required: Sequence[str]) -> list[str]:
    """Required column names absent from ``df``, in the order given."""
    present = set(df.columns)
    return [name for name in required if name not in present]


def check_names(label: str, present: Iterable[str], required: Iterable[str]) -> None:
    """Raise ``ValueError`` with the label and every required name that is not present."""
    present = set(present)
    missing = [name for name in required if name not in present]
    if missing:
        raise ValueError(f"{label} is missing required columns: {missing}")


def check_columns(*tables: tuple[str, DataFrame, Sequence[str]]) -> None:
    """Raise ``ValueError`` for the first table that lacks required columns.

    ``tables`` are ``(label, df, required)`` triples checked in order; the error
    names the label and every missing column of that table.
    """
    for label, df, required in tables:
        check_names(label, df.columns, required)


def project(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Keep exactly the contract columns, in contract order, types untouched."""
    return df.select(*required)


def check_catalog(products: DataFrame, categories: DataFrame, links: DataFrame) -> None:
    """Check the three catalog inputs in the order products, categories, links."""
    check_columns(
        (PRODUCTS_LABEL, products, PRODUCT_COLUMNS),
        (CATEGORIES_LABEL, categories, CATEGORY_COLUMNS),
        (LINKS_LABEL, links, LINK_COLUMNS),
    )


def check_products_and_links(products: DataFrame, links: DataFrame) -> None:
    """Check the inputs of queries that never read categories."""
    check_columns(
        (PRODUCTS_LABEL, products, PRODUCT_COLUMNS),
        (LINKS_LABEL, links, LINK_COLUMNS),
    )


def column_report(
    spark: SparkSession,
    products: DataFrame,
    categories: DataFrame,
    links: DataFrame,
    strict: bool = False,
) -> DataFrame:
    """One row per input label with the list of its missing columns.

    Only schemas are inspected. With ``strict`` the first table that lacks
    columns raises, as every operator does before it plans a join.
    """
    frames = (products, categories, links)
    rows = [
        (label, missing_columns(df, required))
        for (label, required), df in zip(CATALOG_CONTRACT, frames)
    ]
    if strict:
        check_catalog(products, categories, links)
    return spark.createDataFrame(rows, COLUMN_REPORT_SCHEMA)
