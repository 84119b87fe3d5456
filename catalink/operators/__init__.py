"""Catalog operators: lazy DataFrame transformations planned by Catalyst."""
from catalink.operators.listing import (
    categorized_pairs,
    categorized_products,
    full_listing,
    listing_rows,
    named_links,
    named_product_ids,
    pairs_preview,
    product_category_pairs,
    uncategorized_names,
    uncategorized_preview,
    uncategorized_products,
    unresolved_pairs,
)
from catalink.operators.profiles import (
    category_name_variants,
    category_product_counts,
    duplicate_product_names,
    known_id_listings,
)
from catalink.operators.summaries import (
    approx_categorized_product_count,
    approx_coverage_stats,
    categorized_product_count,
    category_count_rows,
    category_counts,
    category_list_rows,
    category_lists,
    category_lists_preview,
    coverage_stats,
    flagged_products,
    link_quality_counts,
    named_link_counts,
    products_with_zero_categories,
    table_counts,
    top_products_by_category_count,
)

__all__ = [
    "approx_categorized_product_count",
    "approx_coverage_stats",
    "categorized_pairs",
    "categorized_product_count",
    "categorized_products",
    "category_count_rows",
    "category_counts",
    "category_list_rows",
    "category_lists",
    "category_lists_preview",
    "category_name_variants",
    "category_product_counts",
    "coverage_stats",
    "duplicate_product_names",
    "flagged_products",
    "full_listing",
    "known_id_listings",
    "link_quality_counts",
    "listing_rows",
    "named_link_counts",
    "named_links",
    "named_product_ids",
    "pairs_preview",
    "product_category_pairs",
    "products_with_zero_categories",
    "table_counts",
    "top_products_by_category_count",
    "uncategorized_names",
    "uncategorized_preview",
    "uncategorized_products",
    "unresolved_pairs",
]
