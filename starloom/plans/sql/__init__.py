"""DuckDB SQL stating the expected result of the queries SQL can express.

Each ``<name>.sql`` file is named for what it computes and reads the feed
tables as views named after them (``product_feed``, ``user_feed``,
``cart_feed``, ``category_feed``)."""

from __future__ import annotations

from importlib import resources

# Query name -> SQL file stating its result.
FILES = {
    "stage_products": "staged_products.sql",
    "stage_users": "staged_users.sql",
    "flatten_user_records": "flattened_user_records.sql",
    "duplicate_feed_rows": "repeated_feed_rows.sql",
    "disappeared_products": "disappeared_products.sql",
    "cart_resends": "resent_carts.sql",
    "insert_only_dim_category": "category_members.sql",
    "assign_surrogate_keys": "product_keys_on_first_sight.sql",
    "stage_categories": "staged_categories.sql",
    "product_price_history": "product_price_periods.sql",
}


def text(file: str) -> str:
    return resources.files(__package__).joinpath(file).read_text()


def by_query() -> dict[str, str]:
    return {q: text(f) for q, f in FILES.items()}
