"""Schemas of the raw feeds, the staging tables and the warehouse tables.

Feeds are read with these explicit schemas, never inferred, so that a feed
file with a missing or extra column fails loudly or reads as null instead of
silently changing types downstream.
"""

import re

from pyspark.sql import types as T

# ---------------------------------------------------------------- raw feeds

RATING = T.StructType([
    T.StructField("rate", T.DoubleType()),
    T.StructField("count", T.LongType()),
])

PRODUCT_FEED = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("image", T.StringType()),
    T.StructField("rating", RATING),
    T.StructField("snapshot_ts", T.TimestampNTZType()),
])

USER_NAME = T.StructType([
    T.StructField("firstname", T.StringType()),
    T.StructField("lastname", T.StringType()),
])

GEOLOCATION = T.StructType([
    T.StructField("lat", T.StringType()),
    T.StructField("long", T.StringType()),
])

ADDRESS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("number", T.LongType()),
    T.StructField("zipcode", T.StringType()),
    T.StructField("geolocation", GEOLOCATION),
])

USER_FEED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("password", T.StringType()),
    T.StructField("name", USER_NAME),
    T.StructField("address", ADDRESS),
    T.StructField("phone", T.StringType()),
    T.StructField("snapshot_ts", T.TimestampNTZType()),
])

CART_FEED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("userId", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("products", T.StringType()),
    T.StructField("snapshot_ts", T.TimestampNTZType()),
])

CATEGORY_FEED = T.StructType([
    T.StructField("snapshot_ts", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

FEEDS = {
    "product_feed": PRODUCT_FEED,
    "user_feed": USER_FEED,
    "cart_feed": CART_FEED,
    "category_feed": CATEGORY_FEED,
}

# One line of a cart as sent inside the ``products`` JSON text.
CART_LINE_JSON = "array<struct<productId: bigint, quantity: bigint>>"

# ---------------------------------------------------------------- staging

STG_PRODUCTS = (
    "snapshot_ts timestamp_ntz, id string, title string, price double, description string, "
    "category string, image string, rating_rate double, rating_count bigint"
)
STG_USERS = (
    "snapshot_ts timestamp_ntz, id bigint, email string, username string, password string, "
    "name_first string, name_last string, address_city string, address_street string, "
    "address_number bigint, address_zipcode string, address_geolocation_lat string, "
    "address_geolocation_long string, phone string"
)
STG_CARTS = (
    "snapshot_ts timestamp_ntz, cart_id bigint, user_id bigint, date timestamp_ntz, "
    "product_id bigint, quantity bigint"
)
STG_CART_REJECTS = "snapshot_ts timestamp_ntz, cart_id bigint, reason string, products string"
STG_CATEGORIES = "snapshot_ts timestamp_ntz, category_name string"

# ---------------------------------------------------------------- warehouse

DIM_DATE = (
    "date_id date, day smallint, month smallint, year smallint, quarter smallint, "
    "is_weekend boolean"
)
DIM_CATEGORY = "category_sk bigint, category_name string, created_at timestamp_ntz"
DIM_PRODUCT = (
    "product_sk bigint, product_id string, title string, price decimal(18,4), "
    "description string, image_url string, rating_rate double, rating_count decimal(18,0), "
    "data_hash string, created_at timestamp_ntz, updated_at timestamp_ntz, category_sk bigint"
)
DIM_CUSTOMER = (
    "customer_sk bigint, customer_id string, full_name string, username string, "
    "password string, email string, phone string, full_address string, geolocation string, "
    "start_date timestamp_ntz, end_date timestamp_ntz, is_current boolean, data_hash string"
)
# ``user_id`` and ``loaded_at`` are lineage columns: the user the loaded cart
# named and the run that loaded the header. ``loaded_at`` also partitions the
# stored table so that each run writes its own directory.
FACT_CART = (
    "cart_sk bigint, cart_id string, customer_sk bigint, cart_date date, total_items int, "
    "total_value decimal(38,4), user_id bigint, loaded_at timestamp_ntz"
)
FACT_CART_ITEM = (
    "cart_item_sk bigint, cart_sk bigint, product_sk bigint, cart_id bigint, product_id bigint, "
    "quantity int, price decimal(18,4), total decimal(38,4), created_at timestamp_ntz"
)

WAREHOUSE = {
    "dim_category": DIM_CATEGORY,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "fact_cart": FACT_CART,
    "fact_cart_item": FACT_CART_ITEM,
}


def columns(ddl: str) -> list[str]:
    """Column names of a flat DDL schema string, in order."""
    return [part.split()[0] for part in re.split(r",(?![^()]*\))", ddl)]
