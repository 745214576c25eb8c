"""Declared schemas of every input table; inputs are read with these, never inferred."""

from pyspark.sql import types as T

BRONZE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("params", T.StringType()),
        T.StructField("status", T.ShortType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

RUN_EVENTS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("discovery", T.BooleanType()),
        T.StructField("products", T.IntegerType()),
        T.StructField("products_with_sellers", T.IntegerType()),
        T.StructField("products_without_sellers", T.IntegerType()),
        T.StructField("listings", T.IntegerType()),
        T.StructField("http", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("triggered_by", T.StringType()),
    ]
)

TRACKED_PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("domain_id", T.StringType()),
        T.StructField("search", T.StringType()),
        T.StructField("refreshed_at", T.TimestampType()),
        T.StructField("watchlist_fingerprint", T.StringType()),
    ]
)

WATCH_RULES = T.StructType(
    [
        T.StructField("priority", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("domain_id", T.StringType()),
        T.StructField("max_products", T.IntegerType()),
        T.StructField("include", T.StringType()),
        T.StructField("exclude", T.StringType()),
    ]
)

WATCH_PINS = T.StructType(
    [
        T.StructField("priority", T.LongType()),
        T.StructField("ref", T.StringType()),
        T.StructField("pin_group", T.StringType()),
    ]
)

AVAILABILITY = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("status", T.ShortType()),
        T.StructField("sellers", T.IntegerType()),
    ]
)

TABLES = {
    "api_responses": BRONZE,
    "run_events": RUN_EVENTS,
    "tracked_products": TRACKED_PRODUCTS,
    "watch_rules": WATCH_RULES,
    "watch_pins": WATCH_PINS,
    "availability": AVAILABILITY,
}

# Typed listing table (silver): one row per listing, product and local day.
LISTING_COLUMNS = [
    "listing_day_id", "snapshot_date", "product_id", "item_id", "seller_id", "price",
    "original_price", "currency_id", "condition", "listing_type_id", "free_shipping",
    "logistic_type", "official_store_id", "seller_state", "seller_city", "warranty", "tags",
    "run_id", "fetched_at",
]

LISTINGS = T.StructType(
    [
        T.StructField("listing_day_id", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("seller_id", T.LongType()),
        T.StructField("price", T.DecimalType(14, 2)),
        T.StructField("original_price", T.DecimalType(14, 2)),
        T.StructField("currency_id", T.StringType()),
        T.StructField("condition", T.StringType()),
        T.StructField("listing_type_id", T.StringType()),
        T.StructField("free_shipping", T.BooleanType()),
        T.StructField("logistic_type", T.StringType()),
        T.StructField("official_store_id", T.StringType()),
        T.StructField("seller_state", T.StringType()),
        T.StructField("seller_city", T.StringType()),
        T.StructField("warranty", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("run_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

MONEY = T.DecimalType(14, 2)
PERCENT = T.DecimalType(20, 2)
