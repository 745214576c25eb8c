"""Silver layer: typed, deduplicated rows parsed from the bronze response log.

Payloads stay JSON text in bronze and are parsed to VARIANT only after the cheap filters
(endpoint, status, latest response), so unparsable or superseded bodies cost nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions.attributes import MAIN_ATTRIBUTES, attribute_array, first_attribute
from pricelake.functions.keys import joined_key, latest_per_key
from pricelake.schemas import LISTING_COLUMNS, MONEY

ITEMS = "/products/{id}/items"
DETAIL = "/products/{id}"
SEARCH = "/products/search"
ENDPOINTS = [ITEMS, DETAIL, SEARCH]



def latest_first() -> list[Column]:
    """Order for "latest response": later fetch first, then larger row id."""
    return [F.desc("fetched_at"), F.desc("id")]


def parsed_payload(payload: Column | str = "payload") -> Column:
    """The body as VARIANT, null when it is null or not valid JSON."""
    c = F.col(payload) if isinstance(payload, str) else payload
    return F.try_parse_json(c)


def quarantine_reason(endpoint: Column | str = "endpoint", payload: Column | str = "payload") -> Column:
    """Why a successful body cannot be read: 'null', 'not_json' or 'missing_field'; null if fine.

    Listing and search bodies need a ``results`` array, detail bodies an ``id``.
    """
    ep = F.col(endpoint) if isinstance(endpoint, str) else endpoint
    body = F.col(payload) if isinstance(payload, str) else payload
    v = parsed_payload(body)
    has_results = F.try_variant_get(v, "$.results", "array<variant>").isNotNull()
    has_id = F.try_variant_get(v, "$.id", "string").isNotNull()
    missing = (ep.isin(ITEMS, SEARCH) & ~has_results) | ((ep == DETAIL) & ~has_id)
    return (
        F.when(body.isNull(), F.lit("null"))
        .when(v.isNull(), F.lit("not_json"))
        .when(missing, F.lit("missing_field"))
    )


def quarantined_rows(bronze: DataFrame) -> DataFrame:
    """The bronze rows of successful responses whose body cannot be read, with the reason."""
    ok = bronze.filter(F.col("status") == 200)
    return ok.withColumn("reason", quarantine_reason()).filter(F.col("reason").isNotNull())


QUARANTINE_COLUMNS = ["id", "run_id", "endpoint", "product_id", "snapshot_date", "reason"]


def unparsable_responses(bronze: DataFrame) -> DataFrame:
    """Successful responses whose body cannot be read as the expected JSON, one per row id."""
    return quarantined_rows(bronze).select(*QUARANTINE_COLUMNS)


def latest_daily_response(bronze: DataFrame) -> DataFrame:
    """Latest listing response per local day and product, kept only when its status is 200.

    Ranking comes before the status filter: a later 404 or 5xx erases the product-day even
    if an earlier answer that day succeeded.
    """
    prices = bronze.filter((F.col("endpoint") == ITEMS) & F.col("product_id").isNotNull()).select(
        "id", "run_id", "snapshot_date", "status", "product_id", "fetched_at", "payload"
    )
    latest = latest_per_key(prices, ["snapshot_date", "product_id"], latest_first())
    return latest.filter(F.col("status") == 200)


def _listing_field(x: Column, path: str, type_: str) -> Column:
    return F.variant_get(x, path, type_)


def listings_from_responses(responses: DataFrame) -> DataFrame:
    """One typed row per element of each response's ``results`` (first element per item_id).

    Numbers quoted as strings convert like numbers; a value that does not convert fails the
    job rather than being silently dropped.
    """
    exploded = responses.select(
        "snapshot_date",
        "product_id",
        "run_id",
        "fetched_at",
        F.posexplode(F.try_variant_get(parsed_payload("payload"), "$.results", "array<variant>")).alias(
            "pos", "x"
        ),
    )
    x = F.col("x")
    typed = exploded.select(
        "snapshot_date",
        "product_id",
        "pos",
        _listing_field(x, "$.item_id", "string").alias("item_id"),
        _listing_field(x, "$.seller_id", "bigint").alias("seller_id"),
        _listing_field(x, "$.price", "decimal(14,2)").alias("price"),
        _listing_field(x, "$.original_price", "decimal(14,2)").alias("original_price"),
        _listing_field(x, "$.currency_id", "string").alias("currency_id"),
        _listing_field(x, "$.condition", "string").alias("condition"),
        _listing_field(x, "$.listing_type_id", "string").alias("listing_type_id"),
        _listing_field(x, "$.shipping.free_shipping", "boolean").alias("free_shipping"),
        _listing_field(x, "$.shipping.logistic_type", "string").alias("logistic_type"),
        _listing_field(x, "$.official_store_id", "string").alias("official_store_id"),
        _listing_field(x, "$.seller_address.state.name", "string").alias("seller_state"),
        _listing_field(x, "$.seller_address.city.name", "string").alias("seller_city"),
        _listing_field(x, "$.warranty", "string").alias("warranty"),
        _listing_field(x, "$.tags", "array<string>").alias("tags"),
        "run_id",
        "fetched_at",
    )
    first = latest_per_key(typed, ["snapshot_date", "product_id", "item_id"], [F.asc("pos")])
    return first.withColumn(
        "listing_day_id", joined_key(F.date_format("snapshot_date", "yyyy-MM-dd"), "product_id", "item_id")
    ).select(*LISTING_COLUMNS)


def stg_listing_prices(bronze: DataFrame) -> DataFrame:
    """Typed listing rows from the latest successful price response per product and day."""
    return listings_from_responses(latest_daily_response(bronze))


def detail_responses(bronze: DataFrame) -> DataFrame:
    """Successful, readable catalog-detail responses; quarantined bodies are left out."""
    return bronze.filter(
        (F.col("endpoint") == DETAIL) & (F.col("status") == 200)
    ).filter(quarantine_reason().isNull())


def _attribute_columns(attributes: Column, ids: list[str]) -> list[Column]:
    return [first_attribute(attributes, a).alias(a.lower()) for a in ids]


def catalog_attributes(details: DataFrame, ids: list[str] | None = None) -> DataFrame:
    """Named attribute columns per detail response: the first element with that exact id wins."""
    ids = ids or MAIN_ATTRIBUTES
    attrs = attribute_array(parsed_payload("payload"))
    return details.select("id", "product_id", attrs.alias("_attrs")).select(
        "id", "product_id", *_attribute_columns(F.col("_attrs"), ids)
    )


def stg_products(bronze: DataFrame) -> DataFrame:
    """Latest successful catalog detail per product with its main attributes as columns.

    Filtering to 200 comes before ranking, so a later 404 leaves the last good detail.
    """
    good = bronze.filter((F.col("endpoint") == DETAIL) & (F.col("status") == 200))
    good = good.select("id", "product_id", "endpoint", "status", "fetched_at", "payload")
    newest = latest_per_key(good, ["product_id"], latest_first()).withColumn("_bad", quarantine_reason().isNotNull())
    # Older bodies are parsed only for the few products whose latest one cannot be read.
    unread = newest.filter("_bad").select(F.col("product_id").alias("_product"))
    again = good.join(unread, F.col("product_id").eqNullSafe(F.col("_product")), "left_semi")
    older = latest_per_key(again.filter(quarantine_reason().isNull()), ["product_id"], latest_first())
    latest = newest.filter(~F.col("_bad")).drop("_bad").unionByName(older)
    v = parsed_payload("payload")
    parsed = latest.select(
        "product_id",
        "fetched_at",
        F.try_variant_get(v, "$.name", "string").alias("name"),
        F.try_variant_get(v, "$.domain_id", "string").alias("domain_id"),
        F.try_variant_get(v, "$.family_name", "string").alias("family_name"),
        F.try_variant_get(v, "$.status", "string").alias("catalog_status"),
        attribute_array(v).alias("_attrs"),
    )
    return parsed.select(
        "product_id",
        "name",
        "domain_id",
        "family_name",
        "catalog_status",
        *_attribute_columns(F.col("_attrs"), MAIN_ATTRIBUTES),
        F.col("fetched_at").alias("detail_fetched_at"),
    )
