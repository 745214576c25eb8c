"""Gold layer: product and seller dimensions, listing / product / price-change facts and the
weekly movers mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.keys import joined_key
from pricelake.functions.money import pct, second_smallest, sorted_median
from pricelake.functions.ranking import global_rank
from pricelake.functions.text import clean_product_name
from pricelake.schemas import MONEY, PERCENT


def clean_product_names(products: DataFrame) -> DataFrame:
    """product_id, name and its tidy display_name."""
    return products.select("product_id", "name", clean_product_name("name").alias("display_name"))


def dim_product(products: DataFrame, tracked: DataFrame) -> DataFrame:
    """One row per catalog product with attributes, display name and its watch group.

    Untracked products stay, with a null group and is_tracked false.
    """
    groups = tracked.select("product_id", F.col("search"), F.lit(True).alias("_tracked"))
    return products.join(groups, "product_id", "left").select(
        "product_id",
        "name",
        clean_product_name("name").alias("display_name"),
        "brand",
        "line",
        "model",
        "color",
        "internal_memory",
        "ram",
        "domain_id",
        "search",
        F.coalesce(F.col("_tracked"), F.lit(False)).alias("is_tracked"),
    )


def dim_seller(listings: DataFrame) -> DataFrame:
    """One row per seller (nulls form one group): latest location, first and last day,
    distinct products offered and whether any listing came from an official store."""
    latest_order = F.struct("snapshot_date", "fetched_at", "product_id", "item_id")
    return listings.groupBy("seller_id").agg(
        F.max_by(F.struct("seller_state", "seller_city"), latest_order).alias("_loc"),
        F.bool_or(F.col("official_store_id").isNotNull()).alias("is_official_store"),
        F.count_distinct("product_id").alias("products_offered"),
        F.min("snapshot_date").alias("first_seen_date"),
        F.max("snapshot_date").alias("last_seen_date"),
    ).select(
        "seller_id",
        F.col("_loc.seller_state").alias("seller_state"),
        F.col("_loc.seller_city").alias("seller_city"),
        "is_official_store",
        "products_offered",
        "first_seen_date",
        "last_seen_date",
    )


def discount_pct(price: Column, original: Column) -> Column:
    """100 * (original - price) / original to 2 places when original exceeds price."""
    return F.when(
        original > price, F.round((original - price) * F.lit(100) / original, 2)
    ).cast(PERCENT)


def fct_listing_daily(listings: DataFrame) -> DataFrame:
    """Daily listing facts with discount percentage and the fulfilment flag."""
    logistic = F.col("logistic_type")
    return listings.select(
        "listing_day_id",
        "snapshot_date",
        "product_id",
        "item_id",
        "seller_id",
        "price",
        "original_price",
        discount_pct(F.col("price"), F.col("original_price")).alias("discount_pct"),
        "currency_id",
        "condition",
        "listing_type_id",
        "free_shipping",
        "logistic_type",
        F.when(logistic.isNotNull(), logistic == F.lit("fulfillment")).alias("is_full"),
    )


def fct_product_daily(listings: DataFrame) -> DataFrame:
    """Per product and day: listing count, price distribution and change of the minimum.

    The per-day price array is bounded by one response's listings. The previous minimum
    comes from the product's previous observed day, skipping missing days.
    """
    daily = listings.groupBy("snapshot_date", "product_id").agg(
        F.count(F.lit(1)).alias("sellers"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sort_array(F.collect_list("price")).alias("_prices"),
        F.min(F.when(F.col("condition") == "new", F.col("price"))).alias("min_price_new"),
        F.count_if(F.col("free_shipping")).alias("sellers_free_shipping"),
    )
    w = Window.partitionBy("product_id").orderBy("snapshot_date")
    with_prev = daily.withColumn("prev_min_price", F.lag("min_price").over(w))
    second = second_smallest("_prices")
    return with_prev.select(
        joined_key(F.date_format("snapshot_date", "yyyy-MM-dd"), "product_id").alias("product_day_id"),
        "snapshot_date",
        "product_id",
        "sellers",
        F.col("min_price").cast(MONEY).alias("min_price"),
        sorted_median("_prices").alias("median_price"),
        F.col("max_price").cast(MONEY).alias("max_price"),
        second.alias("second_min_price"),
        pct(second, F.col("min_price")).alias("price_gap_pct"),
        F.col("min_price_new").cast(MONEY).alias("min_price_new"),
        "sellers_free_shipping",
        F.col("prev_min_price").cast(MONEY).alias("prev_min_price"),
        pct(F.col("min_price"), F.col("prev_min_price")).alias("min_price_change_pct"),
    )


def fct_price_changes(scd: DataFrame) -> DataFrame:
    """One event per version whose price differs from the listing's previous version.

    A listing that returns at the same price, or changes only shipping, is a new version
    but not a price change. A change rounding to 0.00 is still an event.
    """
    w = Window.partitionBy("product_id", "item_id").orderBy("version_n")
    prev = scd.select(
        "product_id",
        "item_id",
        "seller_id",
        "version_n",
        "valid_from",
        "price",
        F.lag("price").over(w).alias("previous_price"),
        F.lag("version_n").over(w).alias("_prev_n"),
    )
    changes = prev.filter(
        (F.col("version_n") > 1)
        & (F.col("_prev_n") == F.col("version_n") - 1)
        & F.col("price").isNotNull()
        & F.col("previous_price").isNotNull()
        & (F.col("price") != F.col("previous_price"))
    )
    return changes.select(
        joined_key("product_id", "item_id", "version_n").alias("price_change_id"),
        F.col("valid_from").alias("change_date"),
        "product_id",
        "item_id",
        "seller_id",
        F.col("previous_price").cast(MONEY).alias("previous_price"),
        F.col("price").cast(MONEY).alias("new_price"),
        (F.col("price") - F.col("previous_price")).cast(MONEY).alias("change_amount"),
        pct(F.col("price"), F.col("previous_price")).alias("change_pct"),
    )


def last_day(df: DataFrame, column: str = "snapshot_date") -> Column:
    """The latest date in the data (never today's date), as a scalar subquery."""
    return df.select(F.max(column)).scalar()


def weekly_changes(daily: DataFrame, products: DataFrame, days: int = 7) -> DataFrame:
    """Products seen on the last day: cheapest price now against about ``days`` days earlier.

    The base is the product's latest day at least ``days`` before the last day, else its
    first day (so a product first seen on the last day compares with itself). ``ratio`` is
    the unrounded relative change.
    """
    as_of = last_day(daily)
    cutoff = F.date_sub(as_of, days)
    old_enough = F.when(F.col("snapshot_date") <= cutoff, F.col("snapshot_date"))
    point = F.struct("snapshot_date", "min_price")
    per_product = daily.groupBy("product_id").agg(
        F.max("snapshot_date").alias("_last"),
        F.max_by(point, old_enough).alias("_base_week"),
        F.min_by(point, "snapshot_date").alias("_base_first"),
        F.max_by(F.struct("min_price", "sellers"), "snapshot_date").alias("_now"),
    )
    present = per_product.filter(F.col("_last") == as_of)
    base = F.coalesce(F.col("_base_week"), F.col("_base_first"))
    movers = present.select(
        "product_id",
        base["snapshot_date"].alias("base_date"),
        F.col("_last").alias("as_of_date"),
        base["min_price"].cast(MONEY).alias("base_price"),
        F.col("_now.min_price").cast(MONEY).alias("current_price"),
        F.col("_now.sellers").alias("sellers"),
    ).select(
        "*",
        F.datediff("as_of_date", "base_date").cast("int").alias("days_compared"),
        (F.col("current_price") - F.col("base_price")).cast(MONEY).alias("change_amount"),
        pct(F.col("current_price"), F.col("base_price")).alias("change_pct"),
        F.try_divide(F.col("current_price") - F.col("base_price"), F.col("base_price")).alias("ratio"),
    )
    names = products.select("product_id", "name", "display_name", "search")
    return movers.join(names, "product_id", "left").select(
        "product_id",
        "name",
        "display_name",
        "search",
        "base_date",
        "as_of_date",
        "days_compared",
        "base_price",
        "current_price",
        "change_amount",
        "change_pct",
        "sellers",
        "ratio",
    )


def mart_weekly_movers(daily: DataFrame, products: DataFrame, days: int = 7) -> DataFrame:
    """Weekly changes with ``drop_rank``: the ratio's rank ascending, with gaps after ties; 1 is
    the largest fall."""
    return global_rank(weekly_changes(daily, products, days), F.col("ratio"), "drop_rank").drop("ratio")
