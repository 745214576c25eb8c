"""Analytical queries over the star schema.

"The last day" is always the latest snapshot_date in the data, computed as a scalar
subquery, never today's date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.money import pct, sorted_quantile
from pricelake.operators.gold import last_day

OTHER_GROUP = "otros"
NO_STATE = "Sin dato"


def overview(listing_facts: DataFrame, daily: DataFrame) -> DataFrame:
    """Headline figures for the last day; no row at all when there are no listing facts."""
    as_of = last_day(listing_facts)
    days_of_history = daily.select(F.count_distinct("snapshot_date")).scalar()
    on_day = listing_facts.filter(F.col("snapshot_date") == as_of)
    figures = on_day.agg(
        F.count_distinct("product_id").alias("products"),
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("seller_id").alias("sellers"),
    )
    return figures.filter(as_of.isNotNull()).select(
        as_of.alias("as_of_date"),
        days_of_history.alias("days_of_history"),
        "products",
        "listings",
        "sellers",
    )


MOVER_COLUMNS = [
    "product_id", "display_name", "search", "base_date", "as_of_date", "days_compared",
    "base_price", "current_price", "change_amount", "change_pct", "sellers",
]


def movers(weekly: DataFrame) -> DataFrame:
    """The weekly mart for display: no name or rank, biggest fall first."""
    return weekly.select(*MOVER_COLUMNS).orderBy(
        F.col("change_pct").asc_nulls_last(), F.col("display_name").asc_nulls_last(), "product_id"
    )


def products_with_history(products: DataFrame, daily: DataFrame) -> DataFrame:
    """Products with at least one daily fact, for a product picker; a null group is 'otros'."""
    seen = daily.select("product_id")
    return (
        products.join(seen, "product_id", "left_semi")
        .select(
            "product_id",
            "display_name",
            F.coalesce(F.col("search"), F.lit(OTHER_GROUP)).alias("search"),
        )
        .orderBy("search", F.col("display_name").asc_nulls_last(), "product_id")
    )


def product_history(daily: DataFrame, product_id: str | Column) -> DataFrame:
    """One product's daily series of sellers, prices, gap and change."""
    pid = F.lit(product_id) if isinstance(product_id, str) else product_id
    return (
        daily.filter(F.col("product_id") == pid)
        .select("snapshot_date", "sellers", "min_price", "median_price", "max_price",
                "price_gap_pct", "min_price_change_pct")
        .orderBy("snapshot_date")
    )


def product_listings(listing_facts: DataFrame, sellers: DataFrame, product_id: str | Column) -> DataFrame:
    """Offers of one product on that product's own last day, with seller details."""
    pid = F.lit(product_id) if isinstance(product_id, str) else product_id
    mine = listing_facts.filter(F.col("product_id") == pid)
    day = last_day(mine)
    offers = mine.filter(F.col("snapshot_date") == day)
    seller_cols = sellers.select("seller_id", "is_official_store", "seller_city", "seller_state")
    return (
        offers.join(seller_cols, "seller_id", "left")
        .select("item_id", "price", "original_price", "discount_pct", "condition", "free_shipping",
                "is_full", "is_official_store", "seller_city", "seller_state")
        .orderBy(F.col("price").asc_nulls_last(), "item_id")
    )


def recent_price_changes(changes: DataFrame, products: DataFrame, dated: DataFrame, days: int = 30) -> DataFrame:
    """Price changes dated on or after (last day - days), i.e. days + 1 dates, with the
    product's display name and group. Newest first. ``dated``, such as the listings, gives
    the last day."""
    since = F.date_sub(last_day(dated), days)
    names = products.select("product_id", F.col("display_name").alias("product_name"), "search")
    return (
        changes.filter(F.col("change_date") >= since)
        .join(names, "product_id")
        .select("change_date", "product_name", "search", "item_id", "product_id",
                "previous_price", "new_price", "change_amount", "change_pct")
        .orderBy(F.desc("change_date"), F.col("change_pct").asc_nulls_last(), "product_id", "item_id")
    )


PUBLIC_RUN_COLUMNS = ["run_id", "started_at", "duration_s", "status", "triggered_by", "discovery",
                      "products", "listings"]


def recent_runs(runs: DataFrame, limit: int = 60) -> DataFrame:
    """The newest runs, public columns only (error text and HTTP counters never leave).

    The top-k is taken per partition before merging, so no task sees the whole log.
    """
    order = [F.col("started_at").desc_nulls_last(), F.col("run_id").desc()]
    newest = runs.select(*PUBLIC_RUN_COLUMNS).orderBy(*order).limit(limit)
    return newest.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rn"), *PUBLIC_RUN_COLUMNS
    ).orderBy("rn")


def price_index(daily: DataFrame) -> DataFrame:
    """Unweighted daily index: each product rebased to 100 at its first minimum price.

    The mean covers that day's products with a defined ratio; ``products`` counts all of
    that day's daily facts.
    """
    w = Window.partitionBy("product_id").orderBy("snapshot_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rebased = daily.select(
        "snapshot_date",
        F.try_divide(F.col("min_price") * F.lit(100), F.first("min_price").over(w)).alias("_ratio"),
    )
    return (
        rebased.groupBy("snapshot_date")
        .agg(F.avg("_ratio").alias("_mean"), F.count(F.lit(1)).alias("products"))
        .select(
            "snapshot_date",
            F.round(F.col("_mean"), 2).cast("double").alias("price_index"),
            "products",
        )
        .orderBy("snapshot_date")
    )


def daily_grid(daily: DataFrame, products: DataFrame, days: int = 30) -> DataFrame:
    """Minimum price and its change per product for dates after (last day - days)."""
    since = F.date_sub(last_day(daily), days)
    names = products.select("product_id", "display_name", "search")
    return (
        daily.filter(F.col("snapshot_date") > since)
        .join(names, "product_id")
        .select(
            "snapshot_date",
            "product_id",
            "display_name",
            F.coalesce(F.col("search"), F.lit(OTHER_GROUP)).alias("search"),
            "min_price",
            "min_price_change_pct",
        )
    )


def _share(flag: Column) -> Column:
    return F.avg(F.when(F.coalesce(flag, F.lit(False)), F.lit(1.0)).otherwise(F.lit(0.0)))


def market_mix(listing_facts: DataFrame, sellers: DataFrame) -> DataFrame:
    """Last day's listing count and shares (0 to 1) with free shipping, fulfilment, official
    store and discount; a null flag counts as false. Always one row."""
    day = last_day(listing_facts)
    offers = listing_facts.filter(F.col("snapshot_date") == day).join(
        sellers.select("seller_id", "is_official_store"), "seller_id", "left"
    )
    discounted = F.col("discount_pct") > 0
    return offers.agg(
        F.count(F.lit(1)).alias("listings"),
        _share(F.col("free_shipping")).alias("free_shipping_share"),
        _share(F.col("is_full")).alias("full_share"),
        _share(F.col("is_official_store")).alias("official_share"),
        _share(discounted).alias("discounted_share"),
        F.avg(F.when(discounted, F.col("discount_pct"))).cast("double").alias("avg_discount"),
    )


def changes_summary(changes: DataFrame, dated: DataFrame, days: int = 7) -> DataFrame:
    """Drops and rises dated after (last day - days); 0.00 is neither. Always one row.
    ``dated``, such as the listings, gives the last day."""
    since = F.date_sub(last_day(dated), days)
    recent = changes.filter(F.col("change_date") > since)
    return recent.agg(
        F.count_if(F.col("change_pct") < 0).alias("drops"),
        F.count_if(F.col("change_pct") > 0).alias("rises"),
    )


def sellers_by_state(listing_facts: DataFrame, sellers: DataFrame) -> DataFrame:
    """Distinct last-day sellers per seller state; unknown state reads 'Sin dato'."""
    day = last_day(listing_facts)
    offers = listing_facts.filter(F.col("snapshot_date") == day).select("seller_id")
    located = offers.join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
    return (
        located.groupBy(F.coalesce(F.col("seller_state"), F.lit(NO_STATE)).alias("state"))
        .agg(F.count_distinct("seller_id").alias("sellers"))
        .orderBy(F.desc("sellers"), "state")
    )


def seller_price_leadership(listing_facts: DataFrame, daily: DataFrame) -> DataFrame:
    """Per seller: product-days with an offer, product-days on which that offer was the
    product's lowest price (ties count for every seller at the minimum), and the share.

    A competition view of the same facts the daily minimum comes from; the join is on
    (day, product), so a hot product spreads across its days.
    """
    minimum = daily.select("snapshot_date", "product_id", "min_price")
    offers = listing_facts.filter(F.col("seller_id").isNotNull()).select(
        "seller_id", "snapshot_date", "product_id", "price"
    )
    marked = offers.join(minimum, ["snapshot_date", "product_id"]).withColumn(
        "_leads", F.coalesce(F.col("price") == F.col("min_price"), F.lit(False))
    )
    per_day = marked.groupBy("seller_id", "snapshot_date", "product_id").agg(F.bool_or("_leads").alias("_leads"))
    return per_day.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("product_days"),
        F.count_if("_leads").alias("lowest_price_days"),
    ).withColumn("leadership_share", F.col("lowest_price_days") / F.col("product_days"))


def price_dispersion(listings: DataFrame) -> DataFrame:
    """How scattered a product's offers are each day: offers with a price, first and third
    quartile (interpolated, to cents), their spread, and the coefficient of variation
    (population standard deviation over the mean, 4 places; null when the mean is 0).

    Tight markets have a small spread; a large one flags outliers or mixed conditions. The
    per-day price array is bounded by one response's listings.
    """
    per_day = listings.groupBy("snapshot_date", "product_id").agg(
        F.count("price").alias("offers"),
        F.sort_array(F.collect_list("price")).alias("_prices"),
        F.stddev_pop(F.col("price").cast("double")).alias("_sd"),
        F.avg(F.col("price").cast("double")).alias("_mean"),
    )
    q1, q3 = sorted_quantile("_prices", 1), sorted_quantile("_prices", 3)
    return per_day.select(
        "snapshot_date",
        "product_id",
        "offers",
        q1.alias("q1_price"),
        q3.alias("q3_price"),
        (q3 - q1).cast("decimal(14,2)").alias("spread"),
        F.round(F.try_divide(F.col("_sd"), F.col("_mean")), 4).alias("variation"),
    )


def seller_churn(listings: DataFrame) -> DataFrame:
    """Per product and calendar week (weeks start on Monday) with listings: distinct sellers,
    sellers that appeared since the previous calendar week, and sellers that left.

    Presence sets are compared with anti-joins on a key shifted by one week, so a product
    with many sellers costs one row per seller and week, never pairs of sellers.
    """
    week = F.date_trunc("week", F.col("snapshot_date")).cast("date")
    present = listings.filter(F.col("seller_id").isNotNull()).select(
        "product_id", week.alias("week"), "seller_id"
    ).distinct()
    weeks = listings.select("product_id", week.alias("week")).distinct()
    keys = ["product_id", "week", "seller_id"]
    last_week = present.withColumn("week", F.date_add("week", 7))
    appeared = present.join(last_week, keys, "left_anti").groupBy("product_id", "week").agg(
        F.count(F.lit(1)).alias("appeared")
    )
    left = (
        last_week.join(present, keys, "left_anti")
        .join(weeks, ["product_id", "week"], "left_semi")
        .groupBy("product_id", "week")
        .agg(F.count(F.lit(1)).alias("left"))
    )
    sellers = present.groupBy("product_id", "week").agg(F.count(F.lit(1)).alias("sellers"))
    return (
        weeks.join(sellers, ["product_id", "week"], "left")
        .join(appeared, ["product_id", "week"], "left")
        .join(left, ["product_id", "week"], "left")
        .select(
            "product_id",
            "week",
            F.coalesce("sellers", F.lit(0)).alias("sellers"),
            F.coalesce("appeared", F.lit(0)).alias("appeared"),
            F.coalesce("left", F.lit(0)).alias("left"),
        )
    )


# Listing conditions compared side by side, in column order.
MIX_CONDITIONS = ["new", "used", "refurbished"]


def offer_condition_mix(listings: DataFrame) -> DataFrame:
    """Per product and day: listings and minimum price for new, used and refurbished offers,
    and how far the cheapest used offer sits below the cheapest new one (pct, null when
    either is missing). Other or missing conditions count only in ``listings``."""
    aggs = [F.count(F.lit(1)).alias("listings")]
    for c in MIX_CONDITIONS:
        is_c = F.col("condition") == c
        aggs.append(F.count_if(is_c).alias(f"{c}_listings"))
        aggs.append(F.min(F.when(is_c, F.col("price"))).alias(f"min_{c}_price"))
    per_day = listings.groupBy("snapshot_date", "product_id").agg(*aggs)
    return per_day.withColumn("used_vs_new_pct", pct(F.col("min_used_price"), F.col("min_new_price")))


def drop_followers(listing_facts: DataFrame, changes: DataFrame) -> DataFrame:
    """Per seller and product: days on which a competitor cut its price while the seller had
    an offer, how many of those the seller followed with a cut of its own the next day, and
    the share.

    Competitor cuts are counted as all cuts of the product that day minus the seller's own,
    so sellers are never paired with each other; following is an equi-join on the next day.
    """
    cuts = changes.filter((F.col("change_amount") < 0) & F.col("seller_id").isNotNull()).select(
        "product_id", "seller_id", F.col("change_date").alias("snapshot_date")
    )
    all_cuts = cuts.groupBy("product_id", "snapshot_date").agg(F.count(F.lit(1)).alias("_all"))
    own_cuts = cuts.groupBy("product_id", "seller_id", "snapshot_date").agg(F.count(F.lit(1)).alias("_own"))
    present = listing_facts.filter(F.col("seller_id").isNotNull()).select(
        "product_id", "seller_id", "snapshot_date"
    ).distinct()
    exposed = (
        present.join(all_cuts, ["product_id", "snapshot_date"])
        .join(own_cuts, ["product_id", "seller_id", "snapshot_date"], "left")
        .filter(F.col("_all") - F.coalesce(F.col("_own"), F.lit(0)) > 0)
        .select("product_id", "seller_id", "snapshot_date")
    )
    next_day_cuts = own_cuts.select(
        "product_id", "seller_id", F.date_sub("snapshot_date", 1).alias("snapshot_date"), F.lit(True).alias("_followed")
    )
    marked = exposed.join(next_day_cuts, ["product_id", "seller_id", "snapshot_date"], "left")
    return marked.groupBy("seller_id", "product_id").agg(
        F.count(F.lit(1)).alias("exposed_days"),
        F.count_if(F.coalesce(F.col("_followed"), F.lit(False))).alias("followed_days"),
    ).withColumn("follow_share", F.col("followed_days") / F.col("exposed_days"))


def store_vs_marketplace_prices(listings: DataFrame) -> DataFrame:
    """Per product and day: official-store offers and their cheapest price against the other
    offers and theirs, and how far the store sits above the rest (pct, null when either
    side is missing). Official means the listing itself names an official store."""
    offers = listings.withColumn("_store", F.col("official_store_id").isNotNull())
    per_day = offers.groupBy("snapshot_date", "product_id").agg(
        F.count_if(F.col("_store")).alias("store_offers"),
        F.min(F.when(F.col("_store"), F.col("price"))).alias("min_store_price"),
        F.count_if(~F.col("_store")).alias("other_offers"),
        F.min(F.when(~F.col("_store"), F.col("price"))).alias("min_other_price"),
    )
    return per_day.withColumn("store_premium_pct", pct(F.col("min_store_price"), F.col("min_other_price")))
