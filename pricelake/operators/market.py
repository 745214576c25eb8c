"""The market as a whole: prices by brand, line and model, in dollars, against usual levels, and how
many sellers compete."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.money import pct, sorted_median
from pricelake.operators.gold import last_day
from pricelake.schemas import MONEY, PERCENT

SKETCH_SIZE = 14  # log2 of a sketch's registers: a standard error of 0.8 %, at most 16 KB each


def carried_rates(dates: DataFrame, rates: DataFrame) -> DataFrame:
    """The rate of every date: its own, else the latest earlier one; dates before the first rate are
    left out. ``dates`` has ``snapshot_date``, ``rates`` also ``ars_per_usd``, at most one per date."""
    known = rates.select("snapshot_date", "ars_per_usd", F.lit(False).alias("asked"))
    asked = dates.select("snapshot_date").distinct().select("snapshot_date", F.lit(None).cast("decimal(14,2)").alias("ars_per_usd"), F.lit(True).alias("asked"))
    # One row per calendar day, so ordering them all in one task is cheap at any size of the data.
    so_far = Window.orderBy("snapshot_date", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = known.union(asked).withColumn("ars_per_usd", F.last("ars_per_usd", ignorenulls=True).over(so_far))
    return carried.where("asked and ars_per_usd is not null").select("snapshot_date", "ars_per_usd")


def usd_price_changes(listings: DataFrame, rates: DataFrame) -> DataFrame:
    """Each product-day's lowest price in pesos and in dollars, and both changes since the product's
    previous row. Offers in other currencies, without a price or on a date without a rate don't count."""
    by_date = carried_rates(listings, rates)
    offers = listings.where(F.col("price").isNotNull() & F.col("currency_id").isin("ARS", "USD")).select("snapshot_date", "product_id", "price", "currency_id")
    rate, price, in_usd = F.col("ars_per_usd"), F.col("price"), F.col("currency_id") == "USD"
    daily = offers.join(by_date, "snapshot_date").groupBy("snapshot_date", "product_id", "ars_per_usd").agg(
        F.round(F.min(F.when(in_usd, price * rate).otherwise(price)), 2).cast(PERCENT).alias("min_price_ars"),
        F.round(F.min(F.when(in_usd, price).otherwise(price / rate)), 2).cast(PERCENT).alias("min_price_usd"),
    )
    days = Window.partitionBy("product_id").orderBy("snapshot_date")
    return daily.select(
        "*",
        pct("min_price_ars", F.lag("min_price_ars").over(days)).alias("change_pct_ars"),
        pct("min_price_usd", F.lag("min_price_usd").over(days)).alias("change_pct_usd"),
    )


def below_usual_prices(daily: DataFrame, products: DataFrame, days: int = 30) -> DataFrame:
    """Products of the last day of data, their cheapest price then against the median of their
    cheapest prices over the ``days`` days before."""
    latest = last_day(daily)
    today = F.col("snapshot_date") == latest
    earlier = ~today & (F.col("snapshot_date") >= F.date_sub(latest, days))
    found = (
        daily.groupBy("product_id")
        .agg(
            F.bool_or(today).alias("listed"),
            F.max(F.when(today, F.col("min_price"))).alias("current_price"),
            F.sort_array(F.collect_list(F.when(earlier, F.col("min_price")))).alias("before"),
        )
        .where("listed")
        .withColumn("usual_price", sorted_median("before"))
    )
    return found.join(products.select("product_id", "display_name", "search"), "product_id", "left").select(
        "product_id", "display_name", "search", F.col("current_price").cast(MONEY).alias("current_price"), "usual_price",
        F.size("before").cast("long").alias("days_compared"), pct("current_price", "usual_price").alias("difference_pct"),
        (F.col("current_price") < F.col("usual_price")).alias("is_below_usual"),
    )


def shipping_cost_of_free(facts: DataFrame) -> DataFrame:
    """Per product and day, the cheapest offer with free shipping against the cheapest without."""
    free = F.coalesce(F.col("free_shipping"), F.lit(False))
    lowest = facts.groupBy("snapshot_date", "product_id").agg(
        F.min(F.when(free, F.col("price"))).alias("min_price_free"), F.min(F.when(~free, F.col("price"))).alias("min_price_other")
    )
    return lowest.select(
        "*", (F.col("min_price_free") - F.col("min_price_other")).cast(MONEY).alias("premium"), pct("min_price_free", "min_price_other").alias("premium_pct")
    )


def market_rollup(listings: DataFrame, products: DataFrame) -> DataFrame:
    """Prices, offers, products and sellers of each day by brand, line and model, with the subtotals
    of every level in one pass. ``level`` tells a subtotal from a group whose attribute is null."""
    keys = ["snapshot_date", "brand", "line", "model"]
    placed = listings.select("snapshot_date", "product_id", "seller_id", F.round(F.col("price") * 100).cast("long").alias("cents")).join(
        products.select("product_id", "brand", "line", "model"), "product_id", "left"
    )
    # Halves of a cent are exact in a double, so the median is rounded as decimals would be.
    cents = F.round(F.percentile("cents", F.lit(0.5)), 0)
    money = lambda c: (c.cast("long").cast("decimal(18,0)") / 100).cast(MONEY)
    found = placed.groupingSets([keys, keys[:3], keys[:2], keys[:1]], *keys).agg(
        F.grouping_id(*keys).alias("_level"), F.count("*").alias("listings"), F.count_distinct("product_id").alias("products"),
        F.count_distinct("seller_id").alias("sellers"), money(F.min("cents")).alias("min_price"), money(cents).alias("median_price"),
        money(F.max("cents")).alias("max_price"),
    )
    level = F.element_at(F.create_map(*[F.lit(x) for pair in ((0, "model"), (1, "line"), (3, "brand"), (7, "all")) for x in pair]), F.col("_level").cast("int"))
    return found.select("snapshot_date", level.alias("level"), *keys[1:], "listings", "products", "sellers", "min_price", "median_price", "max_price")


def seller_summaries(listings: DataFrame, tracked: DataFrame) -> DataFrame:
    """A sketch of the distinct sellers of each date and watch group; its size is bounded however
    many sellers there are, and sketches of any dates can be merged."""
    return (
        listings.select("snapshot_date", "product_id", "seller_id").join(tracked.select("product_id", "search"), "product_id", "left")
        .groupBy("snapshot_date", "search").agg(F.hll_sketch_agg("seller_id", F.lit(SKETCH_SIZE)).alias("sellers"))
    )


def sellers_between(summaries: DataFrame, first: Column, last: Column) -> DataFrame:
    """Estimated distinct sellers per watch group over any range of dates, from the summaries alone."""
    chosen = summaries.where(F.col("snapshot_date").between(first, last)).groupBy("search")
    return chosen.agg(F.hll_sketch_estimate(F.hll_union_agg("sellers")).cast("double").alias("sellers"))


def seller_reach(summaries: DataFrame) -> DataFrame:
    """Estimated distinct sellers per date and watch group over the last 1, 7 and 30 days."""
    by_day = Window.partitionBy("search").orderBy(F.unix_date("snapshot_date"))
    return summaries.select(
        "snapshot_date", "search",
        *[
            F.hll_sketch_estimate(F.hll_union_agg("sellers").over(by_day.rangeBetween(1 - days, 0))).cast("double").alias(name)
            for days, name in ((1, "sellers_1_day"), (7, "sellers_7_days"), (30, "sellers_30_days"))
        ],
    )
