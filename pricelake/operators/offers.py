"""What offers do over time: changes from day to day, how long they last, days without any, and
prices that were typed wrong."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.keys import latest_per_key
from pricelake.functions.money import pct, sorted_median
from pricelake.operators.silver import ITEMS, latest_first
from pricelake.schemas import MONEY, PERCENT

# Terms of an offer whose change is reported.
TERMS = ["price", "original_price", "free_shipping", "logistic_type", "listing_type_id"]


def product_calendar(listings: DataFrame) -> DataFrame:
    """Each product's dates with listings, and its next such date."""
    days = listings.select("product_id", "snapshot_date").distinct()
    following = F.lead("snapshot_date").over(Window.partitionBy("product_id").orderBy("snapshot_date"))
    return days.withColumn("next_date", following)


def listing_changes(listings: DataFrame, dates: Iterable[dt.date] | None = None) -> DataFrame:
    """Offers that appeared, changed their terms or went away between a product's consecutive dates.

    One row per offer on only the later date ('insert'), only the earlier ('delete'), or both
    with different terms ('update'); ``change_date`` is the later date. All offers of a product's
    first date are inserts. With ``dates``, only changes of those dates are computed.

    Every listing takes part twice, as its own date's state and as what the next date is
    compared with, so one grouping by offer and date finds all three kinds.
    """
    days = product_calendar(listings)
    if dates is not None:
        wanted = list(dates)
        days = days.where(F.col("snapshot_date").isin(wanted) | F.col("next_date").isin(wanted))
    terms = F.struct(*TERMS)
    sides = F.array(
        F.struct(F.col("snapshot_date").alias("change_date"), terms.alias("now"), F.lit(None).cast(_terms_type(listings)).alias("before")),
        F.struct(F.col("next_date").alias("change_date"), F.lit(None).cast(_terms_type(listings)).alias("now"), terms.alias("before")),
    )
    placed = listings.select("product_id", "snapshot_date", "item_id", *TERMS).join(days, ["product_id", "snapshot_date"])
    placed = placed.select("product_id", "item_id", F.inline(sides)).where("change_date is not null")
    if dates is not None:
        placed = placed.where(F.col("change_date").isin(wanted))
    both = placed.groupBy("change_date", "product_id", "item_id").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in TERMS]))
    operation = (
        F.when(F.col("before").isNull(), "insert").when(F.col("now").isNull(), "delete").when(F.size(differing) > 0, "update")
    )
    return (
        both.withColumn("operation", operation).where("operation is not null")
        .select(
            "change_date", "product_id", "item_id", "operation",
            F.when(F.col("operation") == "update", differing).alias("changed_columns"), *[F.col(f"now.{c}").alias(c) for c in TERMS],
        )
    )


def _terms_type(listings: DataFrame) -> str:
    return listings.select(F.struct(*TERMS).alias("t")).schema["t"].dataType.simpleString()


def products_without_sellers(bronze: DataFrame) -> DataFrame:
    """Spells of days on which a product had no seller, and when sellers came back.

    A day's latest answer decides: 404 means no sellers, 200 sellers; any other answer, like a
    missing day, says nothing and neither counts nor ends a spell. ``sellers_back_date`` is null
    while a spell lasts.
    """
    answers = bronze.where((F.col("endpoint") == ITEMS) & F.col("product_id").isNotNull()).select(
        "snapshot_date", "product_id", "status", "fetched_at", "id"
    )
    known = latest_per_key(answers, ["snapshot_date", "product_id"], latest_first()).where(F.col("status").isin(200, 404))
    # All days of a spell share the next day with sellers, and no two spells do.
    later = Window.partitionBy("product_id").orderBy("snapshot_date").rowsBetween(1, Window.unboundedFollowing)
    back = F.min(F.when(F.col("status") == 200, F.col("snapshot_date"))).over(later)
    return (
        known.withColumn("sellers_back_date", back).where("status = 404")
        .groupBy("product_id", "sellers_back_date")
        .agg(F.min("snapshot_date").alias("first_date"), F.max("snapshot_date").alias("last_date"), F.count("*").alias("days_observed"))
        .select("product_id", "first_date", "last_date", "days_observed", "sellers_back_date")
    )


def offer_survival(listings: DataFrame, tracked: DataFrame) -> DataFrame:
    """Per watch group the estimated share of offers that last longer than a number of days.

    A product-limit estimate: offers still running count among those at risk up to their present
    length, so that they don't pass for short ones. Offers present on their product's first date
    are left out, as their start is unknown.
    """
    offers = listings.groupBy("product_id", "item_id").agg(F.min("snapshot_date").alias("first"), F.max("snapshot_date").alias("last"))
    products = offers.groupBy("product_id").agg(F.min("first").alias("opened"), F.max("last").alias("latest"))
    groups = tracked.select("product_id", "search")
    lengths = (
        offers.join(products, "product_id").where(F.col("first") > F.col("opened"))
        .join(groups, "product_id", "left")
        .groupBy("search", (F.datediff("last", "first") + 1).alias("days"))
        .agg(F.count("*").alias("offers"), F.count_if(F.col("last") < F.col("latest")).alias("ended"))
    )
    # From here on there is one row per group and length.
    by_length = Window.partitionBy("search").orderBy("days")
    longer = by_length.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    shorter = by_length.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = lengths.withColumn("at_risk", F.sum("offers").over(longer)).where("ended > 0")
    return at_risk.select(
        "search", F.col("days").cast("int").alias("days"), "at_risk", "ended", F.product(1 - F.col("ended") / F.col("at_risk")).over(shorter).alias("survival")
    )


def mistyped_prices(listings: DataFrame, days: int = 7, factor: int = 5) -> DataFrame:
    """Offers whose price is ``factor`` times the product's usual price or more, or that part of it.

    The usual price is the median of all prices above 0 of the product over the last ``days``
    dates up to the offer's own, so later dates never change a verdict.
    """
    priced = listings.where("price > 0")
    # A product has at most one response's offers a day, so a window's prices stay a short array.
    daily = priced.groupBy("product_id", "snapshot_date").agg(F.collect_list("price").alias("prices"))
    recent = Window.partitionBy("product_id").orderBy(F.unix_date("snapshot_date")).rangeBetween(1 - days, 0)
    gathered = daily.withColumn("prices", F.sort_array(F.flatten(F.collect_list("prices").over(recent))))
    usual = gathered.select("product_id", "snapshot_date", sorted_median("prices").alias("usual_price"))
    price, median = F.col("price"), F.col("usual_price")
    return (
        priced.join(usual, ["product_id", "snapshot_date"])
        .where((price >= median * factor) | (price * factor <= median))
        .select(
            "listing_day_id", "snapshot_date", "product_id", "item_id", "currency_id", "price", "usual_price",
            (price.cast("double") / median.cast("double")).alias("factor"),
        )
    )


def inflated_discounts(facts: DataFrame, days: int = 30) -> DataFrame:
    """Advertised discounts against the highest price that the same offer really had in the ``days``
    days before: whether its original price was ever asked, and the discount from what was."""
    before = Window.partitionBy("product_id", "item_id").orderBy(F.unix_date("snapshot_date")).rangeBetween(-days, -1)
    highest = F.col("highest_price")
    real = F.when(highest.isNull() | (highest == 0), None).when(F.col("price") >= highest, 0).otherwise(-pct("price", highest))
    return (
        facts.withColumn("highest_price", F.max("price").over(before).cast(MONEY)).where("discount_pct is not null")
        .select(
            "listing_day_id", "snapshot_date", "product_id", "item_id", "seller_id", "price", "original_price", "discount_pct",
            "highest_price", real.cast(PERCENT).alias("real_discount_pct"), (F.col("original_price") > highest).alias("is_inflated"),
        )
    )
