"""Type-2 history of every listing, and point-in-time lookups against it.

The history is built with windows only (no self-joins): a product calendar gives each
listing day its product's previous and next observed dates; a per-listing window flags
changes and gaps, a running sum numbers the versions, and a group-by closes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.keys import joined_key

# Columns whose change starts a new version, compared null-safely.
TRACKED = ["price", "original_price", "free_shipping", "logistic_type", "listing_type_id"]

SCD_COLUMNS = [
    "listing_version_id", "product_id", "item_id", "seller_id", "version_n", "price",
    "original_price", "free_shipping", "logistic_type", "listing_type_id", "valid_from",
    "valid_to", "is_current", "last_seen_date", "days_observed",
]


def product_calendar(listings: DataFrame) -> DataFrame:
    """Each product's observed dates (days with at least one listing) with the previous and
    next observed date. One row per product-day, so it stays small even for a hot product."""
    days = listings.select("product_id", "snapshot_date").distinct()
    w = Window.partitionBy("product_id").orderBy("snapshot_date")
    return days.select(
        "product_id",
        "snapshot_date",
        F.lag("snapshot_date").over(w).alias("prev_cal_date"),
        F.lead("snapshot_date").over(w).alias("next_cal_date"),
    )


def scd_listing_prices(listings: DataFrame) -> DataFrame:
    """Versions of each (product_id, item_id) with half-open validity [valid_from, valid_to).

    A version starts on first sight, when a tracked value changes, or when the listing missed
    the product's previous observed day. valid_to is the product's next observed date after
    the version's last day, null while current. Values come from the version's first row.
    """
    cal = product_calendar(listings)
    rows = listings.select("product_id", "item_id", "snapshot_date", "seller_id", *TRACKED).join(
        cal, ["product_id", "snapshot_date"]
    )
    w = Window.partitionBy("product_id", "item_id").orderBy("snapshot_date")
    prev_date = F.lag("snapshot_date").over(w)
    changed = F.lit(False)
    for c in TRACKED:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = prev_date.isNull() | changed | ~prev_date.eqNullSafe(F.col("prev_cal_date"))
    flagged = rows.withColumn("_start", starts.cast("int"))
    numbered = flagged.withColumn(
        "version_n",
        F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"),
    )
    first = F.min_by(F.struct("seller_id", *TRACKED), "snapshot_date")
    versions = numbered.groupBy("product_id", "item_id", "version_n").agg(
        first.alias("_first"),
        F.min("snapshot_date").alias("valid_from"),
        F.max("snapshot_date").alias("last_seen_date"),
        F.count(F.lit(1)).cast("int").alias("days_observed"),
        F.max_by(F.struct("next_cal_date"), "snapshot_date").alias("_end"),
    )
    return versions.select(
        joined_key("product_id", "item_id", "version_n").alias("listing_version_id"),
        "product_id",
        "item_id",
        F.col("_first.seller_id").alias("seller_id"),
        "version_n",
        *[F.col(f"_first.{c}").alias(c) for c in TRACKED],
        "valid_from",
        F.col("_end.next_cal_date").alias("valid_to"),
        F.col("_end.next_cal_date").isNull().alias("is_current"),
        "last_seen_date",
        "days_observed",
    )


def versions_in_force(probes: DataFrame, scd: DataFrame) -> DataFrame:
    """All columns of ``probes`` with number, price and validity of every version in force on
    ``probe_date``; null where there is none.

    A version is repeated once per month in which its listing is probed, so an equality join
    by listing and month leaves only that month's versions to compare. A probe far outside
    the history adds one month, not the time up to it.
    """
    listing = ["product_id", "item_id"]
    probed = probes.groupBy(*listing).agg(F.collect_set(F.trunc("probe_date", "month")).alias("_months"))
    covered = F.filter(
        "_months",
        lambda m: (m >= F.trunc("valid_from", "month")) & (F.col("valid_to").isNull() | (m < F.col("valid_to"))),
    )
    versions = scd.join(probed, listing).select(
        F.col("product_id").alias("_product"), F.col("item_id").alias("_item"), F.explode(covered).alias("_month"),
        "version_n", "price", "valid_from", "valid_to",
    )
    in_force = (
        (F.col("product_id") == F.col("_product"))
        & (F.col("item_id") == F.col("_item"))
        & (F.trunc("probe_date", "month") == F.col("_month"))
        & (F.col("valid_from") <= F.col("probe_date"))
        & (F.col("valid_to").isNull() | (F.col("probe_date") < F.col("valid_to")))
    )
    return probes.join(versions, in_force, "left").drop("_product", "_item", "_month")


def price_as_of(probes: DataFrame, scd: DataFrame) -> DataFrame:
    """Attach to each probe (product_id, item_id, probe_date) every version in force that day.

    In force means valid_from <= probe_date < valid_to (valid_to null is open). A probe with
    no such version keeps one row with null version columns; repeated probes are kept.
    """
    return versions_in_force(probes.select("product_id", "item_id", "probe_date"), scd)


def listing_lifetimes(scd: DataFrame, changes: DataFrame) -> DataFrame:
    """Per listing: first and last day seen, days observed, versions, price changes and the
    date of the last change (null if its price never changed)."""
    per_listing = scd.groupBy("product_id", "item_id").agg(
        F.min("valid_from").alias("first_seen_date"),
        F.max("last_seen_date").alias("last_seen_date"),
        F.sum("days_observed").cast("bigint").alias("days_observed"),
        F.count(F.lit(1)).alias("versions"),
        F.bool_or("is_current").alias("is_current"),
    )
    moves = changes.groupBy("product_id", "item_id").agg(
        F.count(F.lit(1)).alias("price_changes"), F.max("change_date").alias("last_change_date")
    )
    return per_listing.join(moves, ["product_id", "item_id"], "left").select(
        "product_id",
        "item_id",
        "first_seen_date",
        "last_seen_date",
        "days_observed",
        "versions",
        F.coalesce(F.col("price_changes"), F.lit(0)).cast("bigint").alias("price_changes"),
        "last_change_date",
        "is_current",
    )
