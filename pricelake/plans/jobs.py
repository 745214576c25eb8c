"""Entry points: one function per query, each taking (spark, tables_dir).

``tables_dir`` holds the landed tables as Parquet (``api_responses``, ``tracked_products``,
``run_events``, ``watch_rules``, ``watch_pins``, ``availability``). Each function reads what
it needs with declared schemas and returns a lazy DataFrame over the whole tables.
Parameters that a dashboard user would pick (a product, groups, "now") are derived from
the data itself so the jobs are deterministic:

- the featured product is the one with the most daily facts (ties: smallest id);
- the groups are every watch group of the registry;
- "now" is the newest instant in the table a check reads (bronze loaded_at, run ts).

Jobs that write (landing, exports, the warehouse, the registry) write under a fresh folder
inside the session's checkpoint directory and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators import analytics, catalog, discovery, gold, history, market, offers, quality, reports, runlog, silver
from pricelake.plans import compare, lookback, refresh, warehouse
from pricelake.session import LOCAL_TZ, checkpoint_dir, configure, materialize
from pricelake.sources import bronze as bronze_io
from pricelake.sources.tables import read_table

STALE_AFTER_DAYS = 7
WEEK = 7
MONTH = 30


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base, name)


def scratch(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint directory for a job's written output."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


# ---- shared building blocks -------------------------------------------------------------

class Tables:
    """The tables one job builds on, each computed at most once per job.

    The typed listing table feeds most queries several times over (facts, dimensions and
    the "last day" scalar subqueries), so it is checkpointed once into the shared
    checkpoint folder: every branch then reads the checkpoint instead of re-scanning bronze,
    re-shuffling responses and re-parsing JSON, and lineage stays short if an executor is
    lost. Jobs that read the listings once pass ``reuse=False`` and skip the write (the
    history reads them twice, for its rows and for the product calendar).
    """

    def __init__(self, spark: SparkSession, base: str, reuse: bool = True):
        self.spark, self.base, self.reuse = spark, base, reuse

    def table(self, name: str) -> DataFrame:
        return _t(self.spark, self.base, name)

    @cached_property
    def bronze(self) -> DataFrame:
        return self.table("api_responses")

    @cached_property
    def tracked(self) -> DataFrame:
        return self.table("tracked_products")

    @cached_property
    def listings(self) -> DataFrame:
        listings = silver.stg_listing_prices(self.bronze)
        # No figure needs the long texts, so they are neither parsed nor stored.
        return materialize(listings.drop("warranty", "tags"), "listings") if self.reuse else listings

    @cached_property
    def products(self) -> DataFrame:
        return silver.stg_products(self.bronze)

    @cached_property
    def dim_product(self) -> DataFrame:
        return gold.dim_product(self.products, self.tracked)

    @cached_property
    def dim_seller(self) -> DataFrame:
        return gold.dim_seller(self.listings)

    @cached_property
    def facts(self) -> DataFrame:
        return gold.fct_listing_daily(self.listings)

    @cached_property
    def daily(self) -> DataFrame:
        return gold.fct_product_daily(self.listings)

    @cached_property
    def scd(self) -> DataFrame:
        return history.scd_listing_prices(self.listings)

    @cached_property
    def changes(self) -> DataFrame:
        return gold.fct_price_changes(self.scd)

    @cached_property
    def weekly(self) -> DataFrame:
        return gold.mart_weekly_movers(self.daily, self.dim_product, WEEK)

    @cached_property
    def weekly_changes(self) -> DataFrame:
        return gold.weekly_changes(self.daily, self.dim_product, WEEK)

    @cached_property
    def runs(self) -> DataFrame:
        return runlog.fold_run_log(self.table("run_events"))

    @cached_property
    def recent_runs(self) -> DataFrame:
        return analytics.recent_runs(self.runs)

    @cached_property
    def recent_changes(self) -> DataFrame:
        return analytics.recent_price_changes(self.changes, self.dim_product, self.listings, MONTH)

    @cached_property
    def grid(self) -> DataFrame:
        return analytics.daily_grid(self.daily, self.dim_product, MONTH)

    @cached_property
    def groups(self) -> DataFrame:
        return self.tracked.select("search")

    @cached_property
    def rules(self) -> DataFrame:
        return self.table("watch_rules")

    @cached_property
    def refs(self) -> DataFrame:
        return discovery.resolve_product_refs(self.table("watch_pins"))

    @cached_property
    def candidates(self) -> DataFrame:
        return discovery.search_candidates(self.bronze, self.rules, discovery.latest_search_run(self.bronze))

    @cached_property
    def matched(self) -> DataFrame:
        return discovery.match_watchlist(self.candidates, self.rules)

    @cached_property
    def selection(self) -> DataFrame:
        return discovery.select_tracked_products(
            self.matched, self.table("availability"), self.bronze, self.rules, self.refs
        )


def featured_product(daily: DataFrame) -> Column:
    """The product with the most daily facts (ties: smallest id), as a scalar subquery."""
    counts = daily.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.min_by("product_id", F.struct(-F.col("n"), F.col("product_id")))).scalar()


# ---- silver -----------------------------------------------------------------------------

def latest_daily_response(spark: SparkSession, base: str) -> DataFrame:
    """The latest listing response per local day and product, kept only when it succeeded."""
    return silver.latest_daily_response(Tables(spark, base).bronze)


def stg_listing_prices(spark: SparkSession, base: str) -> DataFrame:
    """Typed listing rows from each product-day's latest successful listing response."""
    return silver.stg_listing_prices(Tables(spark, base).bronze)


def catalog_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Main catalog attributes (brand, line, model, colour, memory, RAM) of every
    successful detail; a body that cannot be read has none of them."""
    details = Tables(spark, base).bronze.filter((F.col("endpoint") == silver.DETAIL) & (F.col("status") == 200))
    return silver.catalog_attributes(details)


def stg_products(spark: SparkSession, base: str) -> DataFrame:
    """Latest readable catalog detail per product, with its main attributes as columns."""
    return Tables(spark, base).products


def unparsable_responses(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine report. The offending bronze rows, bodies included, are written aside with
    their reason; listing and product parsing already leave them out."""
    out = scratch(spark, "quarantine")
    silver.quarantined_rows(Tables(spark, base).bronze).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*silver.QUARANTINE_COLUMNS)


def scd_listing_prices(spark: SparkSession, base: str) -> DataFrame:
    """Type-2 price history of every listing."""
    return Tables(spark, base).scd


def price_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Every listing-day probed against the history: the version in force that day."""
    t = Tables(spark, base)
    probes = t.listings.select("product_id", "item_id", F.col("snapshot_date").alias("probe_date"))
    return history.price_as_of(probes, t.scd)


# ---- gold -------------------------------------------------------------------------------

def clean_product_names(spark: SparkSession, base: str) -> DataFrame:
    """Catalog names with their tidy display names."""
    return gold.clean_product_names(Tables(spark, base).products)


def dim_product(spark: SparkSession, base: str) -> DataFrame:
    """Product dimension: attributes, display name and watch group."""
    return Tables(spark, base).dim_product


def dim_seller(spark: SparkSession, base: str) -> DataFrame:
    """Seller dimension: latest location, activity span, products offered, official store."""
    return Tables(spark, base, reuse=False).dim_seller


def fct_listing_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily listing facts with discount and fulfilment flag."""
    return Tables(spark, base, reuse=False).facts


def fct_product_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per product and day: offer count, price distribution and change of the minimum."""
    return Tables(spark, base, reuse=False).daily


def fct_price_changes(spark: SparkSession, base: str) -> DataFrame:
    """Price-change events between consecutive versions of a listing."""
    return Tables(spark, base).changes


def mart_weekly_movers(spark: SparkSession, base: str) -> DataFrame:
    """Products seen on the last day with their weekly change of the cheapest price."""
    return Tables(spark, base).weekly


def weekly_drops_from_bronze(spark: SparkSession, base: str) -> DataFrame:
    """Which products' cheapest price fell most this week, straight from raw responses."""
    return Tables(spark, base).weekly.select(
        "product_id", "display_name", "search", "base_date", "as_of_date", "days_compared",
        "base_price", "current_price", "change_amount", "change_pct", "sellers", "drop_rank",
    )


# ---- analytical queries -----------------------------------------------------------------

def overview(spark: SparkSession, base: str) -> DataFrame:
    """Headline figures of the last day of data."""
    t = Tables(spark, base)
    return analytics.overview(t.facts, t.daily)


def movers(spark: SparkSession, base: str) -> DataFrame:
    """Weekly movers for display, biggest fall first."""
    return analytics.movers(Tables(spark, base).weekly_changes)


def products_with_history(spark: SparkSession, base: str) -> DataFrame:
    """Products with daily facts, for a product picker."""
    t = Tables(spark, base)
    return analytics.products_with_history(t.dim_product, t.daily)


def product_history(spark: SparkSession, base: str) -> DataFrame:
    """The featured product's daily series."""
    t = Tables(spark, base)
    return analytics.product_history(t.daily, featured_product(t.daily))


def product_listings(spark: SparkSession, base: str) -> DataFrame:
    """The featured product's offers on its own last day, with seller details."""
    t = Tables(spark, base)
    return analytics.product_listings(t.facts, t.dim_seller, featured_product(t.daily))


def recent_price_changes(spark: SparkSession, base: str) -> DataFrame:
    """Price changes of the last 30 days of data, with product name and group."""
    return Tables(spark, base).recent_changes


def recent_runs(spark: SparkSession, base: str) -> DataFrame:
    """The 60 newest runs, public columns only."""
    return Tables(spark, base).recent_runs


def price_index(spark: SparkSession, base: str) -> DataFrame:
    """Unweighted daily price index rebased to 100 at each product's first minimum."""
    return analytics.price_index(Tables(spark, base, reuse=False).daily)


def daily_grid(spark: SparkSession, base: str) -> DataFrame:
    """Minimum price and its change per product over the last 30 days of data."""
    return Tables(spark, base).grid


def market_mix(spark: SparkSession, base: str) -> DataFrame:
    """How the last day's offers sell: shipping, fulfilment, official store, discounts."""
    t = Tables(spark, base)
    return analytics.market_mix(t.facts, t.dim_seller)


def changes_summary(spark: SparkSession, base: str) -> DataFrame:
    """Drops and rises of the last 7 days of data."""
    t = Tables(spark, base)
    return analytics.changes_summary(t.changes, t.listings, WEEK)


def sellers_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Distinct last-day sellers per seller state."""
    t = Tables(spark, base)
    return analytics.sellers_by_state(t.facts, t.dim_seller)


# ---- reports ----------------------------------------------------------------------------

def top_movers(spark: SparkSession, base: str) -> DataFrame:
    """The five largest weekly falls and rises."""
    return reports.top_movers(Tables(spark, base).weekly_changes, 5)


def movers_summary(spark: SparkSession, base: str) -> DataFrame:
    """Products that changed price this week, and the longest comparison."""
    return reports.movers_summary(Tables(spark, base).weekly_changes)


def change_stats(spark: SparkSession, base: str) -> DataFrame:
    """Drops, rises and exact median change among all watch groups' recent changes."""
    t = Tables(spark, base)
    return reports.change_stats(t.recent_changes, t.groups)


def changes_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Recent change counts per day and direction for all watch groups."""
    t = Tables(spark, base)
    return reports.changes_per_day(t.recent_changes, t.groups)


def change_heatmap(spark: SparkSession, base: str) -> DataFrame:
    """Product-by-day matrix of the minimum-price change over the last 30 days."""
    return reports.change_heatmap(Tables(spark, base).grid, MONTH)


def product_trends(spark: SparkSession, base: str) -> DataFrame:
    """Per product over the last 30 days: price series, last price and trend."""
    return reports.product_trends(Tables(spark, base).grid)


def top_states(spark: SparkSession, base: str) -> DataFrame:
    """The eight states with most last-day sellers plus the rest."""
    return reports.top_states(sellers_by_state(spark, base), 8)


def price_series_long(spark: SparkSession, base: str) -> DataFrame:
    """The featured product's minimum and median as two chart series."""
    return reports.price_series_long(product_history(spark, base))


def product_headlines(spark: SparkSession, base: str) -> DataFrame:
    """Each product's figures on its latest day."""
    return reports.product_headlines(Tables(spark, base, reuse=False).daily)


def index_headline(spark: SparkSession, base: str) -> DataFrame:
    """Latest price-index value, its distance from 100 and the first date."""
    return reports.index_headline(analytics.price_index(Tables(spark, base, reuse=False).daily))


def run_health(spark: SparkSession, base: str) -> DataFrame:
    """Health of the recent runs as of the newest run event."""
    t = Tables(spark, base)
    now = t.table("run_events").select(F.max("ts")).scalar()
    return reports.run_health(t.recent_runs, now)


def runs_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Run counts per local day and status."""
    return reports.runs_per_day(Tables(spark, base).recent_runs)


def listing_report(spark: SparkSession, base: str) -> DataFrame:
    """The featured product's offers formatted for export."""
    return reports.listing_report(product_listings(spark, base))


def price_change_report(spark: SparkSession, base: str) -> DataFrame:
    """Recent price changes formatted for export."""
    return reports.price_change_report(Tables(spark, base).recent_changes)


# ---- data quality -----------------------------------------------------------------------

def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    """Listings without a price."""
    return quality.check_not_null(Tables(spark, base, reuse=False).listings, "price")


def check_unique(spark: SparkSession, base: str) -> DataFrame:
    """Listing-day keys that occur more than once."""
    return quality.check_unique(Tables(spark, base, reuse=False).listings, "listing_day_id")


def check_accepted_values(spark: SparkSession, base: str) -> DataFrame:
    """Listings in a currency other than ARS or USD."""
    return quality.check_accepted_values(Tables(spark, base, reuse=False).listings, "currency_id", list(quality.CURRENCY_VALUES))


def check_positive(spark: SparkSession, base: str) -> DataFrame:
    """Listings priced at zero or below."""
    return quality.check_positive(Tables(spark, base, reuse=False).listings, "price")


def check_relationships(spark: SparkSession, base: str) -> DataFrame:
    """Listing facts whose product has no dimension row."""
    t = Tables(spark, base)
    return quality.check_relationships(t.facts, "product_id", t.dim_product, "product_id")


def check_freshness(spark: SparkSession, base: str, now: dt.datetime | None = None) -> DataFrame:
    """Age of the newest landing at ``now``, by default as of that landing."""
    bronze = Tables(spark, base).bronze
    return quality.check_freshness(bronze, now or bronze.select(F.max("loaded_at")).scalar())


def check_scd_single_current(spark: SparkSession, base: str) -> DataFrame:
    """Listings with more than one current version."""
    return quality.check_scd_single_current(Tables(spark, base).scd)


def check_scd_no_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Overlapping versions of one listing."""
    return quality.check_scd_no_overlap(Tables(spark, base).scd)


def check_scd_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Listing-days not covered by exactly one version at their price."""
    t = Tables(spark, base)
    return quality.check_scd_coverage(t.listings, t.scd)


def warehouse_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """All warehouse tables for the quality report; those read by several checks are written
    once and read back."""
    t = Tables(spark, base)
    for name in ("products", "scd", "dim_product", "dim_seller", "daily"):
        setattr(t, name, materialize(getattr(t, name), name))
    return {
        "api_responses": t.bronze,
        "stg_listing_prices": t.listings,
        "stg_products": t.products,
        "scd_listing_prices": t.scd,
        "dim_product": t.dim_product,
        "dim_seller": t.dim_seller,
        "fct_listing_daily": t.facts,
        "fct_product_daily": t.daily,
        "fct_price_changes": t.changes,
        "mart_weekly_movers": t.weekly,
    }


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Every declared data-quality check over the warehouse tables."""
    return quality.quality_report(warehouse_tables(spark, base))


def build_warehouse(spark: SparkSession, base: str) -> DataFrame:
    """Build and check the nine warehouse tables in a fresh folder. Raw listings always hold a few
    missing prices and foreign currencies, so failed checks are counted but stop nothing."""
    t = Tables(spark, base)
    warnings = {check.name: quality.WARN for check in quality.DECLARED_CHECKS}
    return warehouse.build_warehouse(spark, t.bronze, t.tracked, scratch(spark, "warehouse"), severities=warnings)


# ---- ingest and run log -----------------------------------------------------------------

def land_bronze_batch(spark: SparkSession, base: str) -> DataFrame:
    """Land the responses as one batch into a fresh bronze log, stamped with the newest
    landing instant of the input."""
    responses = Tables(spark, base).bronze
    now = responses.agg(F.max("loaded_at")).first()[0]
    return bronze_io.append_bronze(responses, scratch(spark, "bronze"), now)


def bronze_jsonl_export(spark: SparkSession, base: str) -> DataFrame:
    """The responses written as JSON Lines folders per local date and read back."""
    path = scratch(spark, "bronze-jsonl")
    bronze_io.write_bronze_jsonl(Tables(spark, base).bronze, path)
    return bronze_io.read_bronze_jsonl(spark, path)


def fold_run_log(spark: SparkSession, base: str) -> DataFrame:
    """Run events folded into one row per run."""
    return Tables(spark, base).runs


# ---- product selection ------------------------------------------------------------------

def resolve_product_refs(spark: SparkSession, base: str) -> DataFrame:
    """Pinned refs normalised to product ids or rejected with a reason."""
    return Tables(spark, base).refs


def search_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Ranked candidates per watch rule from the latest run's search pages."""
    return Tables(spark, base).candidates


def match_watchlist(spark: SparkSession, base: str) -> DataFrame:
    """Each candidate tested against its rule's include and exclude patterns."""
    return Tables(spark, base).matched


def pinned_products(spark: SparkSession, base: str) -> DataFrame:
    """Pinned products with a catalog detail, under their first pin's group."""
    t = Tables(spark, base)
    return discovery.pinned_products(t.refs, t.bronze)


def select_tracked_products(spark: SparkSession, base: str) -> DataFrame:
    """The products to track: pins, then each rule's greedy quota."""
    return Tables(spark, base).selection


def discovery_preview(spark: SparkSession, base: str) -> DataFrame:
    """Dry-run report per watch group of a discovery."""
    t = Tables(spark, base)
    return discovery.discovery_preview(t.selection, t.matched, t.table("availability"))


def registry_staleness(spark: SparkSession, base: str) -> DataFrame:
    """Staleness against the fingerprint of the latest refresh, as of that refresh."""
    tracked = Tables(spark, base).tracked
    latest = tracked.select(F.max_by("watchlist_fingerprint", F.struct("refreshed_at", "product_id"))).scalar()
    now = tracked.select(F.max("refreshed_at")).scalar()
    return discovery.registry_staleness(tracked, latest, now, STALE_AFTER_DAYS)


def refresh_tracked_products(spark: SparkSession, base: str) -> DataFrame:
    """A discovery over the latest search run when the registry is stale for the current
    watchlist, written as the new registry."""
    t = Tables(spark, base)
    discovery.validate_rule_patterns(t.rules)
    pins = t.table("watch_pins")
    fingerprint = spark.range(1).select(discovery.watchlist_fingerprint(t.rules, pins)).first()[0]
    now = t.bronze.agg(F.max("loaded_at")).first()[0]
    return refresh.refresh_tracked_products(
        t.bronze, t.rules, pins, t.table("availability"), t.tracked,
        fingerprint, now, scratch(spark, "registry"), STALE_AFTER_DAYS,
    )


def pending_price_fetches(spark: SparkSession, base: str) -> DataFrame:
    """Tracked products still lacking a price response in the latest run that priced any."""
    t = Tables(spark, base)
    prices = t.bronze.filter(F.col("endpoint") == silver.ITEMS)
    run = prices.select(F.max_by("run_id", F.struct("fetched_at", "id"))).scalar()
    return discovery.pending_price_fetches(t.tracked, t.bronze, run)


def run_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per run: products priced, with and without sellers, and listings."""
    return discovery.run_coverage(Tables(spark, base).bronze)


# ---- further questions over the same tables ---------------------------------------------

def seller_price_leadership(spark: SparkSession, base: str) -> DataFrame:
    """How often each seller offers a product's lowest price."""
    t = Tables(spark, base)
    return analytics.seller_price_leadership(t.facts, t.daily)


def listing_lifetimes(spark: SparkSession, base: str) -> DataFrame:
    """Lifetime of every listing: span, versions and price changes."""
    t = Tables(spark, base)
    return history.listing_lifetimes(t.scd, t.changes)


def price_dispersion(spark: SparkSession, base: str) -> DataFrame:
    """Spread of offer prices per product and day."""
    return analytics.price_dispersion(Tables(spark, base, reuse=False).listings)


def seller_churn(spark: SparkSession, base: str) -> DataFrame:
    """Sellers appearing and leaving per product and week."""
    return analytics.seller_churn(Tables(spark, base).listings)


def offer_condition_mix(spark: SparkSession, base: str) -> DataFrame:
    """Listings and cheapest price by condition per product and day."""
    return analytics.offer_condition_mix(Tables(spark, base, reuse=False).listings)


def drop_followers(spark: SparkSession, base: str) -> DataFrame:
    """How often each seller follows a competitor's price cut on the next day."""
    t = Tables(spark, base)
    return analytics.drop_followers(t.facts, t.changes)


def store_vs_marketplace_prices(spark: SparkSession, base: str) -> DataFrame:
    """Official-store prices against the rest of the marketplace per product and day."""
    return analytics.store_vs_marketplace_prices(Tables(spark, base, reuse=False).listings)


# ---- offers and the market over time ------------------------------------------------------

def lookback_losses(spark: SparkSession, base: str) -> DataFrame:
    """Product-days that the daily incremental load holds wrongly, to be loaded again."""
    return lookback.lookback_losses(Tables(spark, base).bronze)


def products_without_sellers(spark: SparkSession, base: str) -> DataFrame:
    """Spells of days on which a product had no seller."""
    return offers.products_without_sellers(Tables(spark, base).bronze)


def offer_survival(spark: SparkSession, base: str) -> DataFrame:
    """How long offers last in each watch group."""
    t = Tables(spark, base, reuse=False)
    return offers.offer_survival(t.listings, t.tracked)


def mistyped_prices(spark: SparkSession, base: str) -> DataFrame:
    """Offers priced wrong by an order of magnitude, written aside, with the listing table written
    without them."""
    listings = materialize(silver.stg_listing_prices(Tables(spark, base).bronze), "all-listings")
    found = materialize(offers.mistyped_prices(listings), "mistyped-prices")
    kept = listings.join(found.select("listing_day_id"), "listing_day_id", "left_anti")
    kept.select(*listings.columns).write.mode("overwrite").parquet(scratch(spark, "listings-without-mistyped"))
    return found


def inflated_discounts(spark: SparkSession, base: str) -> DataFrame:
    """Advertised discounts against what the offer really cost in the month before."""
    return offers.inflated_discounts(Tables(spark, base, reuse=False).facts, MONTH)


def below_usual_prices(spark: SparkSession, base: str) -> DataFrame:
    """Products that cost less today than usual over the month before."""
    t = Tables(spark, base)
    return market.below_usual_prices(t.daily, t.dim_product, MONTH)


def shipping_cost_of_free(spark: SparkSession, base: str) -> DataFrame:
    """What free shipping adds to the cheapest price, per product and day."""
    return market.shipping_cost_of_free(Tables(spark, base, reuse=False).facts)


def market_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Daily prices, offers and sellers by brand, line and model, with subtotals."""
    t = Tables(spark, base, reuse=False)
    return market.market_rollup(t.listings, t.products)


def seller_reach(spark: SparkSession, base: str) -> DataFrame:
    """Sellers competing in each watch group over a day, a week and a month, from daily summaries."""
    t = Tables(spark, base, reuse=False)
    return market.seller_reach(materialize(market.seller_summaries(t.listings, t.tracked), "seller-summaries"))


def same_product_groups(spark: SparkSession, base: str) -> DataFrame:
    """Catalog entries grouped by the product they describe."""
    return catalog.same_product_groups(Tables(spark, base).products)


def _build(spark: SparkSession, base: str, landed_before: dt.datetime | None = None) -> dict[str, DataFrame]:
    """The nine warehouse tables from the responses that had landed before an instant."""
    t = Tables(spark, base)
    if landed_before is not None:
        t.bronze = t.bronze.where(F.col("loaded_at") < F.lit(landed_before))
    t.listings = materialize(silver.stg_listing_prices(t.bronze), "listings")
    t.products, t.scd = materialize(t.products, "products"), materialize(t.scd, "history")
    return {
        "stg_listing_prices": t.listings, "stg_products": t.products, "scd_listing_prices": t.scd, "dim_product": t.dim_product, "dim_seller": t.dim_seller,
        "fct_listing_daily": t.facts, "fct_product_daily": t.daily, "fct_price_changes": t.changes, "mart_weekly_movers": t.weekly,
    }


def compare_builds(spark: SparkSession, base: str) -> DataFrame:
    """What the newest day's landings changed in every warehouse table: a build from what had landed
    by local midnight at the start of the latest date against a build from everything."""
    newest = Tables(spark, base).bronze.select(F.to_utc_timestamp(F.max("snapshot_date").cast("timestamp"), LOCAL_TZ)).first()[0]
    return compare.compare_builds(_build(spark, base, newest), _build(spark, base))
