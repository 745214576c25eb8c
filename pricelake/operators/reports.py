"""Report analytics behind the dashboard pages: top-k lists, summaries, pivots, series and a
formatted export. Each is a Spark plan; none gathers a table into Python."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions import formats
from pricelake.functions.ranking import exact_median
from pricelake.session import LOCAL_TZ

OTHER_STATES = "Otras"
CHEAPEST_SERIES = "Más barato"
MEDIAN_SERIES = "Mediana"


def _ranked(df: DataFrame, order: list[Column], k: int, direction: str) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.select(
        F.lit(direction).alias("direction"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "product_id",
        "display_name",
        "change_pct",
        "current_price",
        "base_price",
    )


def top_movers(weekly: DataFrame, k: int = 5) -> DataFrame:
    """The k largest weekly falls and the k largest rises; zero and null are in neither."""
    ties = [F.col("display_name").asc_nulls_last(), F.col("product_id").asc()]
    drops = _ranked(weekly.filter(F.col("change_pct") < 0), [F.col("change_pct").asc(), *ties], k, "drop")
    rises = _ranked(weekly.filter(F.col("change_pct") > 0), [F.col("change_pct").desc(), *ties], k, "rise")
    return drops.unionByName(rises)


def movers_summary(weekly: DataFrame) -> DataFrame:
    """Changed (non-zero at one decimal) and unchanged counts, and the longest comparison."""
    changed = F.abs(F.col("change_pct")) > F.lit(0.05)
    return weekly.agg(
        F.count_if(changed).alias("changed"),
        F.count_if(~F.coalesce(changed, F.lit(False))).alias("unchanged"),
        F.max("days_compared").alias("max_days_compared"),
    ).withColumn("full_week", F.col("max_days_compared") >= 7)


def _in_groups(recent: DataFrame, groups: list[str] | DataFrame) -> DataFrame:
    """Rows of the chosen groups; rows with a null group never count."""
    named = recent.filter(F.col("search").isNotNull())
    if isinstance(groups, DataFrame):
        chosen = groups.select(F.col(groups.columns[0]).alias("search")).filter(F.col("search").isNotNull())
        return named.join(chosen.distinct(), "search", "left_semi")
    return named.filter(F.col("search").isin(list(groups)))


def change_stats(recent: DataFrame, groups: list[str] | DataFrame) -> DataFrame:
    """Drops, rises and the exact median change_pct among the chosen groups' changes."""
    rows = _in_groups(recent, groups)
    median = exact_median(rows, "change_pct")
    return rows.agg(
        F.count_if(F.col("change_pct") < 0).alias("drops"),
        F.count_if(F.col("change_pct") > 0).alias("rises"),
    ).select("drops", "rises", median.alias("median_change_pct"))


def changes_per_day(recent: DataFrame, groups: list[str] | DataFrame) -> DataFrame:
    """Change counts per day and direction; anything not negative counts as a rise."""
    rows = _in_groups(recent, groups)
    direction = F.when(F.col("change_pct") < 0, F.lit("drop")).otherwise(F.lit("rise"))
    return (
        rows.groupBy("change_date", direction.alias("direction"))
        .agg(F.count(F.lit(1)).alias("changes"))
        .orderBy("change_date", "direction")
    )


def window_dates(last: dt.date, days: int) -> list[dt.date]:
    """The ``days`` dates ending on ``last``, oldest first."""
    return [last - dt.timedelta(days=days - 1 - i) for i in range(days)]


def change_heatmap(grid: DataFrame, days: int = 30) -> DataFrame:
    """Product-by-day matrix of min_price_change_pct; one column per date of the window,
    named YYYY-MM-DD, with null where the product has no fact that day.

    The pivot values are the window's dates, listed up front so Spark needs no extra pass
    to discover them; only the last date is read first.
    """
    last = grid.agg(F.max("snapshot_date")).first()[0]
    keys = ["product_id", "display_name", "search"]
    if last is None:
        return grid.select(*keys).limit(0)
    dates = window_dates(last, days)
    labels = [d.isoformat() for d in dates]
    labelled = grid.withColumn("_day", F.date_format("snapshot_date", "yyyy-MM-dd"))
    return (
        labelled.groupBy(*keys)
        .pivot("_day", labels)
        .agg(F.first("min_price_change_pct"))
        .orderBy("search", F.col("display_name").asc_nulls_last(), "product_id")
    )


def product_trends(grid: DataFrame) -> DataFrame:
    """Per product: its minimum prices ordered by date, last price and 100 * (last/first - 1).

    A product's window holds at most one row per day of the grid, so its array is bounded.
    """
    points = F.sort_array(F.collect_list(F.struct("snapshot_date", "min_price")))
    per = grid.groupBy("product_id").agg(
        F.first("display_name").alias("display_name"),
        F.first("search").alias("search"),
        points.alias("_points"),
    )
    first = F.get(F.col("_points"), 0)["min_price"]
    last = F.try_element_at(F.col("_points"), F.lit(-1))["min_price"]
    trend = F.when(
        first.isNotNull() & (first != 0) & last.isNotNull(),
        F.lit(100.0) * (last.cast("double") / first.cast("double") - F.lit(1.0)),
    )
    return per.select(
        "product_id",
        "display_name",
        "search",
        F.transform("_points", lambda p: p["min_price"]).alias("prices"),
        last.alias("last_price"),
        trend.alias("trend_pct"),
    )


def top_states(states: DataFrame, n: int = 8) -> DataFrame:
    """The first n states by sellers plus an 'Otras' row summing the rest when above 0.

    The state list is bounded by the country's provinces, so one ordered window is cheap.
    """
    w = Window.orderBy(F.desc("sellers"), F.asc("state"))
    ranked = states.select(F.row_number().over(w).cast("int").alias("position"), "state", "sellers")
    head = ranked.filter(F.col("position") <= n)
    rest = ranked.filter(F.col("position") > n).agg(F.sum("sellers").alias("sellers"))
    other = rest.filter(F.col("sellers") > 0).select(
        F.lit(n + 1).cast("int").alias("position"), F.lit(OTHER_STATES).alias("state"),
        F.col("sellers").cast("bigint").alias("sellers"),
    )
    return head.unionByName(other).orderBy("position")


def price_series_long(history: DataFrame) -> DataFrame:
    """A product's minimum and median as two series of (snapshot_date, series, price) rows,
    carrying max_price and sellers; null prices stay as rows."""
    series = F.array(
        F.struct(F.lit(CHEAPEST_SERIES).alias("series"), F.col("min_price").alias("price")),
        F.struct(F.lit(MEDIAN_SERIES).alias("series"), F.col("median_price").alias("price")),
    )
    return history.select("snapshot_date", "max_price", "sellers", F.inline(series)).select(
        "snapshot_date", "series", "price", "max_price", "sellers"
    )


def product_headlines(daily: DataFrame) -> DataFrame:
    """Each product's figures on its latest day."""
    latest = F.max_by(
        F.struct("snapshot_date", "min_price", "min_price_change_pct", "median_price", "sellers",
                 "price_gap_pct", "max_price"),
        "snapshot_date",
    )
    return daily.groupBy("product_id").agg(latest.alias("_l")).select("product_id", "_l.*")


def index_headline(index: DataFrame) -> DataFrame:
    """Latest index value, its distance from 100 and the first date; no row when empty."""
    agg = index.agg(
        F.max("snapshot_date").alias("latest_date"),
        F.max_by("price_index", "snapshot_date").alias("price_index"),
        F.min("snapshot_date").alias("first_date"),
        F.count(F.lit(1)).alias("_n"),
    )
    return agg.filter(F.col("_n") > 0).select(
        "latest_date", "price_index", (F.col("price_index") - F.lit(100.0)).alias("variation"), "first_date"
    )


def _hours_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(3.6e9)


def run_health(recent: DataFrame, now: dt.datetime | Column, stale_hours: float = 26.0) -> DataFrame:
    """Last success, hours since, success rate among finished runs, median success duration
    and whether the last success is older than ``stale_hours``."""
    now_c = now if isinstance(now, Column) else F.lit(now).cast("timestamp")
    success = F.col("status") == "success"
    finished = F.col("status") != "running"
    agg = recent.agg(
        F.max(F.when(success, F.col("started_at"))).alias("last_success_at"),
        F.avg(F.when(finished, F.when(success, F.lit(1.0)).otherwise(F.lit(0.0)))).alias("success_rate"),
        F.median(F.when(success, F.col("duration_s").cast("double"))).alias("median_duration_s"),
    )
    hours = _hours_between(now_c, F.col("last_success_at"))
    return agg.select(
        "last_success_at",
        hours.alias("hours_since"),
        "success_rate",
        "median_duration_s",
        F.coalesce(hours > F.lit(stale_hours), F.lit(False)).alias("stale"),
    )


def runs_per_day(recent: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Run counts per local start date and status."""
    run_date = F.to_date(F.from_utc_timestamp("started_at", tz))
    return (
        recent.groupBy(run_date.alias("run_date"), "status")
        .agg(F.count(F.lit(1)).alias("runs"))
        .orderBy(F.col("run_date").asc_nulls_last(), "status")
    )


def listing_report(listings: DataFrame, base_url: str = formats.LISTING_BASE_URL) -> DataFrame:
    """Export table of one product's offers, formatted for people.

    Money reads '$ 2.345.679', percentages '7,5 %', conditions get labels, missing flags are
    false, the location is 'city, state', and each offer links to its listing page.
    Missing text is an em dash.
    """
    return listings.select(
        "item_id",
        formats.money_text(F.col("price")).alias("price"),
        formats.money_text(F.col("original_price")).alias("original_price"),
        formats.percent_text(F.col("discount_pct"), signed=False).alias("discount"),
        formats.condition_label(F.col("condition")).alias("condition"),
        F.coalesce(F.col("free_shipping"), F.lit(False)).alias("free_shipping"),
        F.coalesce(F.col("is_full"), F.lit(False)).alias("full"),
        F.coalesce(F.col("is_official_store"), F.lit(False)).alias("official_store"),
        formats.location_text(F.col("seller_city"), F.col("seller_state")).alias("location"),
        formats.listing_link(F.col("item_id"), base_url).alias("link"),
    )


def price_change_report(recent: DataFrame, groups: DataFrame | list[str] | None = None, base_url: str = formats.LISTING_BASE_URL) -> DataFrame:
    """Export table of recent price changes, formatted for people: day and month, product, price
    before and now, difference, change and a link to the offer.

    Only products of the watch ``groups`` are listed, by default of any group; a product without
    a group never is. Missing numbers are an em dash.
    """
    chosen = recent.where("search is not null") if groups is None else _in_groups(recent, groups)
    return chosen.select(
        F.date_format("change_date", "dd/MM").alias("date"),
        F.col("product_name").alias("product"),
        formats.money_text(F.col("previous_price")).alias("before"),
        formats.money_text(F.col("new_price")).alias("now"),
        formats.money_text(F.col("change_amount")).alias("difference"),
        formats.percent_text(F.col("change_pct")).alias("change"),
        formats.listing_link(F.col("item_id"), base_url).alias("link"),
    )
