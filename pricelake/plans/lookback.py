"""What the daily incremental load gets wrong because responses landed after its lookback.

Each load rewrites only the dates on or after its cutoff, so a date's rows are those of the last
load that reached it, computed from what had landed by then. One plan finds how each
product-day's answer changed from landing day to landing day; the cutoffs follow from that with
a few numbers per date, and no load is run again.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.operators.silver import ITEMS, listings_from_responses, parsed_payload
from pricelake.plans.incremental import LOOKBACK_DAYS
from pricelake.schemas import LISTING_COLUMNS
from pricelake.session import LOCAL_TZ, materialize


def landing_day(loaded_at: Column | str = "loaded_at") -> Column:
    """Local date on which a response landed; session time is UTC."""
    return F.to_date(F.from_utc_timestamp(loaded_at, LOCAL_TZ))


def landed_answers(bronze: DataFrame) -> DataFrame:
    """Per product-day and landing day, the latest answer that landed that day: when it was fetched,
    its row id, its status and whether it offers anything."""
    offers = (F.col("status") == 200) & F.try_variant_get(parsed_payload("payload"), "$.results[0]", "variant").isNotNull()
    answer = F.struct("fetched_at", "id", "status", offers.alias("offers"))
    prices = bronze.where((F.col("endpoint") == ITEMS) & F.col("product_id").isNotNull())
    return prices.groupBy("snapshot_date", "product_id", landing_day().alias("landed")).agg(F.max(answer).alias("answer"))


def last_loads(answers: DataFrame, landings: list[dt.date], lookback_days: int = LOOKBACK_DAYS) -> dict[dt.date, dt.date]:
    """For each date with answers, the last daily load that rewrote it.

    A load's cutoff depends on the newest date that the table held before it. For that it is
    enough to know how many products offered something on a date as of each landing day; these
    counts are small, one per date and landing day on which they changed.
    """
    so_far = Window.partitionBy("snapshot_date", "product_id").orderBy("landed").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = answers.withColumn("offers", F.max("answer").over(so_far)["offers"].cast("int"))
    before = F.lag("offers", 1, 0).over(Window.partitionBy("snapshot_date", "product_id").orderBy("landed"))
    changes = states.withColumn("change", F.col("offers") - before).groupBy("landed", "snapshot_date").agg(F.sum("change").alias("change"))
    by_load = defaultdict(dict)
    for landed, date, change in changes.collect():
        by_load[landed][date] = change

    offering: dict[dt.date, int] = defaultdict(int)
    held: set[dt.date] = set()
    last: dict[dt.date, dt.date] = {}
    for load in landings:
        for date, change in by_load[load].items():
            offering[date] += change
        cutoff = max(held) - dt.timedelta(days=lookback_days) if held else dt.date.min
        reached = {date for date in offering if date >= cutoff}
        last.update(dict.fromkeys(reached, load))
        held = {date for date in held if date < cutoff} | {date for date in reached if offering[date] > 0}
    return last


def lookback_losses(bronze: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Product-days that the daily loads left different from a full build: how many of their listings
    are missing, should have gone (``stale``) or differ in any column (``changed``)."""
    spark = bronze.sparkSession
    answers = materialize(landed_answers(bronze), "landed-answers")
    landings = [r[0] for r in bronze.select(landing_day().alias("d")).distinct().orderBy("d").collect()]
    last = last_loads(answers, landings, lookback_days)
    loads = F.broadcast(spark.createDataFrame(sorted(last.items()), "snapshot_date date, last_load date"))

    # A date that no load reached after its first answers landed has no row in ``loads``.
    seen = F.when(F.col("landed") <= F.col("last_load"), F.col("answer"))
    both = answers.join(loads, "snapshot_date", "left").groupBy("snapshot_date", "product_id").agg(F.max(seen).alias("loaded"), F.max("answer").alias("full"))
    differing = both.where(~F.col("loaded.id").eqNullSafe(F.col("full.id")))
    sides = F.array(*[F.struct(F.col(f"{side}.id").alias("id"), F.col(f"{side}.status").alias("answered"), F.lit(side).alias("side")) for side in ("loaded", "full")])
    wanted = materialize(differing.select(F.inline(sides)).where("answered = 200"), "differing-answers")

    responses = bronze.join(wanted.select("id", "side"), "id")
    values = F.struct(*[c for c in LISTING_COLUMNS if c not in ("snapshot_date", "product_id", "item_id")])
    listed = [
        listings_from_responses(responses.where(F.col("side") == side)).select("snapshot_date", "product_id", "item_id", values.alias("row"), F.lit(side).alias("side"))
        for side in ("loaded", "full")
    ]
    # Collected per listing: at most one row of either side.
    row = lambda side: F.get(F.collect_list(F.when(F.col("side") == side, F.col("row"))), F.lit(0))
    pairs = listed[0].unionByName(listed[1]).groupBy("snapshot_date", "product_id", "item_id").agg(row("loaded").alias("loaded"), row("full").alias("full"))
    here, there = F.col("loaded").isNotNull(), F.col("full").isNotNull()
    return (
        pairs.groupBy("snapshot_date", "product_id")
        .agg(
            F.count_if(~here).alias("missing_listings"), F.count_if(~there).alias("stale_listings"),
            F.count_if(here & there & (F.col("loaded") != F.col("full"))).alias("changed_listings"),
        )
        .where("missing_listings + stale_listings + changed_listings > 0")
    )
