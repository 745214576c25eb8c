"""Incremental listing load with a lookback window, replacing whole product-days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators.silver import stg_listing_prices
from pricelake.plans import partitions
from pricelake.schemas import LISTING_COLUMNS, LISTINGS

LOOKBACK_DAYS = 3


def listing_cutoff(target: DataFrame | None, lookback_days: int = LOOKBACK_DAYS) -> dt.date | None:
    """max(target.snapshot_date) - lookback_days, or None for an empty target (full load).

    Read once, before anything is written, and used as a literal so the bronze scan prunes
    partitions.
    """
    if target is None:
        return None
    newest = target.agg(F.max("snapshot_date")).first()[0]
    return None if newest is None else newest - dt.timedelta(days=lookback_days)


def incremental_listing_prices(bronze: DataFrame, target: DataFrame | None,
                               lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The listing table after an incremental load: target rows dated before the cutoff plus
    freshly computed rows dated on or after it. Product-days in the window whose latest
    answer is now a failure lose their rows; rerunning gives the same table."""
    cutoff = listing_cutoff(target, lookback_days)
    if cutoff is None:
        return stg_listing_prices(bronze)
    recent = stg_listing_prices(bronze.filter(F.col("snapshot_date") >= F.lit(cutoff)))
    kept = target.filter(F.col("snapshot_date") < F.lit(cutoff)).select(*LISTING_COLUMNS)
    return kept.unionByName(recent.select(*LISTING_COLUMNS))


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LISTINGS).parquet(path).select(*LISTING_COLUMNS)


def load_listings(spark: SparkSession, bronze: DataFrame, path: str, lookback_days: int = LOOKBACK_DAYS,
                  full_refresh: bool = False) -> DataFrame:
    """Keep the listing table at ``path`` current and return it read back.

    First build or full refresh: every date is rewritten. Otherwise only dates on or after
    the cutoff are recomputed from bronze and replaced; dates in the window that lost all
    their rows are emptied. Older partitions are never touched.
    """
    target = read_listings(spark, path) if partitions.exists(spark, path) else None
    cutoff = None if full_refresh else listing_cutoff(target, lookback_days)
    if cutoff is None:
        fresh = stg_listing_prices(bronze).select(*LISTING_COLUMNS)
        partitions.replace_all(fresh, path)
        return read_listings(spark, path)
    window_dates = {
        r[0] for r in target.filter(F.col("snapshot_date") >= F.lit(cutoff)).select("snapshot_date").distinct().collect()
    }
    fresh = stg_listing_prices(bronze.filter(F.col("snapshot_date") >= F.lit(cutoff))).select(*LISTING_COLUMNS)
    partitions.replace_dates(fresh, path, LISTINGS, window_dates)
    return read_listings(spark, path)
