"""The tracked-product registry: replaced whole on every discovery."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.schemas import TRACKED_PRODUCTS


def replace_tracked_products(products: DataFrame, fingerprint: str, now: dt.datetime, path: str) -> DataFrame:
    """Overwrite the registry at ``path`` with ``products``; every row gets refreshed_at = now
    and the watchlist fingerprint. Products absent from the new selection disappear.
    Returns the registry read back."""
    rows = products.select(
        F.col("product_id"),
        F.coalesce(F.col("name"), F.lit("")).alias("name"),
        F.col("domain_id"),
        F.col("search"),
        F.lit(now).cast("timestamp").alias("refreshed_at"),
        F.lit(fingerprint).alias("watchlist_fingerprint"),
    )
    rows.write.mode("overwrite").parquet(path)
    return products.sparkSession.read.schema(TRACKED_PRODUCTS).parquet(path)
