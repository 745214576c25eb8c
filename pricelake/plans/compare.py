"""What changed between two builds of the same tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Key of each warehouse table.
KEYS = {
    "stg_listing_prices": "listing_day_id",
    "stg_products": "product_id",
    "scd_listing_prices": "listing_version_id",
    "dim_product": "product_id",
    "dim_seller": "seller_id",
    "fct_listing_daily": "listing_day_id",
    "fct_product_daily": "product_day_id",
    "fct_price_changes": "price_change_id",
    "mart_weekly_movers": "product_id",
}


def compare_tables(name: str, before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row: how many rows either table has, how many keys were added or removed, how many rows
    of a key in both differ, and the columns in which any of them does.

    Both tables are grouped by the key together, so each row moves once and null matches null.
    """
    columns = [c for c in before.columns if c != key]
    sides = [df.select(key, F.struct(*columns).alias("row"), F.lit(side).alias("side")) for side, df in (("before", before), ("after", after))]
    row = {side: F.max(F.when(F.col("side") == side, F.col("row"))).alias(side) for side in ("before", "after")}
    count = {side: F.count_if(F.col("side") == side).alias(f"n_{side}") for side in ("before", "after")}
    pairs = sides[0].unionByName(sides[1]).groupBy(key).agg(*row.values(), *count.values())
    both = (F.col("n_before") > 0) & (F.col("n_after") > 0)
    differs = {c: both & ~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")) for c in columns}
    found = pairs.agg(
        F.coalesce(F.sum("n_before"), F.lit(0)).alias("rows_before"), F.coalesce(F.sum("n_after"), F.lit(0)).alias("rows_after"),
        F.count_if(F.col("n_before") == 0).alias("added"), F.count_if(F.col("n_after") == 0).alias("removed"),
        F.count_if(reduce(lambda a, b: a | b, differs.values())).alias("changed"),
        F.array_compact(F.array(*[F.when(F.bool_or(d), F.lit(c)) for c, d in differs.items()])).alias("changed_columns"),
    )
    return found.select(F.lit(name).alias("table_name"), "*")


def compare_builds(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """``compare_tables`` for every warehouse table of two builds."""
    return reduce(DataFrame.unionByName, [compare_tables(name, before[name], after[name], key) for name, key in KEYS.items()])
