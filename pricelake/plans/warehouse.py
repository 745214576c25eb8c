"""Build the nine silver and gold tables from bronze and the registry, checking each."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.operators import gold, history, silver
from pricelake.operators.quality import DECLARED_CHECKS, ERROR, WARN, checks_for, run_checks
from pricelake.plans import partitions
from pricelake.plans.incremental import LOOKBACK_DAYS, load_listings

# Facts read mostly by date ranges ("the last day", "the last 30 days") are written
# partitioned by date so those reads prune files.
DATE_PARTITIONED = {"fct_listing_daily": "snapshot_date", "fct_product_daily": "snapshot_date"}

SUMMARY = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("error_failures", T.LongType()),
        T.StructField("warn_failures", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


@dataclass(frozen=True)
class Model:
    name: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]


# Build order; each model lists the warehouse tables it is computed from.
MODELS = [
    Model("stg_products", (), lambda bronze, tracked: silver.stg_products(bronze)),
    Model("scd_listing_prices", ("stg_listing_prices",), lambda listings: history.scd_listing_prices(listings)),
    Model("dim_product", ("stg_products",), lambda products: products),
    Model("dim_seller", ("stg_listing_prices",), lambda listings: gold.dim_seller(listings)),
    Model("fct_listing_daily", ("stg_listing_prices",), lambda listings: gold.fct_listing_daily(listings)),
    Model("fct_product_daily", ("stg_listing_prices",), lambda listings: gold.fct_product_daily(listings)),
    Model("fct_price_changes", ("scd_listing_prices",), lambda scd: gold.fct_price_changes(scd)),
    Model("mart_weekly_movers", ("fct_product_daily", "dim_product"),
          lambda daily, products: gold.mart_weekly_movers(daily, products)),
]


def _failures(table: str, tables: dict[str, DataFrame], severities: Mapping[str, str]) -> tuple[int, int]:
    runnable = [
        replace(c, severity=severities.get(c.name, c.severity)) for c in checks_for(table)
        if (c.parent is None or c.parent[0] in tables) and all(n in tables for n in c.needs)
    ]
    if not runnable:
        return 0, 0
    totals = run_checks(runnable, tables).groupBy("severity").agg(F.sum("failures").alias("n")).collect()
    by = {r["severity"]: int(r["n"] or 0) for r in totals}
    return by.get(ERROR, 0), by.get(WARN, 0)


def build_warehouse(spark: SparkSession, bronze: DataFrame, tracked: DataFrame, path: str,
                    full_refresh: bool = False, lookback_days: int = LOOKBACK_DAYS,
                    severities: Mapping[str, str] | None = None) -> DataFrame:
    """Write the warehouse under ``path`` and report one row per written table.

    Listings load incrementally (unless ``full_refresh`` or on the first build); the other
    eight tables are rebuilt from what was written before them. Each table's declared
    checks run right after it is written, against the tables read back from disk; a table
    whose inputs failed an error-level check is skipped, and so are its dependants.
    Rebuilding on the same inputs writes the same tables.

    ``severities`` maps names of checks to "error" or "warn" and overrides their declared level,
    so that a build goes on although known faults of the data are still counted.
    """
    severities = severities or {}
    unknown = severities.keys() - {c.name for c in DECLARED_CHECKS} | set(severities.values()) - {ERROR, WARN}
    if unknown:
        raise ValueError(f"unknown checks or severities: {sorted(unknown)}")
    tables: dict[str, DataFrame] = {}
    failed: set[str] = set()
    summary: list[tuple] = []

    def record(name: str, df: DataFrame) -> None:
        tables[name] = df
        errors, warns = _failures(name, tables, severities)
        summary.append((name, df.count(), errors, warns, errors == 0))
        if errors:
            failed.add(name)

    listings = load_listings(spark, bronze, os.path.join(path, "stg_listing_prices"), lookback_days, full_refresh)
    record("stg_listing_prices", listings)
    for model in MODELS:
        if any(i in failed or i not in tables for i in model.inputs):
            continue
        if model.name == "stg_products":
            df = model.build(bronze, tracked)
        elif model.name == "dim_product":
            df = gold.dim_product(tables["stg_products"], tracked)
        else:
            df = model.build(*[tables[i] for i in model.inputs])
        out = os.path.join(path, model.name)
        column = DATE_PARTITIONED.get(model.name)
        if column:
            partitions.replace_all(df, out, column)
        else:
            df.write.mode("overwrite").parquet(out)
        record(model.name, spark.read.parquet(out).select(*df.columns))
    return spark.createDataFrame(summary, SUMMARY)
