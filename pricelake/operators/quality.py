"""Data-quality checks. Row checks return the offending rows, so empty means pass.

The report runs every declared check: row-level tests of one table share a single
aggregation pass, uniqueness is one grouped count per column, and relationships are
anti-joins. The SCD2 invariants avoid pairing every version with every other.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.operators.history import versions_in_force

ERROR, WARN = "error", "warn"
FRESH_WARN_HOURS, FRESH_ERROR_HOURS = 26.0, 50.0


def _row_id(df: DataFrame) -> Column:
    return F.col(df.columns[0]).cast("string").alias("row_id")


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is null."""
    return df.filter(F.col(column).isNull()).select(_row_id(df), F.lit(None).cast("string").alias("value"))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values that occur more than once, with their counts."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("_v"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.col("_v").cast("string").alias("value"), "occurrences")
    )


def check_accepted_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Rows whose non-null value is outside the list (exact, case-sensitive)."""
    c = F.col(column)
    return df.filter(c.isNotNull() & ~c.isin(list(values))).select(_row_id(df), c.cast("string").alias("value"))


def check_positive(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is zero or negative; nulls pass."""
    c = F.col(column)
    return df.filter(c <= 0).select(_row_id(df), c.cast("string").alias("value"))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-null key matches no parent row."""
    keys = parent.select(F.col(key).alias("_parent_key")).filter(F.col("_parent_key").isNotNull())
    rows = child.filter(F.col(column).isNotNull()).select(_row_id(child), F.col(column).alias("_k"))
    return rows.join(keys, rows["_k"] == keys["_parent_key"], "left_anti").select(
        "row_id", F.col("_k").cast("string").alias("value")
    )


def check_freshness(bronze: DataFrame, now: dt.datetime | Column) -> DataFrame:
    """Age of the newest landing: 'error' beyond 50 hours (or when empty), 'warn' beyond 26."""
    now_c = now if isinstance(now, Column) else F.lit(now).cast("timestamp")
    newest = bronze.agg(F.max("loaded_at").alias("newest_loaded_at"))
    age = (F.unix_micros(now_c) - F.unix_micros(F.col("newest_loaded_at"))).cast("double") / F.lit(3.6e9)
    return newest.select(
        "newest_loaded_at",
        age.alias("age_hours"),
        F.when(F.col("newest_loaded_at").isNull(), F.lit(ERROR))
        .when(age > FRESH_ERROR_HOURS, F.lit(ERROR))
        .when(age > FRESH_WARN_HOURS, F.lit(WARN))
        .otherwise(F.lit("pass"))
        .alias("level"),
    )


def check_scd_single_current(scd: DataFrame) -> DataFrame:
    """Listings with more than one current version."""
    return (
        scd.filter(F.col("is_current"))
        .groupBy("product_id", "item_id")
        .agg(F.count(F.lit(1)).alias("current_versions"))
        .filter(F.col("current_versions") > 1)
    )


def check_scd_no_overlap(scd: DataFrame) -> DataFrame:
    """Pairs of versions of one listing where the earlier is open or ends after the later starts.

    A running maximum of earlier versions' ends first marks the versions that overlap
    anything; only those are paired, so a healthy history costs one sort and no join rows.
    """
    v = scd.select(
        "product_id", "item_id", "version_n", "valid_from", "valid_to",
    ).withColumn("_open", F.col("valid_to").isNull())
    w = Window.partitionBy("product_id", "item_id").orderBy("version_n").rowsBetween(
        Window.unboundedPreceding, -1
    )
    flagged = v.withColumn("_any_open_before", F.max(F.col("_open").cast("int")).over(w)).withColumn(
        "_max_end_before", F.max("valid_to").over(w)
    )
    later = flagged.filter(
        (F.col("_any_open_before") == 1) | (F.col("_max_end_before") > F.col("valid_from"))
    ).select(
        "product_id", "item_id", F.col("version_n").alias("later_version"), F.col("valid_from").alias("_later_from")
    )
    earlier = v.select(
        "product_id", "item_id", F.col("version_n").alias("earlier_version"),
        F.col("valid_to").alias("_earlier_to"),
    ).join(later.select("product_id", "item_id").distinct(), ["product_id", "item_id"], "left_semi")
    pairs = earlier.join(later, ["product_id", "item_id"]).filter(
        (F.col("earlier_version") < F.col("later_version"))
        & (F.col("_earlier_to").isNull() | (F.col("_earlier_to") > F.col("_later_from")))
    )
    return pairs.select("product_id", "item_id", "earlier_version", "later_version")


def check_scd_coverage(listings: DataFrame, scd: DataFrame) -> DataFrame:
    """Daily prices not covered by exactly one version at the same price."""
    probes = listings.select(
        "listing_day_id", "product_id", "item_id", F.col("snapshot_date").alias("probe_date"),
        F.col("price").alias("_row_price"),
    )
    per_row = versions_in_force(probes, scd).groupBy("listing_day_id", "product_id", "item_id", "probe_date", "_row_price").agg(
        F.count("version_n").alias("covering"),
        F.bool_and(F.col("price").eqNullSafe(F.col("_row_price")) | F.col("version_n").isNull()).alias("_all_eq"),
    )
    out = per_row.select(
        "listing_day_id",
        "covering",
        ((F.col("covering") > 0) & F.col("_all_eq")).alias("price_matches"),
    )
    return out.filter((F.col("covering") != 1) | ~F.col("price_matches"))


@dataclass(frozen=True)
class Check:
    """One declared test: kind is not_null, unique, accepted_values, positive, relationships
    or one of the history invariants."""

    table: str
    kind: str
    column: str | None = None
    severity: str = ERROR
    values: tuple[str, ...] = ()
    parent: tuple[str, str] | None = None
    needs: tuple[str, ...] = field(default=())

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.table}.{self.column}" if self.column else f"{self.kind}:{self.table}"


ENDPOINT_VALUES = ("/products/search", "/products/{id}", "/products/{id}/items")
CURRENCY_VALUES = ("ARS", "USD")
CONDITION_VALUES = ("new", "used", "refurbished", "not_specified")


def _key(table: str, column: str) -> list[Check]:
    return [Check(table, "unique", column), Check(table, "not_null", column)]


# Every declared test, table by table; all are errors except the listing condition.
DECLARED_CHECKS: list[Check] = [
    *_key("api_responses", "id"),
    Check("api_responses", "accepted_values", "endpoint", values=ENDPOINT_VALUES),
    *_key("stg_listing_prices", "listing_day_id"),
    Check("stg_listing_prices", "not_null", "snapshot_date"),
    Check("stg_listing_prices", "not_null", "product_id"),
    Check("stg_listing_prices", "not_null", "item_id"),
    Check("stg_listing_prices", "not_null", "seller_id"),
    Check("stg_listing_prices", "not_null", "price"),
    Check("stg_listing_prices", "positive", "price"),
    Check("stg_listing_prices", "accepted_values", "currency_id", values=CURRENCY_VALUES),
    Check("stg_listing_prices", "accepted_values", "condition", severity=WARN, values=CONDITION_VALUES),
    *_key("stg_products", "product_id"),
    Check("stg_products", "not_null", "name"),
    *_key("scd_listing_prices", "listing_version_id"),
    Check("scd_listing_prices", "not_null", "valid_from"),
    Check("scd_listing_prices", "not_null", "price"),
    Check("scd_listing_prices", "scd_single_current"),
    Check("scd_listing_prices", "scd_no_overlap"),
    Check("scd_listing_prices", "scd_coverage", needs=("stg_listing_prices",)),
    *_key("dim_product", "product_id"),
    Check("dim_product", "not_null", "display_name"),
    *_key("dim_seller", "seller_id"),
    *_key("fct_listing_daily", "listing_day_id"),
    Check("fct_listing_daily", "relationships", "product_id", parent=("dim_product", "product_id")),
    Check("fct_listing_daily", "relationships", "seller_id", parent=("dim_seller", "seller_id")),
    *_key("fct_product_daily", "product_day_id"),
    Check("fct_product_daily", "relationships", "product_id", parent=("dim_product", "product_id")),
    Check("fct_product_daily", "not_null", "min_price"),
    Check("fct_product_daily", "positive", "min_price"),
    Check("fct_product_daily", "not_null", "sellers"),
    Check("fct_product_daily", "positive", "sellers"),
    *_key("mart_weekly_movers", "product_id"),
    Check("mart_weekly_movers", "not_null", "change_pct"),
    *_key("fct_price_changes", "price_change_id"),
    Check("fct_price_changes", "relationships", "product_id", parent=("dim_product", "product_id")),
    Check("fct_price_changes", "not_null", "previous_price"),
    Check("fct_price_changes", "positive", "previous_price"),
    Check("fct_price_changes", "not_null", "new_price"),
    Check("fct_price_changes", "positive", "new_price"),
]

_ROW_KINDS = {"not_null", "accepted_values", "positive"}


def _row_condition(check: Check) -> Column:
    c = F.col(check.column)
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "positive":
        return F.coalesce(c <= 0, F.lit(False))
    return c.isNotNull() & ~c.isin(list(check.values))


def _result(check: Check, failures: Column) -> list[Column]:
    return [
        F.lit(check.table).alias("table_name"),
        F.lit(check.kind).alias("check_kind"),
        F.lit(check.column).cast("string").alias("column_name"),
        F.lit(check.name).alias("check_name"),
        F.lit(check.severity).alias("severity"),
        failures.cast("bigint").alias("failures"),
    ]


def _count(check: Check, df: DataFrame) -> DataFrame:
    return df.agg(*_result(check, F.count(F.lit(1))))


def _table_pass(table: DataFrame, row_checks: list[Check], unique: Check | None) -> DataFrame:
    """Failure counts of one table's row checks, and of its key's uniqueness, in one pass.

    Row conditions are counted per key inside the grouping that uniqueness needs anyway, so
    the table is read and shuffled once; without a uniqueness check it is a plain global
    aggregate with map-side partials.
    """
    counts = [F.count_if(_row_condition(c)).alias(f"_c{i}") for i, c in enumerate(row_checks)]
    if unique is None:
        totals = table.agg(*counts)
        results = [(c, F.col(f"_c{i}")) for i, c in enumerate(row_checks)]
    else:
        key = F.col(unique.column)
        per_key = table.groupBy(key.alias("_k")).agg(F.count(F.lit(1)).alias("_n"), *counts)
        totals = per_key.agg(
            F.count_if(F.col("_k").isNotNull() & (F.col("_n") > 1)).alias("_dup"),
            *[F.coalesce(F.sum(f"_c{i}"), F.lit(0)).alias(f"_c{i}") for i in range(len(row_checks))],
        )
        results = [(unique, F.col("_dup"))] + [(c, F.col(f"_c{i}")) for i, c in enumerate(row_checks)]
    stacked = F.array(*[F.struct(*_result(c, v)) for c, v in results])
    return totals.select(F.inline(stacked))


def run_checks(checks: list[Check], tables: dict[str, DataFrame]) -> DataFrame:
    """Failure count of each check over the given tables, one row per check.

    Failures are offending rows for row checks, duplicated values for uniqueness, orphan
    rows for relationships and offending listings or version pairs for history checks.
    """
    parts: list[DataFrame] = []
    per_table: dict[str, tuple[list[Check], list[Check]]] = {}
    for check in checks:
        if check.kind in _ROW_KINDS or check.kind == "unique":
            rows, uniques = per_table.setdefault(check.table, ([], []))
            (uniques if check.kind == "unique" else rows).append(check)
    for table, (rows, uniques) in per_table.items():
        parts.append(_table_pass(tables[table], rows, uniques[0] if uniques else None))
        for extra in uniques[1:]:
            parts.append(_count(extra, check_unique(tables[table], extra.column)))
    for check in checks:
        if check.kind in _ROW_KINDS or check.kind == "unique":
            continue
        df = tables[check.table]
        if check.kind == "relationships":
            parent_table, key = check.parent
            parts.append(_count(check, check_relationships(df, check.column, tables[parent_table], key)))
        elif check.kind == "scd_single_current":
            parts.append(_count(check, check_scd_single_current(df)))
        elif check.kind == "scd_no_overlap":
            parts.append(_count(check, check_scd_no_overlap(df)))
        elif check.kind == "scd_coverage":
            parts.append(_count(check, check_scd_coverage(tables["stg_listing_prices"], df)))
        else:
            raise ValueError(f"unknown check kind {check.kind}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def checks_for(table: str) -> list[Check]:
    return [c for c in DECLARED_CHECKS if c.table == table]


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Run every declared check whose tables are present; one row per check with its
    failure count, severity and verdict."""
    present = [
        c for c in DECLARED_CHECKS
        if c.table in tables
        and (c.parent is None or c.parent[0] in tables)
        and all(n in tables for n in c.needs)
    ]
    return run_checks(present, tables)
