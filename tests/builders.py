"""Small hand-built inputs for tests: bronze responses, listings and registries.

All ids, names, prices and sellers here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.schemas import BRONZE, RUN_EVENTS, TRACKED_PRODUCTS
from pricelake.sources.bronze import bronze_records

ITEMS = "/products/{id}/items"
DETAIL = "/products/{id}"
SEARCH = "/products/search"
UTC = dt.timezone.utc


def ts(day: int, hour: int = 15, minute: int = 0, year: int = 2026, month: int = 1) -> dt.datetime:
    return dt.datetime(year, month, day, hour, minute, tzinfo=UTC)


def listing(item, seller, price, original=None, state="Mendoza", city="Capital", condition="new",
            free=True, logistic="drop_off", listing_type="gold_special", store=None, **extra):
    body = {
        "item_id": item, "seller_id": seller, "price": price, "original_price": original,
        "currency_id": "ARS", "condition": condition, "listing_type_id": listing_type,
        "official_store_id": store,
        "shipping": {"free_shipping": free, "logistic_type": logistic},
        "seller_address": {"state": {"name": state}, "city": {"name": city}},
        "warranty": "Garantía de fábrica: 12 meses", "tags": ["good_quality_thumbnail"],
    }
    body.update(extra)
    return body


def items_response(rid, run, product, fetched, listings=None, status=200, payload=None):
    if payload is None:
        payload = json.dumps({"paging": {"total": len(listings or [])}, "results": listings or []}) \
            if status == 200 else json.dumps({"message": "No winners found", "status": status})
    return (rid, run, ITEMS, f"/products/{product}/items", "{}", status, product, fetched, payload)


def detail_response(rid, run, product, fetched, name, attributes, status=200, domain="MLA-CELLPHONES"):
    payload = json.dumps({"id": product, "name": name, "domain_id": domain, "family_name": name,
                          "status": "active", "attributes": attributes})
    return (rid, run, DETAIL, f"/products/{product}", "{}", status, product, fetched, payload)


def search_response(rid, run, fetched, query, offset, results, domain="MLA-CELLPHONES", status=200):
    params = {"status": "active", "site_id": "MLA", "q": query, "limit": 30, "offset": offset}
    if domain is not None:
        params["domain_id"] = domain
    payload = json.dumps({"paging": {"total": len(results)}, "results": results})
    return (rid, run, SEARCH, "/products/search", json.dumps(params), status, None, fetched, payload)


RAW = "id long, run_id string, endpoint string, path string, params string, status int, product_id string, fetched_at timestamp, payload string"


def bronze(spark: SparkSession, rows: list[tuple], loaded: dt.datetime | None = None) -> DataFrame:
    """Bronze rows (snapshot_date from fetched_at, loaded_at an hour after fetching)."""
    raw = spark.createDataFrame(rows, RAW)
    rec = bronze_records(raw)
    landed = F.lit(loaded).cast("timestamp") if loaded else F.col("fetched_at") + F.expr("INTERVAL 1 HOUR")
    return rec.withColumn("loaded_at", landed).select(*BRONZE.fieldNames())


def attr(id_, value):
    return {"id": id_, "name": id_.title(), "value_name": value}


# --- end-to-end scenario: a drill, a lamp and a kettle, watched on three days of a week -----
# The drill's first offer goes missing once and comes back cheaper; the lamp's second day is
# withdrawn by a later 404; the kettle is first seen on the last day, a week after the first.

DRILL, LAMP, KETTLE = "MLA7301", "MLA7302", "MLA7303"
DRILL_A, DRILL_B, LAMP_A, KETTLE_A = "MLA93", "MLA94", "MLA95", "MLA96"
MON, THU, NEXT_MON = dt.date(2026, 2, 2), dt.date(2026, 2, 5), dt.date(2026, 2, 9)


def golden_bronze(spark: SparkSession) -> DataFrame:
    def on(day: int, hour: int = 14) -> dt.datetime:
        return ts(day, hour, month=2)

    def drill_b():
        return listing(DRILL_B, 502, 84000, 105000, state="Santa Fe", city="Rosario", free=False, logistic="fulfillment", store=77)

    rows = [
        detail_response(21, "mon", DRILL, on(2), "Taladro_Percutor , 13mm  650w", [attr("BRAND", "Torno"), attr("MODEL", "TP-650")], domain="MLA-DRILLS"),
        detail_response(22, "mon", LAMP, on(2), "Lámpara de pie", [attr("BRAND", "Lumen")], domain="MLA-LAMPS"),
        items_response(23, "mon", DRILL, on(2), [listing(DRILL_A, 501, 80000), drill_b()]),
        items_response(24, "mon", LAMP, on(2), [listing(LAMP_A, 501, 15000)]),
        items_response(25, "thu", DRILL, on(5), [drill_b()]),
        items_response(26, "thu", LAMP, on(5), [listing(LAMP_A, 501, 14000)]),
        items_response(27, "thu-again", LAMP, on(5, 20), status=404),
        items_response(28, "next", DRILL, on(9), [listing(DRILL_A, 501, 72000), drill_b()]),
        items_response(29, "next", LAMP, on(9), [listing(LAMP_A, 501, 18000)]),
        items_response(30, "next", KETTLE, on(9), [listing(KETTLE_A, 503, 30000, state="Salta", city="Salta", condition="used")]),
        detail_response(31, "next", KETTLE, on(9), "Pava eléctrica", [], domain=None),
    ]
    return bronze(spark, rows)


def golden_tracked(spark: SparkSession) -> DataFrame:
    at = ts(2, 12, month=2)
    rows = [(DRILL, "Taladro", "MLA-DRILLS", "tools", at, "0011223344556677"),
            (LAMP, "Lámpara", "MLA-LAMPS", "home", at, "0011223344556677")]
    return spark.createDataFrame(rows, TRACKED_PRODUCTS)


def golden_run_events(spark: SparkSession) -> DataFrame:
    """Three runs: one done in 40 s, one started at 01:00 UTC (the evening before, locally)
    that failed after 20 s, and one that never finished."""
    first, night, last = ts(9, 14, month=2), ts(10, 1, month=2), ts(10, 14, month=2)
    rows = [
        ("next", "start", first, "running", None, None, None, None, None, None, None, "schedule"),
        ("next", "finish", first + dt.timedelta(seconds=40), "success", True, 3, 3, 0, 4, None, None, "schedule"),
        ("night", "start", night, "running", None, None, None, None, None, None, None, "manual"),
        ("night", "finish", night + dt.timedelta(seconds=20), "failed", False, 3, 0, 3, 0, None, "no answer", "manual"),
        ("open", "start", last, "running", None, None, None, None, None, None, None, "watch"),
    ]
    return spark.createDataFrame(rows, RUN_EVENTS)


LISTING_SCHEMA = ("snapshot_date date, product_id string, item_id string, seller_id long, price decimal(14,2), "
                  "original_price decimal(14,2), condition string, free_shipping boolean, logistic_type string, "
                  "listing_type_id string")


def listings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Listing rows from (date, product, item, price[, original, free, logistic, seller]) tuples."""
    full = []
    for r in rows:
        d, p, i, price = r[:4]
        original = r[4] if len(r) > 4 else None
        free = r[5] if len(r) > 5 else True
        logistic = r[6] if len(r) > 6 else "drop_off"
        seller = r[7] if len(r) > 7 else 1
        full.append((d, p, i, seller, price, original, "new", free, logistic, "gold_special"))
    df = spark.createDataFrame(full, LISTING_SCHEMA)
    return df.select(
        F.concat_ws("|", F.date_format("snapshot_date", "yyyy-MM-dd"), "product_id", "item_id").alias("listing_day_id"),
        "*",
        F.lit("ARS").alias("currency_id"),
        F.lit(None).cast("string").alias("official_store_id"),
        F.lit("Mendoza").alias("seller_state"),
        F.lit("Capital").alias("seller_city"),
        F.lit(None).cast("string").alias("warranty"),
        F.lit(None).cast("array<string>").alias("tags"),
        F.lit("run").alias("run_id"),
        F.col("snapshot_date").cast("timestamp").alias("fetched_at"),
    )
