"""Reports without a fixed SQL statement: formatting, pivots, previews, the check report."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pricelake.operators import discovery, gold, history, quality, reports, silver
from tests.builders import attr, bronze, detail_response, golden_bronze, golden_tracked, items_response, ts

D = Decimal


def test_listing_report_formats(spark):
    rows = [("MLA5550001234", D("2345678.61"), D("1600000.00"), D("7.46"), "new", True, None, None, "Palermo", "Capital Federal"),
            ("MLA2", D("-3310.27"), None, None, "refurbished", None, False, True, None, None),
            ("MLA3", D("2.50"), D("0.25"), D("0.04"), "not_specified", False, True, False, "", "Salta"),
            ("MLA4", None, D("3.50"), D("-3.37"), None, None, None, None, "Rosario", None)]
    df = spark.createDataFrame(rows, "item_id string, price decimal(14,2), original_price decimal(14,2), "
                                     "discount_pct decimal(20,2), condition string, free_shipping boolean, is_full boolean, "
                                     "is_official_store boolean, seller_city string, seller_state string")
    out = {r.item_id: r for r in reports.listing_report(df).collect()}
    a = out["MLA5550001234"]
    assert (a.price, a.original_price, a.discount, a.condition) == ("$ 2.345.679", "$ 1.600.000", "7,5 %", "Nuevo")
    assert (a.free_shipping, a.full, a.official_store) == (True, False, False)
    assert a.location == "Palermo, Capital Federal"
    assert a.link == "https://articulo.mercadolibre.com.ar/MLA-5550001234"
    b = out["MLA2"]
    assert (b.price, b.original_price, b.discount, b.condition, b.location) == ("-$ 3.310", "—", "—", "Reacondicionado", "—")
    c = out["MLA3"]
    assert (c.price, c.original_price, c.discount, c.condition, c.location) == ("$ 2", "$ 0", "0,0 %", "not_specified", "Salta")
    d = out["MLA4"]
    assert (d.price, d.original_price, d.discount, d.condition, d.location) == ("—", "$ 4", "-3,4 %", "—", "Rosario")


def test_heatmap_has_one_column_per_day_and_nulls_for_gaps(spark):
    grid = spark.createDataFrame(
        [(dt.date(2026, 3, 30), "A", "a", "g", D("10"), D("-1.00")), (dt.date(2026, 3, 31), "A", "a", "g", D("9"), D("-10.00")),
         (dt.date(2026, 3, 31), "B", "b", "otros", D("5"), None)],
        "snapshot_date date, product_id string, display_name string, search string, min_price decimal(14,2), "
        "min_price_change_pct decimal(20,2)")
    m = reports.change_heatmap(grid, days=3)
    assert m.columns == ["product_id", "display_name", "search", "2026-03-29", "2026-03-30", "2026-03-31"]
    got = {r.product_id: (r["2026-03-29"], r["2026-03-30"], r["2026-03-31"]) for r in m.collect()}
    assert got == {"A": (None, D("-1.00"), D("-10.00")), "B": (None, None, None)}


def test_discovery_preview_counts_and_first_names(spark):
    selection = spark.createDataFrame([("MLA1", "n", None, "rule-a", 1), ("MLA2", "n", None, "pins", 2)],
                                      "product_id string, name string, domain_id string, search string, pick_order int")
    matched = spark.createDataFrame(
        [(1, "rule-a", k, f"MLA{100 + k}", f"name {k:02d}", None, k == 0) for k in range(20)] +
        [(2, "rule-b", 0, "MLA300", "only", None, False)],
        "priority long, rule_name string, rank int, product_id string, name string, domain_id string, matched boolean")
    avail = spark.createDataFrame([("MLA1", 200, 7), ("MLA2", 200, None)], "product_id string, status short, sellers int")
    got = {r.search: (r.kept, r.sellers, r.rejected, r.rejected_names) for r in
           discovery.discovery_preview(selection, matched, avail).collect()}
    assert got["rule-a"][:3] == (1, 7, 19) and got["rule-a"][3] == [f"name {k:02d}" for k in range(1, 16)]
    assert got["pins"] == (1, 0, 0, []) and got["rule-b"] == (0, 0, 1, ["only"])


def warehouse(spark, listings):
    b = golden_bronze(spark)
    products = silver.stg_products(b)
    dim_p = gold.dim_product(products, golden_tracked(spark))
    scd = history.scd_listing_prices(listings)
    daily = gold.fct_product_daily(listings)
    return {
        "api_responses": b, "stg_listing_prices": listings, "stg_products": products, "scd_listing_prices": scd,
        "dim_product": dim_p, "dim_seller": gold.dim_seller(listings), "fct_listing_daily": gold.fct_listing_daily(listings),
        "fct_product_daily": daily, "fct_price_changes": gold.fct_price_changes(scd),
        "mart_weekly_movers": gold.mart_weekly_movers(daily, dim_p),
    }


def test_quality_report_clean_then_faults_caught(spark):
    clean = silver.stg_listing_prices(golden_bronze(spark)).cache()
    report = {r.check_name: r for r in quality.quality_report(warehouse(spark, clean)).collect()}
    assert len(report) == 49 and all(r.failures == 0 for r in report.values())
    faulty = (
        clean.unionByName(clean.limit(1))
        .unionByName(clean.limit(1).withColumn("listing_day_id", F.lit("x")).withColumn("price", F.lit(None).cast("decimal(14,2)")))
        .unionByName(clean.limit(1).withColumn("listing_day_id", F.lit("y")).withColumn("product_id", F.lit("MLA-ORPHAN"))
                     .withColumn("currency_id", F.lit("BRL")).withColumn("condition", F.lit("broken")))
    )
    bad = {r.check_name: (r.failures, r.severity) for r in quality.quality_report(warehouse(spark, faulty)).collect()}
    assert bad["unique:stg_listing_prices.listing_day_id"][0] == 1
    assert bad["not_null:stg_listing_prices.price"][0] == 1
    assert bad["accepted_values:stg_listing_prices.currency_id"][0] == 1
    assert bad["accepted_values:stg_listing_prices.condition"] == (1, "warn")
    assert bad["relationships:fct_listing_daily.product_id"][0] == 1
    assert bad["relationships:fct_product_daily.product_id"][0] >= 1


def test_top_states_and_headlines(spark):
    states = spark.createDataFrame([(f"S{i:02d}", 20 - i) for i in range(11)], "state string, sellers long")
    got = [(r.position, r.state, r.sellers) for r in reports.top_states(states, 8).collect()]
    assert got[:2] == [(1, "S00", 20), (2, "S01", 19)] and got[-1] == (9, "Otras", 12 + 11 + 10)
    few = reports.top_states(states.limit(3), 8).collect()
    assert len(few) == 3
    idx = spark.createDataFrame([(dt.date(2026, 3, 1), 100.0, 2), (dt.date(2026, 3, 2), 97.5, 2)],
                                "snapshot_date date, price_index double, products long")
    h = reports.index_headline(idx).first()
    assert (h.latest_date, h.price_index, h.variation, h.first_date) == (dt.date(2026, 3, 2), 97.5, -2.5, dt.date(2026, 3, 1))
    assert reports.index_headline(idx.limit(0)).count() == 0


def test_heatmap_on_landed_tables_equals_the_grid(spark, tables_root):
    import os

    from pricelake.plans import jobs

    t = jobs.Tables(spark, os.path.join(tables_root, "sf0.01"))
    grid = t.grid.collect()
    matrix = reports.change_heatmap(t.grid, days=30)
    days = matrix.columns[3:]
    last = max(r.snapshot_date for r in grid)
    assert days == [(last - dt.timedelta(days=29 - i)).isoformat() for i in range(30)]
    cells = {(r.product_id, r.snapshot_date.isoformat()): r.min_price_change_pct for r in grid}
    rows = matrix.collect()
    assert sorted(r.product_id for r in rows) == sorted({r.product_id for r in grid})
    for r in rows:
        for day in days:
            assert r[day] == cells.get((r.product_id, day)), (r.product_id, day)


def test_listing_report_on_landed_tables_follows_the_rules(spark, tables_root):
    import os
    from decimal import ROUND_HALF_EVEN

    from pricelake.plans import jobs

    def money(v):
        if v is None:
            return "—"
        whole = abs(v).quantize(D("1"), rounding=ROUND_HALF_EVEN)
        return ("-" if v < 0 else "") + "$ " + f"{int(whole):,}".replace(",", ".")

    def percent(v):
        if v is None:
            return "—"
        r = v.quantize(D("0.1"), rounding=ROUND_HALF_EVEN)
        return "0,0 %" if r == 0 else f"{r} %".replace(".", ",")

    base = os.path.join(tables_root, "sf0.01")
    offers = jobs.product_listings(spark, base)
    source = {r.item_id: r for r in offers.collect()}
    report = reports.listing_report(offers).collect()
    assert len(report) == len(source) > 0
    labels = {"new": "Nuevo", "used": "Usado", "refurbished": "Reacondicionado"}
    for r in report:
        s = source[r.item_id]
        assert r.price == money(s.price) and r.original_price == money(s.original_price)
        assert r.discount == percent(s.discount_pct)
        assert r.condition == (labels.get(s.condition, s.condition) if s.condition else "—")
        assert r.location == (", ".join(p for p in (s.seller_city, s.seller_state) if p) or "—")
        assert r.link == f"https://articulo.mercadolibre.com.ar/{s.item_id[:3]}-{s.item_id[3:]}"
        assert (r.free_shipping, r.full, r.official_store) == (bool(s.free_shipping), bool(s.is_full), bool(s.is_official_store))


def test_quality_report_counts_equal_the_standalone_checks(spark, tables_root):
    import os

    from pricelake.plans import jobs

    base = os.path.join(tables_root, "odd")
    tables = jobs.warehouse_tables(spark, base)
    report = {r.check_name: r.failures for r in quality.quality_report(tables).collect()}
    lst = tables["stg_listing_prices"]
    assert report["not_null:stg_listing_prices.price"] == quality.check_not_null(lst, "price").count()
    assert report["not_null:stg_listing_prices.seller_id"] == quality.check_not_null(lst, "seller_id").count()
    assert report["positive:stg_listing_prices.price"] == quality.check_positive(lst, "price").count()
    assert report["unique:stg_listing_prices.listing_day_id"] == quality.check_unique(lst, "listing_day_id").count()
    assert report["accepted_values:stg_listing_prices.currency_id"] == quality.check_accepted_values(
        lst, "currency_id", list(quality.CURRENCY_VALUES)).count()
    assert report["relationships:fct_listing_daily.seller_id"] == quality.check_relationships(
        tables["fct_listing_daily"], "seller_id", tables["dim_seller"], "seller_id").count()
    assert report["unique:api_responses.id"] == quality.check_unique(tables["api_responses"], "id").count()
    assert report["scd_coverage:scd_listing_prices"] == quality.check_scd_coverage(lst, tables["scd_listing_prices"]).count()


def test_trends_with_missing_zero_and_skipped_prices(spark):
    """Made up for the test: one product rises over a gap, the others lack a usable first or last price."""
    day = lambda n: dt.date(2026, 1, n)
    prices = {"up": {1: 80, 4: None, 9: 100}, "zero": {1: 0, 2: 5}, "open": {1: 10, 2: None}, "late": {3: None, 5: 7}, "one": {2: 3}}
    rows = [(day(d), p, p.title(), "g", None if v is None else Decimal(v)) for p, found in prices.items() for d, v in found.items()]
    grid = spark.createDataFrame(rows, "snapshot_date date, product_id string, display_name string, search string, min_price decimal(14,2)").repartition(5)
    found = {r.product_id: ([None if p is None else int(p) for p in r.prices], r.last_price and int(r.last_price), r.trend_pct and round(r.trend_pct, 6)) for r in reports.product_trends(grid).collect()}
    assert found == {"up": ([80, None, 100], 100, 25.0), "zero": ([0, 5], 5, None), "open": ([10, None], None, None), "late": ([None, 7], 7, None), "one": ([3], 3, 0.0)}


def test_health_of_recent_runs(spark):
    at = lambda hour, minute=0: dt.datetime(2026, 1, 5, hour, minute)
    rows = [(at(1), "success", 10), (at(2), "success", 40), (at(3), "failed", 900), (at(4), "success", 20), (at(5), "running", None)]
    runs = spark.createDataFrame(rows, "started_at timestamp, status string, duration_s long")
    r = reports.run_health(runs, at(16, 30)).first()
    assert (r.last_success_at, r.hours_since, r.success_rate, r.median_duration_s, r.stale) == (at(4), 12.5, 0.75, 20.0, False)
    assert reports.run_health(runs, at(16), stale_hours=11.5).first().stale
    nothing = reports.run_health(runs.where("status = 'running'"), at(16)).first()
    assert tuple(nothing) == (None, None, None, None, False)


def test_headlines_take_each_products_latest_day(spark):
    schema = "product_id string, snapshot_date date, min_price int, min_price_change_pct int, median_price int, sellers int, price_gap_pct int, max_price int"
    rows = [("A", dt.date(2026, 1, 2), 9, -10, 11, 3, 5, 20), ("A", dt.date(2026, 1, 1), 10, None, 12, 4, 6, 21), ("B", dt.date(2026, 1, 1), None, None, None, 1, None, None)]
    found = sorted(map(tuple, reports.product_headlines(spark.createDataFrame(rows, schema)).collect()))
    assert found == [rows[0], rows[2]]


def test_price_series_have_one_row_per_line_and_day(spark):
    schema = "snapshot_date date, min_price int, median_price int, max_price int, sellers int"
    first, second = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    found = reports.price_series_long(spark.createDataFrame([(first, 5, 8, 12, 3), (second, None, 9, 13, 4)], schema)).collect()
    low, middle = reports.CHEAPEST_SERIES, reports.MEDIAN_SERIES
    assert {tuple(r) for r in found} == {(first, low, 5, 12, 3), (first, middle, 8, 12, 3), (second, low, None, 13, 4), (second, middle, 9, 13, 4)}


def test_first_attribute_of_an_id_wins(spark):
    found = [attr("MODEL", "One"), attr("MODEL", "Two"), attr("RAM", None), attr("RAM", "8 GB"), attr("brand", "x")]
    rows = [detail_response(1, "r", "P", ts(1), "Name", found), detail_response(2, "r", "Q", ts(1), "Name", [])]
    one, none = silver.catalog_attributes(bronze(spark, rows)).orderBy("id").collect()
    assert (one.model, one.ram, one.brand, one.color) == ("One", None, None, None)
    assert (none.product_id, none.model) == ("Q", None)


def test_each_reason_for_quarantine(spark):
    """Made up for the test: bodies that are missing, cut off, or lack the expected field."""
    bodies = {1: '{"results": [{"item_id": "A"', 2: '{"paging": {}}', 3: '{"results": []}'}
    rows = [items_response(k, "r", "P", ts(k), payload=body) for k, body in bodies.items()]
    rows += [items_response(4, "r", "P", ts(4))[:8] + (None,), items_response(5, "r", "P", ts(5), status=500, payload="not read")]
    found = {r.id: r.reason for r in silver.unparsable_responses(bronze(spark, rows)).collect()}
    assert found == {1: "not_json", 2: "missing_field", 4: "null"}
