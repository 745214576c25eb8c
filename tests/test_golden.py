"""End-to-end scenario: three products over a week, with hand-worked results of every table and
dashboard query built on them."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricelake.operators import analytics, gold, history, quality, reports, runlog, silver
from tests.builders import (DRILL, DRILL_A, DRILL_B, KETTLE, KETTLE_A, LAMP, LAMP_A, MON, NEXT_MON, THU, golden_bronze,
                            golden_run_events, golden_tracked)

D = Decimal


@pytest.fixture(scope="module")
def w(spark):
    b = golden_bronze(spark)
    listings = silver.stg_listing_prices(b).cache()
    dim_p = gold.dim_product(silver.stg_products(b), golden_tracked(spark)).cache()
    daily = gold.fct_product_daily(listings).cache()
    scd = history.scd_listing_prices(listings).cache()
    changes = gold.fct_price_changes(scd).cache()
    return dict(listings=listings, dim_p=dim_p, daily=daily, scd=scd, changes=changes,
                weekly=gold.mart_weekly_movers(daily, dim_p), facts=gold.fct_listing_daily(listings).cache(),
                sellers=gold.dim_seller(listings).cache(), runs=runlog.fold_run_log(golden_run_events(spark)),
                recent=analytics.recent_price_changes(changes, dim_p, daily).cache())


def test_late_404_withdraws_the_day(w):
    got = {(r.snapshot_date, r.item_id): r.price for r in w["listings"].collect()}
    assert got == {(MON, DRILL_A): 80000, (MON, DRILL_B): 84000, (MON, LAMP_A): 15000, (THU, DRILL_B): 84000,
                   (NEXT_MON, DRILL_A): 72000, (NEXT_MON, DRILL_B): 84000, (NEXT_MON, LAMP_A): 18000, (NEXT_MON, KETTLE_A): 30000}


def test_history_closes_on_absence_and_reopens(w):
    got = {(r.item_id, r.version_n): (r.price, r.valid_from, r.valid_to, r.is_current, r.days_observed) for r in w["scd"].collect()}
    assert got == {
        (DRILL_A, 1): (80000, MON, THU, False, 1), (DRILL_A, 2): (72000, NEXT_MON, None, True, 1),
        (DRILL_B, 1): (84000, MON, None, True, 3),
        (LAMP_A, 1): (15000, MON, NEXT_MON, False, 1), (LAMP_A, 2): (18000, NEXT_MON, None, True, 1),
        (KETTLE_A, 1): (30000, NEXT_MON, None, True, 1),
    }


def test_history_checks_find_planted_faults(w):
    scd = w["scd"]
    for check in (quality.check_scd_single_current, quality.check_scd_no_overlap):
        assert check(scd).count() == 0
    assert quality.check_scd_coverage(w["listings"], scd).count() == 0
    twice = scd.unionByName(scd.filter(f"item_id = '{DRILL_B}'").replace({1: 2}, subset=["version_n"]))
    assert quality.check_scd_single_current(twice).count() == 1
    assert quality.check_scd_no_overlap(twice).count() >= 1
    assert quality.check_scd_coverage(w["listings"], scd.filter(f"item_id <> '{KETTLE_A}'")).count() == 1
    assert quality.check_relationships(w["facts"], "product_id", w["dim_p"].filter(f"product_id <> '{LAMP}'"), "product_id").count() == 2


def test_daily_facts(w):
    got = {(r.product_id, r.snapshot_date): (r.sellers, r.min_price, r.median_price, r.max_price, r.second_min_price,
                                             r.price_gap_pct, r.prev_min_price, r.min_price_change_pct) for r in w["daily"].collect()}
    assert got == {
        (DRILL, MON): (2, 80000, 82000, 84000, 84000, D("5.00"), None, None),
        (DRILL, THU): (1, 84000, 84000, 84000, None, None, 80000, D("5.00")),
        (DRILL, NEXT_MON): (2, 72000, 78000, 84000, 84000, D("16.67"), 84000, D("-14.29")),
        (LAMP, MON): (1, 15000, 15000, 15000, None, None, None, None),
        (LAMP, NEXT_MON): (1, 18000, 18000, 18000, None, None, 15000, D("20.00")),
        (KETTLE, NEXT_MON): (1, 30000, 30000, 30000, None, None, None, None),
    }


def test_weekly_movers_compare_with_a_week_earlier(w):
    got = {r.product_id: (r.base_price, r.current_price, r.days_compared, r.change_pct, r.drop_rank) for r in w["weekly"].collect()}
    assert got == {DRILL: (80000, 72000, 7, D("-10.00"), 1), KETTLE: (30000, 30000, 0, D("0.00"), 2), LAMP: (15000, 18000, 7, D("20.00"), 3)}
    changes = gold.weekly_changes(w["daily"], w["dim_p"])
    assert [r.product_id for r in analytics.movers(changes).collect()] == [DRILL, KETTLE, LAMP]
    assert [(r.direction, r.position, r.product_id) for r in reports.top_movers(changes).collect()] == [("drop", 1, DRILL), ("rise", 1, LAMP)]
    s = reports.movers_summary(changes).first()
    assert (s.changed, s.unchanged, s.max_days_compared, s.full_week) == (2, 1, 7, True)


def test_dimensions(w):
    got = {r.product_id: (r.display_name, r.brand, r.model, r.search, r.is_tracked) for r in w["dim_p"].collect()}
    assert got == {DRILL: ("Taladro Percutor, 13mm 650w", "Torno", "TP-650", "tools", True),
                   LAMP: ("Lámpara de pie", "Lumen", None, "home", True), KETTLE: ("Pava eléctrica", None, None, None, False)}
    sellers = {r.seller_id: (r.seller_state, r.seller_city) for r in w["sellers"].collect()}
    assert sellers == {501: ("Mendoza", "Capital"), 502: ("Santa Fe", "Rosario"), 503: ("Salta", "Salta")}


def test_price_changes_and_their_reports(w):
    got = [(r.change_date, r.item_id, r.product_name, r.search, r.previous_price, r.new_price, r.change_pct) for r in w["recent"].collect()]
    assert got == [(NEXT_MON, DRILL_A, "Taladro Percutor, 13mm 650w", "tools", 80000, 72000, D("-10.00")),
                   (NEXT_MON, LAMP_A, "Lámpara de pie", "home", 15000, 18000, D("20.00"))]
    s = analytics.changes_summary(w["changes"], w["daily"]).first()
    assert (s.drops, s.rises) == (1, 1)
    both, tools = (reports.change_stats(w["recent"], g).first() for g in (["tools", "home"], ["tools"]))
    assert tuple(both) == (1, 1, 5.0) and tuple(tools) == (1, 0, -10.0)
    per_day = {(r.change_date, r.direction): r.changes for r in reports.changes_per_day(w["recent"], ["tools", "home"]).collect()}
    assert per_day == {(NEXT_MON, "drop"): 1, (NEXT_MON, "rise"): 1}
    listed = [tuple(r) for r in reports.price_change_report(w["recent"], base_url="https://shop.test").collect()]
    assert len(listed) == 2 and reports.price_change_report(w["recent"], ["home"]).count() == 1
    ungrouped = w["recent"].withColumn("search", F.lit(None).cast("string")).withColumn("product_name", F.lit(None).cast("string"))
    assert reports.price_change_report(ungrouped).count() == 0
    assert reports.price_change_report(ungrouped.withColumn("search", F.lit("x"))).first().product is None
    assert listed[0] == ("09/02", "Taladro Percutor, 13mm 650w", "$ 80.000", "$ 72.000", "-$ 8.000", "-10,0 %", "https://shop.test/MLA-93")


def test_dashboard_queries(w):
    o = analytics.overview(w["facts"], w["daily"]).first()
    assert (o.as_of_date, o.days_of_history, o.products, o.listings, o.sellers) == (NEXT_MON, 3, 3, 4, 3)
    picker = analytics.products_with_history(w["dim_p"], w["daily"]).collect()
    assert [(r.product_id, r.search) for r in picker] == [(LAMP, "home"), (KETTLE, "otros"), (DRILL, "tools")]
    assert [r.snapshot_date for r in analytics.product_history(w["daily"], DRILL).orderBy("snapshot_date").collect()] == [MON, THU, NEXT_MON]
    offers = analytics.product_listings(w["facts"], w["sellers"], DRILL).collect()
    assert [(r.item_id, r.price, r.discount_pct, r.is_full, r.is_official_store, r.seller_city) for r in offers] == [
        (DRILL_A, 72000, None, False, False, "Capital"), (DRILL_B, 84000, D("20.00"), True, True, "Rosario")]
    grid = {(r.snapshot_date, r.product_id): (r.search, r.min_price) for r in analytics.daily_grid(w["daily"], w["dim_p"]).collect()}
    assert len(grid) == 6 and grid[NEXT_MON, KETTLE] == ("otros", 30000) and grid[THU, DRILL] == ("tools", 84000)
    index = [(r.price_index, r.products) for r in analytics.price_index(w["daily"]).orderBy("snapshot_date").collect()]
    assert index == [(100.0, 2), (105.0, 1), (pytest.approx(310 / 3, abs=0.05), 3)]
    mix = analytics.market_mix(w["facts"], w["sellers"]).first()
    assert (mix.free_shipping_share, mix.full_share, mix.official_share, mix.discounted_share) == (0.75, 0.25, 0.25, 0.25)
    assert float(mix.avg_discount) == 20.0
    states = {r.state: r.sellers for r in analytics.sellers_by_state(w["facts"], w["sellers"]).collect()}
    assert states == {"Mendoza": 1, "Santa Fe": 1, "Salta": 1}


def test_runs(w):
    recent = analytics.recent_runs(w["runs"]).cache()
    assert [(r.run_id, r.status, r.duration_s) for r in recent.collect()] == [("open", "running", None), ("night", "failed", 20), ("next", "success", 40)]
    per_day = {(r.run_date, r.status): r.runs for r in reports.runs_per_day(recent).collect()}
    assert per_day == {(NEXT_MON, "success"): 1, (NEXT_MON, "failed"): 1, (dt.date(2026, 2, 10), "running"): 1}


def test_freshness_limits(w, spark):
    landed = dt.datetime(2026, 2, 9, 15, tzinfo=dt.timezone.utc)
    bronze = golden_bronze(spark)
    level = {h: quality.check_freshness(bronze, landed + dt.timedelta(hours=h)).first().level for h in (26, 27, 50, 51)}
    assert level == {26: "pass", 27: "warn", 50: "warn", 51: "error"}
