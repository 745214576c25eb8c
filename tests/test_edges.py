"""Edge cases of history, facts and windows that the golden scenario never reaches."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from pricelake.functions.attributes import attribute_array, first_attribute, last_attribute
from pricelake.functions.text import clean_product_name
from pricelake.operators import analytics, gold, history, quality
from tests.builders import listings

D = Decimal
def d(n):
    return dt.date(2026, 3, n)


def versions(spark, rows, item="I1"):
    scd = history.scd_listing_prices(listings(spark, rows))
    return sorted((r.version_n, r.valid_from, r.valid_to, r.last_seen_date) for r in scd.collect() if r.item_id == item), scd


def test_gap_then_same_price_is_new_version_without_change(spark):
    rows = [(d(1), "P", "I1", D("10")), (d(1), "P", "S", D("9")), (d(2), "P", "S", D("9")),
            (d(3), "P", "I1", D("10")), (d(3), "P", "S", D("9"))]
    got, scd = versions(spark, rows)
    assert got == [(1, d(1), d(2), d(1)), (2, d(3), None, d(3))]
    assert gold.fct_price_changes(scd).count() == 0


def test_shipping_change_only_including_null(spark):
    rows = [(d(1), "P", "I1", D("10"), None, None), (d(2), "P", "I1", D("10"), None, True),
            (d(3), "P", "I1", D("10"), None, True, "fulfillment")]
    got, scd = versions(spark, rows)
    assert [v[0] for v in got] == [1, 2, 3]
    assert gold.fct_price_changes(scd).count() == 0


def test_price_a_b_a(spark):
    rows = [(d(1), "P", "I1", D("10")), (d(2), "P", "I1", D("12")), (d(3), "P", "I1", D("10"))]
    got, scd = versions(spark, rows)
    assert len(got) == 3
    changes = gold.fct_price_changes(scd).orderBy("change_date").collect()
    assert [(c.previous_price, c.new_price) for c in changes] == [(D("10.00"), D("12.00")), (D("12.00"), D("10.00"))]


def test_product_day_gap_is_invisible(spark):
    # the product has no listing on day 2 (a 404 day): the calendar skips it, no split
    rows = [(d(1), "P", "I1", D("10")), (d(3), "P", "I1", D("10"))]
    got, _ = versions(spark, rows)
    assert got == [(1, d(1), None, d(3))]


def test_history_invariants_hold_and_catch_faults(spark):
    rows = [(d(n), "P", f"I{i}", D(str(10 + (n * i) % 3))) for n in range(1, 8) for i in range(1, 4) if (n + i) % 4]
    lst = listings(spark, rows)
    scd = history.scd_listing_prices(lst)
    assert quality.check_scd_single_current(scd).count() == 0
    assert quality.check_scd_no_overlap(scd).count() == 0
    assert quality.check_scd_coverage(lst, scd).count() == 0
    broken = scd.withColumn("valid_to", F.lit(None).cast("date")).withColumn("is_current", F.lit(True))
    assert quality.check_scd_single_current(broken).count() > 0
    assert quality.check_scd_no_overlap(broken).count() > 0
    assert quality.check_scd_coverage(lst, broken).count() > 0
    repriced = scd.withColumn("price", F.col("price") + 1)
    bad = quality.check_scd_coverage(lst, repriced).collect()
    assert bad and all(r.covering == 1 and r.price_matches is False for r in bad)


def test_overlap_pairs_match_brute_force(spark):
    rows = [("P", "I", 1, d(1), d(5)), ("P", "I", 2, d(3), None), ("P", "I", 3, d(4), d(6)),
            ("P", "J", 1, d(1), d(2)), ("P", "J", 2, d(2), None)]
    scd = spark.createDataFrame(rows, "product_id string, item_id string, version_n int, valid_from date, valid_to date")
    got = sorted((r.item_id, r.earlier_version, r.later_version) for r in quality.check_scd_no_overlap(scd).collect())
    expected = sorted(
        (a[1], a[2], b[2]) for a in rows for b in rows
        if a[:2] == b[:2] and a[2] < b[2] and (a[4] is None or a[4] > b[3])
    )
    assert got == expected


def test_price_as_of_matches_interval_rule(spark):
    scd = spark.createDataFrame(
        [("P", "I", 1, D("10"), d(1), d(3)), ("P", "I", 2, D("11"), d(3), None)],
        "product_id string, item_id string, version_n int, price decimal(14,2), valid_from date, valid_to date")
    probes = spark.createDataFrame([("P", "I", d(2)), ("P", "I", d(3)), ("P", "I", d(3)), ("P", "K", d(3)), ("P", "I", None)],
                                   "product_id string, item_id string, probe_date date")
    got = sorted((r.item_id, str(r.probe_date), r.version_n) for r in history.price_as_of(probes, scd).collect())
    assert got == [("I", "2026-03-02", 1), ("I", "2026-03-03", 2), ("I", "2026-03-03", 2), ("I", "None", None), ("K", "2026-03-03", None)]


def test_price_as_of_far_outside_the_history(spark):
    scd = spark.createDataFrame(
        [("P", "I", 1, D("10"), d(1), dt.date(2026, 5, 1)), ("P", "I", 2, D("11"), dt.date(2026, 5, 1), None)],
        "product_id string, item_id string, version_n int, price decimal(14,2), valid_from date, valid_to date")
    days = {dt.date(1, 1, 1): None, d(31): 1, dt.date(2026, 4, 30): 1, dt.date(2026, 5, 1): 2, dt.date(9999, 12, 31): 2}
    probes = spark.createDataFrame([("P", "I", day) for day in days], "product_id string, item_id string, probe_date date")
    assert {r.probe_date: r.version_n for r in history.price_as_of(probes, scd).collect()} == days


def test_weekly_base_is_seven_days_before(spark):
    rows = [(d(1), "P", "I1", D("100")), (d(3), "P", "I1", D("90")), (d(4), "P", "I1", D("80")), (d(10), "P", "I1", D("72"))]
    daily = gold.fct_product_daily(listings(spark, rows))
    products = spark.createDataFrame([], "product_id string, name string, display_name string, search string")
    m = gold.mart_weekly_movers(daily, products).first()
    assert (m.base_date, m.days_compared, m.base_price, m.change_pct) == (d(3), 7, D("90.00"), D("-20.00"))


def test_first_seen_on_last_day_compares_with_itself(spark):
    rows = [(d(1), "A", "I1", D("100")), (d(2), "A", "I1", D("50")), (d(2), "B", "I2", D("70"))]
    daily = gold.fct_product_daily(listings(spark, rows))
    products = spark.createDataFrame([], "product_id string, name string, display_name string, search string")
    got = {r.product_id: (r.days_compared, r.change_pct, r.drop_rank) for r in gold.mart_weekly_movers(daily, products).collect()}
    assert got == {"A": (1, D("-50.00"), 1), "B": (0, D("0.00"), 2)}


def test_drop_rank_ties_leave_gaps(spark):
    rows = []
    for p, (a, b) in {"A": ("100", "90"), "B": ("200", "180"), "C": ("100", "95"), "D": ("0", "5")}.items():
        rows += [(d(1), p, "I" + p, D(a)), (d(2), p, "I" + p, D(b))]
    daily = gold.fct_product_daily(listings(spark, rows))
    products = spark.createDataFrame([], "product_id string, name string, display_name string, search string")
    got = {r.product_id: r.drop_rank for r in gold.mart_weekly_movers(daily, products).collect()}
    assert got == {"A": 1, "B": 1, "C": 3, "D": 4}


def test_lowest_price_tie_gives_zero_gap_and_median_rounds_up(spark):
    rows = [(d(1), "P", "I1", D("1000.00")), (d(1), "P", "I2", D("1000.00")),
            (d(1), "Q", "I3", D("1000.00")), (d(1), "Q", "I4", D("1000.01"))]
    got = {r.product_id: (r.price_gap_pct, r.median_price) for r in gold.fct_product_daily(listings(spark, rows)).collect()}
    assert got == {"P": (D("0.00"), D("1000.00")), "Q": (D("0.00"), D("1000.01"))}


def test_tiny_change_rounds_away_from_zero(spark):
    rows = [(d(1), "P", "I1", D("800.00")), (d(2), "P", "I1", D("799.96"))]
    c = gold.fct_price_changes(history.scd_listing_prices(listings(spark, rows))).first()
    assert c.change_pct == D("-0.01")


def test_window_bounds_differ(spark):
    rows = [(d(1), "P", "I1", D("10")), (d(3), "P", "I1", D("9")), (d(10), "P", "I1", D("9"))]
    lst = listings(spark, rows)
    daily = gold.fct_product_daily(lst)
    changes = gold.fct_price_changes(history.scd_listing_prices(lst))
    products = spark.createDataFrame([("P", "n", "N", None)], "product_id string, name string, display_name string, search string")
    assert analytics.recent_price_changes(changes, products, daily, days=7).count() == 1
    s = analytics.changes_summary(changes, daily, days=7).first()
    assert (s.drops, s.rises) == (0, 0)


def test_repeated_model_attribute(spark):
    attrs = json.dumps({"attributes": [{"id": "MODEL", "value_name": "first"}, {"id": "MODEL", "value_name": "last"}]})
    df = spark.createDataFrame([(attrs,)], "p string").select(attribute_array(F.parse_json("p")).alias("a"))
    row = df.select(first_attribute(F.col("a"), "MODEL").alias("f"), last_attribute(F.col("a"), "MODEL").alias("l")).first()
    assert (row.f, row.l) == ("first", "last")


def test_display_names(spark):
    names = ["ps5 2tb", "IPHONE 5g", "4gbps", "Samsung Galaxy S24 , Negro Onyx, 8gb_256gb",
             "Apple Iphone 15 128 Gb", "playstation 5  slim ", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(clean_product_name("name")).collect()]
    assert got == ["ps5 2 TB", "iPhone 5G", "4gbps", "Samsung Galaxy S24, Negro Onyx, 8 GB 256 GB",
                   "Apple iPhone 15 128 GB", "PlayStation 5 slim", None]


def test_empty_inputs(spark):
    empty = listings(spark, [(d(1), "P", "I", D("1"))]).limit(0)
    facts, daily = gold.fct_listing_daily(empty), gold.fct_product_daily(empty)
    changes = gold.fct_price_changes(history.scd_listing_prices(empty))
    sellers = gold.dim_seller(empty)
    assert analytics.overview(facts, daily).count() == 0
    mix = analytics.market_mix(facts, sellers).collect()
    assert len(mix) == 1 and mix[0].listings == 0 and mix[0].free_shipping_share is None
    s = analytics.changes_summary(changes, daily).collect()
    assert [(r.drops, r.rises) for r in s] == [(0, 0)]


def test_quartiles_match_interpolated_percentiles(spark):
    import random

    import numpy as np

    rng = random.Random(3)
    rows = []
    for p in range(12):
        n = rng.randint(1, 9)
        rows += [(d(1), f"P{p}", f"I{p}-{k}", D(f"{rng.randint(100, 999)}.{rng.randint(0, 99):02d}")) for k in range(n)]
    got = {r.product_id: (r.q1_price, r.q3_price) for r in analytics.price_dispersion(listings(spark, rows)).collect()}
    for p in got:
        prices = sorted(float(r[3]) for r in rows if r[1] == p)
        want = tuple(D(str(np.percentile(prices, q, method="linear"))).quantize(D("0.01"), rounding="ROUND_HALF_UP")
                     for q in (25, 75))
        assert got[p] == want, p


def test_global_rank_equals_sql_rank_with_ties_and_nulls(spark):
    import random

    from pyspark.sql import Window

    from pricelake.functions.ranking import global_rank

    rng = random.Random(11)
    rows = [(i, rng.choice([None, *range(40)])) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, v int").repartition(7)
    got = {r.id: r.rk for r in global_rank(df, F.col("v"), "rk", partitions=6).collect()}
    want = {r.id: r.rk for r in df.select("id", F.rank().over(Window.orderBy(F.col("v").asc_nulls_last())).alias("rk")).collect()}
    assert got == want


def test_exact_median_matches_sorted_middle(spark):
    import random

    from pricelake.functions.ranking import exact_median

    rng = random.Random(5)
    for size in [0, 1, 2, 7, 40, 301]:
        vals = [D(f"{rng.randint(-300, 300)}.{rng.randint(0, 99):02d}") if rng.random() > 0.1 else None for _ in range(size)]
        vals += [D("1.00")] * (size // 5)
        df = spark.createDataFrame([(v,) for v in vals], "x decimal(20,2)").repartition(4)
        got = spark.range(1).select(exact_median(df, "x", partitions=3)).first()[0]
        xs = sorted(float(v) for v in vals if v is not None)
        want = None if not xs else (xs[(len(xs) - 1) // 2] + xs[len(xs) // 2]) / 2
        assert (got is None and want is None) or abs(got - want) < 1e-9, (size, got, want)
